"""Land payment gateway reports and load them into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.jobs.parallel import run_concurrently
from martwright.jobs.pulls import land_pulls
from martwright.jobs.warehouse import Warehouse
from martwright.plans.payment_reports import (
    first_sightings,
    parse_report_records,
    to_bronze_records,
    version_key,
)
from martwright.settings import ReportLayout
from martwright.sources.landing import read_json_records, write_json_records

# Columns that identify the logical partition covered by a single report request.
PULL_PARTITION_COLUMNS = ("merchant", "slice_start")


def _landing_path(warehouse: Warehouse, layout: ReportLayout) -> str:
    return warehouse.path(f"landing/payment_reports/{layout.report_type}")


def land_reports(
    warehouse: Warehouse, reports: DataFrame, layout: ReportLayout
) -> DataFrame:
    """Overwrite the landing files for one report type and return the records read back from them.

    Valid records are written to ``zone=accepted`` and invalid records to ``zone=quarantine``
    in a single pass over the payloads.
    """
    path = _landing_path(warehouse, layout)
    zone = F.when(F.col("problem").isNull(), "accepted").otherwise("quarantine")
    write_json_records(
        parse_report_records(reports, layout).withColumn("zone", zone), path, "zone"
    )
    return read_json_records(
        warehouse.spark, path, f"{warehouse.staged_reports(layout).ddl}, zone string"
    ).drop("zone")


def land_report_pulls(
    warehouse: Warehouse, records: DataFrame, layout: ReportLayout
) -> None:
    """Land valid records, overwriting only earlier pulls of the same merchant and slice from the same day."""
    land_pulls(
        warehouse.latest_reports(layout),
        records.filter(F.col("problem").isNull()),
        PULL_PARTITION_COLUMNS,
    )


def ingest_reports(
    warehouse: Warehouse, reports: DataFrame, layout: ReportLayout
) -> None:
    """Load a run's raw reports of one type into bronze and merge them into the landing zone."""
    load_reports(warehouse, parse_report_records(reports, layout), layout)
    land_report_pulls(warehouse, warehouse.staged_reports(layout).read(), layout)


def load_reports(
    warehouse: Warehouse, records: DataFrame, layout: ReportLayout
) -> None:
    """Stage the records of one report type, append new versions to bronze and quarantine invalid records."""
    staged_df = warehouse.staged_reports(layout).rebuild(records)
    bronze_table = warehouse.bronze_reports(layout)
    versions_df = to_bronze_records(staged_df, layout)
    key_columns = version_key(layout)
    deduplicate = partial(first_sightings, layout=layout)
    invalid_df = staged_df.filter(F.col("problem").isNotNull())
    run_concurrently(
        warehouse.spark,
        lambda: bronze_table.append_sightings(
            versions_df,
            key_columns,
            "pulled_at",
            layout.unversioned,
            versions_df,
            deduplicate,
        ),
        lambda: warehouse.quarantine(
            f"{layout.report_type}_report", invalid_df, F.col("problem")
        ),
    )
