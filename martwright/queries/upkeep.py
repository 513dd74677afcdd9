"""Warehouse maintenance: scheduled runs, report re-pulls, additional tables, compaction and erasure."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import instant
from martwright.jobs.ads import feed_platform
from martwright.jobs.erasure import erase_deleted_users
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.payment_reports import land_report_pulls
from martwright.jobs.refresh import get_gold_totals, refresh_warehouse
from martwright.jobs.touches import TARGET_FILE_BYTES, compact_visits
from martwright.jobs.users import ingest_table
from martwright.operators.joins import union_all
from martwright.plans.payment_reports import parse_report_records
from martwright.queries.backfill import (
    BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    RUN_TIMES,
    PipelineRun,
    RunTimes,
    create_temp_warehouse,
    runs,
    backfill_visit_fact,
)
from martwright.reports.feeds import summarize_landed_partitions
from martwright.settings import ExtractLayout, Lookback, ReportLayout, Settings
from martwright.sources.scratch import materialize, make_scratch_folder

BACKFILL_AND_ROUTINE_RUN_TIMES = (datetime(2025, 4, 28), RUN_TIMES[-1])

# Default tables to ingest when none are configured.
ADDITIONAL_TABLES = (
    ExtractLayout("user_id_map", ("id", "member_id"), change_column=None),
    ExtractLayout(
        "ref_mappings",
        ("entry_id", "kind", "term", "meaning"),
        change_column=None,
        id_column="entry_id",
    ),
    ExtractLayout(
        "events",
        ("event_id", "user_id", "event_type", "props"),
        "ts",
        "event_id",
        Lookback(15),
    ),
)
ADDITIONAL_TABLE_RUN_TIMES = (datetime(2024, 1, 21), datetime(2024, 1, 31))


def warehouse_routine_run(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_ROUTINE_RUN_TIMES,
    settings: Settings = Settings(strict_windows=True),
) -> DataFrame:
    """Backfill a warehouse, run a scheduled refresh without loading exchange rates, and return gold totals per run."""
    root = make_scratch_folder(spark, "warehouse")
    totals = []
    for run in runs(spark, folder, run_times):
        warehouse = refresh_warehouse(
            spark,
            folder,
            root,
            run.time,
            settings,
            cutoff=run.cutoff,
            load_rates=run.number == 1,
        )
        totals.append(
            materialize(
                get_gold_totals(warehouse).select(
                    F.lit(run.number).alias("run_number"), "*"
                )
            )
        )
    return union_all(*totals)


def repull_landing(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Land ad and payment reports for each run, overwriting only re-pulled partitions, and summarize the result."""
    warehouse = create_temp_warehouse(spark, settings)
    feed = feed_platform(warehouse)

    def land_feed(run: PipelineRun) -> None:
        feed.land_pulls(
            feed.conform(
                run.marts.inputs.read(feed.input_name, run.previous_time),
                run.marts.mappings,
            )
        )

    def land_payments(run: PipelineRun, layout: ReportLayout) -> None:
        records = parse_report_records(
            run.marts.inputs.read("payment_reports", run.previous_time), layout
        )
        land_report_pulls(
            warehouse, warehouse.staged_reports(layout).rebuild(records), layout
        )

    for run in runs(spark, folder, run_times):
        run_concurrently(
            spark,
            partial(land_feed, run),
            *(partial(land_payments, run, layout) for layout in settings.reports),
        )
    payments = {
        layout: warehouse.latest_reports(layout).read() for layout in settings.reports
    }
    return summarize_landed_partitions(feed.latest_pulls.read(), payments)


def configured_table_ingest(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = ADDITIONAL_TABLE_RUN_TIMES,
    settings: Settings = Settings(),
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Ingest the configured tables into bronze on each run and return their union under a common schema."""
    warehouse = create_temp_warehouse(spark, settings)
    layouts = settings.further_tables or ADDITIONAL_TABLES

    def load_table(run: PipelineRun, layout: ExtractLayout) -> None:
        source = run.marts.inputs.read_other(layout.table, layout.change_column)
        ingest_table(
            warehouse,
            source,
            layout,
            run.start_day(settings.lookback_of(layout)) or since,
            run.time,
        )

    for run in runs(spark, folder, run_times):
        run_concurrently(
            spark, *(partial(load_table, run, layout) for layout in layouts)
        )

    value_columns = [
        f"value_{i}"
        for i in range(1, max(len(layout.columns) for layout in layouts) + 1)
    ]
    load_number = F.array_position(
        F.array(*map(instant, run_times)), F.col("first_extracted_at")
    ).cast("int")

    def read_bronze_table(layout: ExtractLayout) -> DataFrame:
        changed_at = (
            F.col(layout.change_column)
            if layout.change_column
            else F.lit(None).cast("timestamp_ntz")
        )
        df = warehouse.bronze_extract(layout).read()
        return df.select(
            F.lit(layout.table).alias("table_name"),
            "fingerprint",
            *(
                F.col(name).alias(alias)
                for name, alias in zip(layout.columns, value_columns)
            ),
            changed_at.alias("changed_at"),
            load_number.alias("load_number"),
        )

    return union_all(*map(read_bronze_table, layouts)).select(
        "table_name", "fingerprint", *value_columns, "changed_at", "load_number"
    )


def visit_fact_compaction(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Backfill the visit fact table in several loads, compact its small files, and return a summary per day."""
    return compact_visits(backfill_visit_fact(spark, folder, run_times), target_bytes)


def deleted_user_erasure(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Populate a warehouse, erase users deleted in the source system, and return row counts per table."""
    warehouse = refresh_warehouse(
        spark, folder, make_scratch_folder(spark, "warehouse"), RUN_TIMES[-1], settings
    )
    return erase_deleted_users(spark, folder, warehouse.root, settings)
