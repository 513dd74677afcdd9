"""Monitoring and data quality queries for the source feeds and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.audit import run_quality_checks
from martwright.jobs.refresh import refresh_warehouse, get_row_counts
from martwright.jobs.warehouse import Warehouse
from martwright.plans.marts import Marts
from martwright.queries.ads import fact_ad_spend
from martwright.queries.backfill import RUN_TIMES, RunTimes
from martwright.reports import feeds
from martwright.reports.spend import find_stale_spend
from martwright.settings import Settings
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import make_scratch_folder


def warehouse_refresh(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load a new warehouse up to the silver layer, resume the same run through gold, and return row counts."""
    warehouse_path = make_scratch_folder(spark, "warehouse")
    refresh_warehouse(
        spark, folder, warehouse_path, run_times[-1], settings, last_layer="silver"
    )
    return get_row_counts(
        refresh_warehouse(spark, folder, warehouse_path, run_times[-1], settings)
    )


def warehouse_audit(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Check the gold tables' keys, versions and referential integrity, loading a new warehouse if none is given."""
    if warehouse:
        return run_quality_checks(Warehouse(spark, warehouse))
    return run_quality_checks(
        refresh_warehouse(
            spark, folder, make_scratch_folder(spark, "warehouse"), RUN_TIMES[-1]
        )
    )


def stale_fact_spend(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Find spend restatements missing from the fact table because they fell outside the lookback window."""
    if warehouse:
        fact_df = Warehouse(spark, warehouse, settings).fact_ad_spend.read()
    else:
        fact_df = fact_ad_spend(spark, folder, run_times, settings)
    return find_stale_spend(fact_df, Marts.of(spark, folder).ad_spend())


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, duplicate and invalid rows per source and arrival date."""
    return feeds.compute_source_quality(
        {name: Inputs(spark, folder).read(name) for name in feeds.QUALITY_SOURCES}
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure event arrival delay in days, to size the lookback windows of incremental loads."""
    return feeds.profile_late_arrivals(
        {name: Inputs(spark, folder).read(name) for name in feeds.EVENT_TIME_SOURCES}
    )


def report_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift in payment reports by listing fields, their types and when they were observed."""
    return feeds.detect_schema_drift(Inputs(spark, folder).read("payment_reports"))


def report_time_slices(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Split each merchant's reporting period into request time slices, and show which returned no records."""
    return feeds.build_request_slices(
        Inputs(spark, folder).read("payment_reports"), settings.reports
    )


def ad_report_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage per ad account and day, showing missing days and days only pulled while still incomplete."""
    return feeds.compute_day_coverage(Inputs(spark, folder).read("feed_ad_reports"))
