"""Queries that ingest payment gateway reports into the landing and bronze layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.parallel import run_concurrently
from martwright.jobs.payment_reports import land_reports, load_reports
from martwright.plans.payment_reports import parse_report_records
from martwright.queries.backfill import (
    BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    RunTimes,
    create_temp_warehouse,
    runs,
)
from martwright.reports.feeds import reconcile_landing
from martwright.settings import ReportLayout, Settings
from martwright.sources.inputs import Inputs


def _bronze_report(
    spark: SparkSession,
    folder: str,
    layout: ReportLayout,
    run_times: RunTimes,
    settings: Settings,
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, settings)
    for run in runs(spark, folder, run_times):
        reports = run.marts.inputs.read(
            "payment_reports", run.start_day(settings.lookbacks.payment_reports)
        )
        load_reports(warehouse, parse_report_records(reports, layout), layout)
    return warehouse.bronze_reports(layout).read()


def payment_report_landing(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Land the reports as flat JSON records, and reconcile them with the source per merchant and time slice."""
    warehouse = create_temp_warehouse(spark, settings)
    reports = Inputs(spark, folder).read("payment_reports")
    layouts = settings.reports
    landed_reports = run_concurrently(
        spark,
        *(partial(land_reports, warehouse, reports, layout) for layout in layouts)
    )
    return reconcile_landing(reports, dict(zip(layouts, landed_reports)))


def bronze_card_report(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append new versions of reported card orders to bronze, ignoring changes that only affect the secured flag."""
    return _bronze_report(spark, folder, settings.card_report, run_times, settings)


def bronze_apm_report(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append new versions of reported alternative payment method (APM) orders to bronze."""
    return _bronze_report(spark, folder, settings.apm_report, run_times, settings)


def bronze_subscription_report(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append the earliest reported record for each subscription order and status to bronze."""
    return _bronze_report(
        spark, folder, settings.subscription_report, run_times, settings
    )
