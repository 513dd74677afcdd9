"""Web visit events and the visit fact table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.stored_marts import open_marts
from martwright.jobs.touches import (
    archive_events,
    read_archived_events,
    load_touch_log,
    stage_events,
)
from martwright.plans.marts import Marts
from martwright.plans.touches import summarize_non_paid_sources
from martwright.queries.backfill import (
    AS_OF_DAY,
    BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    RunTimes,
    create_temp_warehouse,
    runs,
    backfill_visit_fact,
)
from martwright.reports.feeds import summarize_daily_arrivals, parse_staged_payloads
from martwright.reports.journeys import build_sessions
from martwright.settings import Settings
from martwright.sources.inputs import Inputs


def touch_payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stage visit events with the payload serialized as JSON, then parse selected fields from it."""
    staged = stage_events(
        create_temp_warehouse(spark), Inputs(spark, folder).read("touch_events")
    )
    return parse_staged_payloads(staged, ["campaign", "quiz", "user_agent"])


def touch_day_folder_scan(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF_DAY,
    settings: Settings = Settings(),
) -> DataFrame:
    """Archive visit events in daily partitions, then read and summarize only those in the lookback window."""
    warehouse = create_temp_warehouse(spark, settings)
    archive_events(warehouse, Inputs(spark, folder).read("touch_events"))
    return summarize_daily_arrivals(
        read_archived_events(
            warehouse, settings.lookbacks.touch_log.first_day(as_of), as_of
        )
    )


def bronze_touch_log(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flatten daily event partitions into bronze in two overlapping loads, skipping IDs seen on earlier days."""
    warehouse = create_temp_warehouse(spark, settings)
    archive_events(warehouse, Inputs(spark, folder).read("touch_events"))
    for run in runs(spark, folder, run_times):
        last_day = run.cutoff.date() - timedelta(days=1) if run.cutoff else None
        first_day = run.start_day(settings.lookbacks.touch_log)
        load_touch_log(warehouse, read_archived_events(warehouse, first_day, last_day))
    return warehouse.bronze_touch_log.read()


def classified_touches(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Rebuild the touches with their resolved user, event name, funnel, source and platform."""
    return create_temp_warehouse(spark).classified_touches.rebuild(
        Marts.of(spark, folder).classified_touches(since)
    )


def fact_user_log(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
) -> DataFrame:
    """Append each user's new visits to the visit fact table in two loads split by arrival time."""
    return backfill_visit_fact(spark, folder, run_times).read()


def dim_non_paid_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dimension of non-paid traffic sources and placements."""
    marts = Marts.of(spark, folder)
    return create_temp_warehouse(spark).dim_non_paid_source.rebuild(
        summarize_non_paid_sources(marts.visits(), marts.mappings)
    )


def touch_sessions(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Sessionize each user's visits and return each session with its entry source."""
    return build_sessions(open_marts(spark, folder, warehouse).visits())
