"""Queries for ad reports, the ad dimension and the spend fact table."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.ads import (
    AdPlatform,
    feed_platform,
    load_ad_dimension,
    load_spend_fact,
    video_platform,
)
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.warehouse import Warehouse
from martwright.plans.ads import build_concatenated_keys
from martwright.plans.campaigns import with_campaign_attributes
from martwright.plans.marts import Marts
from martwright.queries.backfill import (
    BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    RUN_TIMES,
    PipelineRun,
    RunTimes,
    materialize_batches,
    create_temp_warehouse,
    runs,
)
from martwright.settings import Settings
from martwright.sources.inputs import Inputs


def _land_reports(
    spark: SparkSession, folder: str, platform_of: Callable[[Warehouse], AdPlatform]
) -> AdPlatform:
    marts = Marts.of(spark, folder)
    platform = platform_of(create_temp_warehouse(spark))
    platform.land(marts.inputs.read(platform.input_name), marts.mappings)
    return platform


def _load_bronze_reports(
    spark: SparkSession,
    folder: str,
    platform_of: Callable[[Warehouse], AdPlatform],
    run_times: RunTimes,
) -> DataFrame:
    marts = Marts.of(spark, folder)
    platform = platform_of(create_temp_warehouse(spark))

    def get_load_args(run: PipelineRun) -> tuple:
        reports = run.marts.inputs.read(platform.input_name, run.previous_time)
        return (
            platform.days_reported(reports, marts.mappings),
            run.previous_time,
            run.cutoff,
        )

    landing_task = partial(
        platform.land, marts.inputs.read(platform.input_name), marts.mappings
    )
    _, *load_args = run_concurrently(
        spark,
        landing_task,
        *(partial(get_load_args, run) for run in runs(spark, folder, run_times))
    )
    for report_dates, pulled_from, pulled_before in load_args:
        platform.load(report_dates, pulled_from, pulled_before)
    return platform.bronze.read().drop("pulled_at")


def feed_report_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land feed platform reports with their media source as date-partitioned JSON, and read them back."""
    return _land_reports(spark, folder, feed_platform).landed()


def video_report_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten and cast valid video platform reports, land them as date-partitioned JSON, and read them back."""
    return _land_reports(spark, folder, video_platform).landed()


def bronze_feed_ad_spend(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
) -> DataFrame:
    """Upsert landed feed reports into bronze, keeping the latest pull per ad, day and country."""
    return _load_bronze_reports(spark, folder, feed_platform, run_times)


def bronze_video_ad_spend(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
) -> DataFrame:
    """Upsert landed video reports into bronze, keeping the latest pull per ad, day and country."""
    return _load_bronze_reports(spark, folder, video_platform, run_times)


def ad_cost_log(
    spark: SparkSession,
    folder: str,
    feed_since: date | None = None,
    video_since: date | None = None,
) -> DataFrame:
    """Rebuild the cost log, which combines both platforms' bronze spend in a common all-string schema."""
    cost_log = Marts.of(spark, folder).cost_log(
        feed_since=feed_since, video_since=video_since
    )
    return create_temp_warehouse(spark).cost_log.rebuild(cost_log)


def campaign_name_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse locale, funnel, manager, budget mode and goal from each distinct campaign name in the ad reports."""
    marts = Marts.of(spark, folder)
    feed_names = marts.inputs.read("feed_ad_reports").select("campaign_name")
    video_names = marts.inputs.read("video_ad_reports").select("metrics.campaign_name")
    return with_campaign_attributes(
        feed_names.union(video_names).dropna().distinct(), marts.mappings
    )


def unique_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the deduplicated ads table with each ad's latest cleaned and classified attributes."""
    return create_temp_warehouse(spark).unique_ads.rebuild(
        Marts.of(spark, folder).unique_ads()
    )


def dim_ad(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill the ad dimension (three runs by default), keeping each version of an ad's attributes (SCD Type 2)."""
    warehouse = create_temp_warehouse(spark, settings)

    def build_ad_batch(run: PipelineRun) -> DataFrame:
        return run.marts.unique_ads(run.start_day(settings.lookbacks.ads))

    for run, batch in materialize_batches(
        spark, runs(spark, folder, run_times), build_ad_batch
    ):
        load_ad_dimension(warehouse, batch, run.time)
    return warehouse.dim_ad.read().drop("version")


def ad_spend_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the typed spend table with one row per ad, day and country."""
    return create_temp_warehouse(spark).ad_spend.rebuild(
        Marts.of(spark, folder).ad_spend()
    )


def fact_ad_spend(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill the spend fact table (three runs by default), upserting the days in each run's lookback window."""
    warehouse = create_temp_warehouse(spark, settings)
    for run in runs(spark, folder, run_times):
        load_spend_fact(
            warehouse,
            run.marts.ad_spend(run.start_day(settings.lookbacks.ads)),
            run.time,
        )
    return warehouse.fact_ad_spend.read()


def ad_key_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Derive hierarchical hash keys from concatenated IDs, and flag ads whose concatenated IDs collide."""
    return build_concatenated_keys(Inputs(spark, folder).read("feed_ad_reports"))
