"""Reports on marketing spend, reach and attributed revenue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.ads import load_ad_dimension, load_spend_fact
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.stored_marts import open_marts
from martwright.plans import ads
from martwright.plans.marts import Marts
from martwright.queries.backfill import RUN_TIMES, RunTimes, create_temp_warehouse, runs
from martwright.reports import (
    acquisition,
    attribution,
    campaigns,
    journeys,
    reach,
    spend,
)
from martwright.settings import Settings
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize


def _load_first_visits(marts: Marts) -> DataFrame:
    return acquisition.get_first_visits(marts.classified_touches(countable=False))


def last_touch_attribution(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Attribute each approved order to the buyer's last visit within a 30-day attribution window."""
    marts = open_marts(spark, folder, warehouse)
    return attribution.attribute_last_touch(marts.marketing_orders(), marts.visits())


def multi_touch_attribution(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Allocate each order's revenue across contributing visits using linear, time-decay and position-based models."""
    marts = open_marts(spark, folder, warehouse)
    return attribution.attribute_multi_touch(marts.marketing_orders(), marts.visits())


def user_acquisition(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Report each user's acquisition source, first purchase time and revenue to date."""
    marts = open_marts(spark, folder, warehouse)
    return acquisition.user_acquisition(
        _load_first_visits(marts), marts.marketing_orders()
    )


def funnel_conversion(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count users at the visit, registration, first and repeat purchase stages, by entry funnel and platform."""
    users = user_acquisition(spark, folder, warehouse)
    return acquisition.compute_funnel_conversion(
        users, Inputs(spark, folder).read("user_extracts")
    )


def cohort_revenue(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute cumulative net revenue per acquired user, by acquisition week and source."""
    marts = open_marts(spark, folder, warehouse)
    return acquisition.compute_cohort_revenue(
        _load_first_visits(marts), marts.marketing_orders()
    )


def conversion_paths(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count journeys by their final sequence of traffic sources, and report how often each path converts."""
    marts = open_marts(spark, folder, warehouse)
    return journeys.count_conversion_paths(
        journeys.build_journey_steps(marts.visits(), marts.marketing_orders())
    )


def unmatched_touch_ads(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find ad and campaign IDs on visits that have no match in the ad reports and so cannot be attributed."""
    marts = open_marts(spark, folder, warehouse)
    return campaigns.find_unmatched_ads(marts.visits(), marts.unique_ads())


def campaign_daily_roas(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Report daily spend, traffic, attributed revenue and return on ad spend (ROAS) per campaign."""
    marts = open_marts(spark, folder, warehouse)
    visits = materialize(marts.visits().drop("user_agent"))
    attributed_orders = attribution.attribute_last_touch(
        marts.marketing_orders(), visits
    )
    return campaigns.compute_daily_roas(
        campaigns.with_spend_usd(marts.ad_spend(), marts.rates),
        visits,
        attributed_orders,
    )


def campaign_payback(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each campaign's customer acquisition cost and payback day."""
    marts = open_marts(spark, folder, warehouse)
    spend_df = campaigns.with_spend_usd(marts.ad_spend(), marts.rates)
    return campaigns.compute_payback(
        spend_df, _load_first_visits(marts), marts.marketing_orders()
    )


def spend_by_ad_version(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report weekly spend and video completion by manager, funnel and creative, using point-in-time ad attributes."""
    warehouse = create_temp_warehouse(spark, settings)
    for run in runs(spark, folder, run_times):
        since = run.start_day(settings.lookbacks.ads)
        cost_log = warehouse.cost_log.rebuild(
            run.marts.cost_log(feed_since=since, video_since=since)
        )
        ad_attributes = warehouse.unique_ads.rebuild(
            ads.unique_ads(cost_log, run.marts.mappings)
        )
        run_concurrently(
            spark,
            partial(load_ad_dimension, warehouse, ad_attributes, run.time),
            partial(load_spend_fact, warehouse, ads.ad_spend(cost_log), run.time),
        )
    return spend.spend_by_ad_version(
        warehouse.fact_ad_spend.read(), warehouse.dim_ad.read()
    )


def top_ads_per_country(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """List the top five ads by clicks for each week and country."""
    marts = open_marts(spark, folder, warehouse)
    cost_log = materialize(marts.cost_log())
    return spend.rank_top_ads(
        ads.ad_spend(cost_log), ads.unique_ads(cost_log, marts.mappings)
    )


def campaign_spend_anomalies(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Flag spikes and drops in each campaign's daily spend relative to the preceding week."""
    return spend.detect_spend_anomalies(open_marts(spark, folder, warehouse).ad_spend())


def ad_spend_reconciliation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile spend that is in the cost log but excluded from the spend fact table."""
    cost_log = materialize(open_marts(spark, folder, warehouse).cost_log())
    return spend.reconcile_spend(cost_log, ads.ad_spend(cost_log))


def ad_spend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """List spend that the feed platform restated after it had reported the complete day."""
    return spend.find_restatements(Inputs(spark, folder).read("feed_ad_reports"))


def approx_click_cost_quantiles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of cost per click by country and currency."""
    return spend.estimate_cpc_quantiles(open_marts(spark, folder, warehouse).ad_spend())


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct browsers each campaign reached, per week and overall."""
    return reach.estimate_campaign_reach(Inputs(spark, folder).read("touch_events"))


def approx_rolling_reach(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users per source, from stored daily sketches."""
    daily_sketches = reach.daily_audiences(
        open_marts(spark, folder, warehouse).classified_touches()
    )
    return reach.estimate_rolling_reach(
        create_temp_warehouse(spark).daily_audiences.rebuild(daily_sketches)
    )


def approx_audience_overlap(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the number of users shared by each pair of paid traffic sources."""
    marts = open_marts(spark, folder, warehouse)
    return reach.estimate_audience_overlap(
        marts.classified_touches(countable=False), marts.mappings
    )


def approx_heavy_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter IP addresses that account for a suspiciously large share of visit events."""
    return reach.find_heavy_hitter_ips(Inputs(spark, folder).read("touch_events"))
