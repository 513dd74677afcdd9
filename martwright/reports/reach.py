"""Audience size estimates from mergeable sketches, which shuffle a bounded summary per group instead of every ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_epoch_timestamp
from martwright.functions.text import empty_as_null
from martwright.functions.times import to_calendar_date, week_of
from martwright.plans.lookups import Mappings
from martwright.plans.touches import with_is_paid
from martwright.sources.scratch import materialize

# A sketch with 2^lg_k entries has a standard error of about 2^(-lg_k/2): 1.1%, 0.8% and 0.4% respectively.
_REACH_SKETCH_LG_K = 13
_DAILY_SKETCH_LG_K = 14
_OVERLAP_SKETCH_LG_K = 16


def estimate_campaign_reach(events: DataFrame) -> DataFrame:
    """Estimate the distinct browsers reached by each campaign, per week and overall (null ``visit_week``).

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    deliveries = events.select(
        empty_as_null("event_data.campaign_id").alias("campaign_id"),
        week_of(parse_epoch_timestamp("event_time")).alias("visit_week"),
        empty_as_null("event_data.user_id").alias("web_id"),
    ).dropna()
    weekly_sketches = deliveries.groupBy("campaign_id", "visit_week").agg(
        F.count("*").alias("deliveries"),
        F.theta_sketch_agg("web_id", _REACH_SKETCH_LG_K).alias("visitors"),
    )
    grouping_sets = [["campaign_id", "visit_week"], ["campaign_id"]]
    return weekly_sketches.groupingSets(grouping_sets, "campaign_id", "visit_week").agg(
        F.sum("deliveries").alias("deliveries"),
        F.theta_sketch_estimate(
            F.theta_union_agg("visitors", _REACH_SKETCH_LG_K)
        ).alias("approx_visitors"),
    )


def daily_audiences(touches: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs (at most 16 KB) per source and day."""
    return (
        touches.dropna(subset="user_id")
        .groupBy("media_source", to_calendar_date("event_time").alias("activity_date"))
        .agg(
            F.count("*").alias("touches"),
            F.hll_sketch_agg("user_id", _DAILY_SKETCH_LG_K).alias("users"),
        )
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate active users over trailing windows ending on each day, using only the daily sketches."""
    date_window = Window.partitionBy("media_source").orderBy(
        F.unix_date("activity_date")
    )
    estimates = {
        f"approx_users_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("users").over(date_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(estimates).drop("users")


def estimate_audience_overlap(touches: DataFrame, mappings: Mappings) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of paid sources.

    The self-join runs on sketches rather than user rows, with at most one sketch per entry in the paid source list.
    """
    paid_touches = with_is_paid(touches.dropna(subset="user_id"), mappings).filter(
        "is_paid"
    )
    sketch = F.theta_sketch_agg("user_id", _OVERLAP_SKETCH_LG_K)
    audiences = materialize(
        paid_touches.groupBy("media_source").agg(sketch.alias("users"))
    )
    source_pairs = (
        audiences.toDF("source_a", "users_a")
        .withColumn("sources", audiences.agg(F.collect_list("media_source")).scalar())
        .withColumn("source_b", F.explode("sources"))
        .filter(F.col("source_a") < F.col("source_b"))
        .join(audiences.toDF("source_b", "users_b"), "source_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", _OVERLAP_SKETCH_LG_K)
    )
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b")), union_size
    )
    return source_pairs.select(
        "source_a",
        "source_b",
        union_size.alias("approx_union"),
        intersection_size.alias("approx_shared"),
    )


def find_heavy_hitter_ips(
    events: DataFrame,
    min_share: float = 0.0015,
    max_items_tracked: int = 20_000,
    num_shards: int = 256,
) -> DataFrame:
    """Find IP addresses whose estimated share of events exceeds ``min_share``.

    The frequent-items sketch has a count error of at most ``3.5 / max_items_tracked`` of all rows. Per-partition
    sketches are first merged into ``num_shards`` groups, so no single task has to merge them all.
    """
    addresses = events.select(empty_as_null("event_data.ip").alias("ip")).dropna()
    shard_sketches = (
        addresses.withColumn("shard", F.spark_partition_id() % num_shards)
        .groupBy("shard")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(ip, {max_items_tracked})").alias("sketch"),
        )
    )
    # At most 1 / min_share addresses can reach the threshold; fetch twice as many to allow for estimation error.
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})"
    # Spark fails when combining zero sketches; grouping by a constant key skips the combine on empty input.
    merged = shard_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"), F.expr(top_k_sql).alias("candidates")
    )
    return merged.select(
        F.inline("candidates").alias("ip", "approx_rows"), "total_rows"
    ).filter(F.col("approx_rows") > min_share * F.col("total_rows"))
