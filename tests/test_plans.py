"""Tests for physical plan properties that matter on a large cluster but are not visible in small-scale results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import union_all
from martwright.operators.merges import merge_latest_records
from martwright.operators.picks import first_per_key, get_latest_records
from martwright.operators.sequences import with_running_aggregates, total
from martwright.plans.lookups import with_mapped_member
from martwright.plans.marts import Marts
from martwright.session import session_settings
from tests.support.plans import get_physical_plan

VIEWS = ("unique_ads", "ad_spend", "marketing_orders", "assembled_users", "visits")
# Shuffle limit for each view's initial plan. Shuffles of small lookup tables are counted on every use.
MAX_SHUFFLES = {
    "unique_ads": 9,
    "ad_spend": 14,
    "marketing_orders": 14,
    "assembled_users": 6,
    "visits": 8,
}

# Scale down Spark's thresholds so that a few megabytes are planned like terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def marts(spark, data_root) -> Marts:
    return Marts.of(spark, str(data_root / "sf0.001"))


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which one user accounts for a third of the rows."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 240_000, 1, 16).selectExpr(
            "if(id % 3 = 0, 'hot', string(id)) AS user_id", "id AS time"
        )


def _largest_task_share(df) -> float:
    """Return the fraction of rows processed by the largest task.

    Spark detects skew by size in bytes, so ``time`` is read too: the hot key alone compresses to almost nothing.
    """
    task_stats_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("time"))
    )
    row_counts = [row_count for _, row_count, _ in task_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("view", VIEWS)
def test_marts_avoid_python_udfs_and_cross_joins(marts, view):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(getattr(marts, view)())
    )


def test_each_json_document_is_parsed_once(marts):
    assert get_physical_plan(marts.order_states(["card"])).count("parseJson") == 4


def test_visits_prune_unused_payload_fields(spark, marts):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        read_schemas = " ".join(
            re.findall("ReadSchema: .*", get_physical_plan(marts.visits()))
        )
    assert "user_agent" in read_schemas
    assert "seo_landing_page" not in read_schemas


def test_lookback_filters_are_pushed_down_to_parquet_scan(spark, marts):
    start_date = date(2025, 4, 1)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert "GreaterThanOrEqual(date_stop,2025-04-01)" in get_physical_plan(
            marts.ad_spend(start_date)
        )
        assert "GreaterThanOrEqual(event_created_at,2025-04-01" in get_physical_plan(
            marts.order_states(["apm"], {"apm": start_date})
        )


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        first_per_key(skewed, ["user_id"], ["time"])
    ).split("Exchange")[-1]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_member_lookup_distributes_skewed_web_id_across_tasks(spark, skewed):
    id_map_df = spark.range(50_000).selectExpr("string(id) AS id", "id AS member_id")
    assert (
        _largest_task_share(
            with_mapped_member(skewed, id_map_df, "user_id").where("is_mapped IS NULL")
        )
        < 0.1
    )


def test_get_latest_records_uses_skew_join_for_hot_key_with_tied_rows(skewed):
    pulls_df = skewed.withColumn(
        "pull",
        F.explode(
            F.when(F.col("user_id") == "hot", F.lit([1])).otherwise(F.lit([0, 1]))
        ),
    )
    latest_df = get_latest_records(pulls_df, ["user_id"], "pull")
    latest_df.collect()
    assert "skew=true" in get_physical_plan(latest_df)


def test_running_aggregates_distribute_skewed_user_across_tasks(skewed):
    aggregated_df = with_running_aggregates(
        skewed,
        ["user_id"],
        ["time"],
        F.floor(F.col("time") / 600),
        before={"sum": total("time")},
    )
    assert _largest_task_share(aggregated_df.where("sum IS NOT NULL")) < 0.1


@pytest.mark.parametrize(("view", "at_most"), MAX_SHUFFLES.items())
def test_marts_stay_within_shuffle_limit(marts, view, at_most):
    assert (
        get_physical_plan(getattr(marts, view)()).count("Exchange hashpartitioning")
        <= at_most
    )


def test_merge_latest_records_shuffles_each_side_once_and_keys_twice(skewed):
    pulls_df = skewed.withColumn(
        "pulled_at", F.timestamp_seconds("time").cast("timestamp_ntz")
    )
    existing_df = pulls_df.where("time < 900")
    batch_df = pulls_df.where("time BETWEEN 600 AND 1500")
    merged_df = union_all(
        *merge_latest_records(existing_df, batch_df, ["user_id"], "pulled_at")
    )
    merged_df.collect()
    assert (
        get_physical_plan(merged_df)
        .split("== Initial Plan ==")[0]
        .count("- Exchange hashpartitioning")
        == 4
    )
