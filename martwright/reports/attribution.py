"""Last-touch and multi-touch attribution of approved orders to visits.

A visit is eligible for the same user's orders in the following 30 days. Joining orders to visits
would fan out for highly active users, so both are unioned into one timeline per user and processed
with running aggregates. The cost scales with the sum of visits and orders rather than their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.functions.times import DAY, MINUTE, WEEK, epoch_seconds, seconds_between
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.sequences import (
    MergeableAggregate,
    with_running_aggregates,
    max_aggregate,
    min_aggregate,
    total,
)
from martwright.plans.orders import is_approved, usd_or_zero
from martwright.plans.touches import visit_sort_struct
from martwright.sources.scratch import materialize

UNATTRIBUTED = "unattributed"
WINDOW_SECONDS = 30 * DAY
HALF_LIFE_SECONDS = WEEK
# Position-based weight given to each of the first and last visits when there are three or more.
FIRST_LAST_TOUCH_WEIGHT = 0.4

# Sort order within a second: window start, visits, window end. This makes both bounds inclusive.
_OPENS, _VISIT, _CLOSES = 0, 1, 2
_PURCHASE_COLUMNS = ("channel", "order_id", "user_id", "order_created_at", "usd_amt")
_CREDIT_COLUMNS = ("linear_orders", "linear_usd", "time_decay_usd", "position_usd")


def _get_purchases(orders: DataFrame) -> DataFrame:
    approved_orders = orders.filter(is_approved()).dropna(
        subset=["order_id", "order_created_at"]
    )
    return materialize(
        approved_orders.withColumn("usd_amt", usd_or_zero()).select(*_PURCHASE_COLUMNS)
    )


def _filter_buyer_visits(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Keep only visits by buyers. Most visitors never purchase, so their visits cannot receive credit."""
    buyer_visits = null_safe_join(
        visits,
        purchases.select("user_id").dropna().distinct(),
        ["user_id"],
        "left_semi",
    )
    return materialize(
        buyer_visits.select(
            "user_id",
            epoch_seconds("event_time").alias("second"),
            F.lit(_VISIT).alias("phase"),
            visit_sort_struct("event_id", "media_source", "campaign_id", "ad_id").alias(
                "visit"
            ),
        )
    )


def _with_timeline_aggregates(
    timeline: DataFrame, keys: list[str], **aggregates: dict[str, MergeableAggregate]
) -> DataFrame:
    return with_running_aggregates(
        timeline,
        keys,
        ["second", "phase"],
        F.floor(F.col("second") / MINUTE),
        **aggregates,
    )


def attribute_last_touch(
    orders: DataFrame, visits: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Attribute each approved order to its last eligible visit, or mark it as unattributed."""
    purchases = _get_purchases(orders)
    end_markers = purchases.withColumns(
        {"second": epoch_seconds("order_created_at"), "phase": F.lit(_CLOSES)}
    )
    timeline = union_all(end_markers, _filter_buyer_visits(visits, purchases))
    with_last_visit = _with_timeline_aggregates(
        timeline, ["user_id"], before={"last": max_aggregate("visit")}
    )
    last_touch = F.when(
        seconds_between("last.event_time", "order_created_at") <= window_seconds,
        F.col("last"),
    )
    return with_last_visit.filter(F.col("phase") == _CLOSES).select(
        *_PURCHASE_COLUMNS,
        last_touch["event_id"].alias("event_id"),
        last_touch["event_time"].alias("touch_time"),
        F.coalesce(last_touch["media_source"], F.lit(UNATTRIBUTED)).alias(
            "media_source"
        ),
        last_touch["campaign_id"].alias("campaign_id"),
        last_touch["ad_id"].alias("ad_id"),
    )


def attribute_multi_touch(
    orders: DataFrame,
    visits: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    half_life_seconds: int = HALF_LIFE_SECONDS,
) -> DataFrame:
    """Compute revenue per source and campaign under linear, time-decay and position-based attribution.

    Time is split into blocks as long as the attribution window, so each order's window spans two: from
    its start marker to the end of one block, and from the start of the next to its end marker. The first
    pass aggregates the visits in each order's window. The second sums each visit's credit from the
    windows that contain it. Running sums never use subtraction and decay weights are relative to the
    block, which avoids accumulated rounding error and growing exponents over a long history.
    """
    purchases = _get_purchases(orders)
    recency_weight = F.pow(
        2.0, F.pmod("second", F.lit(window_seconds)) / half_life_seconds
    )
    touches = _filter_buyer_visits(visits, purchases).withColumn(
        "recency", recency_weight
    )
    is_window_start = F.col("phase") == _OPENS
    # Visits in the earlier of an order's two blocks decay by one additional block length.
    block_decay = F.when(
        is_window_start, 0.5 ** (window_seconds / half_life_seconds)
    ).otherwise(1.0)

    def aggregate_by_block(
        order_windows: DataFrame, **aggregates: dict[str, MergeableAggregate]
    ) -> DataFrame:
        markers = order_windows.withColumn(
            "phase", F.explode(F.lit([_OPENS, _CLOSES]))
        ).withColumn(
            "second",
            epoch_seconds("order_created_at")
            - F.when(is_window_start, window_seconds).otherwise(0),
        )
        timeline = union_all(markers, touches).withColumn(
            "block", F.floor(F.col("second") / window_seconds)
        )
        return _with_timeline_aggregates(timeline, ["user_id", "block"], **aggregates)

    visit_aggs = {
        "visits": total(F.when(F.col("phase") == _VISIT, 1)),
        "weight": total("recency"),
        "first": min_aggregate("visit"),
        "last": max_aggregate("visit"),
    }
    partial_stats = aggregate_by_block(
        purchases,
        before=_prefix_aggregates("before", visit_aggs),
        after=_prefix_aggregates("after", visit_aggs),
    )
    in_window_stats = {
        name: F.when(is_window_start, F.col(f"after_{name}")).otherwise(
            F.col(f"before_{name}")
        )
        for name in visit_aggs
    }
    order_windows = materialize(
        partial_stats.filter(F.col("phase") != _VISIT)
        .groupBy(*_PURCHASE_COLUMNS)
        .agg(
            F.sum(in_window_stats["visits"]).alias("visits"),
            F.sum(in_window_stats["weight"] * block_decay).alias("weight"),
            F.min(in_window_stats["first"]).alias("first"),
            F.max(in_window_stats["last"]).alias("last"),
        )
        .withColumn("usd_amt", F.col("usd_amt").cast("double"))
    )

    windows_with_visits = order_windows.dropna(subset="visits")
    credits_per_visit = _order_credits_per_visit(block_decay)
    credit_timeline = aggregate_by_block(
        windows_with_visits,
        before={
            f"before_{name}": total(F.when(is_window_start, credit))
            for name, credit in credits_per_visit.items()
        },
        after={
            f"after_{name}": total(F.when(~is_window_start, credit))
            for name, credit in credits_per_visit.items()
        },
    )
    credits = union_all(
        _visit_credits(credit_timeline),
        _first_last_touch_credits(windows_with_visits),
        _unattributed_credits(order_windows),
    )
    return credits.groupBy("media_source", "campaign_id").agg(
        *(sum_or_zero(name, "double").alias(name) for name in _CREDIT_COLUMNS)
    )


def _prefix_aggregates(
    prefix: str, aggregates: dict[str, MergeableAggregate]
) -> dict[str, MergeableAggregate]:
    return {f"{prefix}_{name}": aggregate for name, aggregate in aggregates.items()}


def _middle_touch_weight() -> Column:
    return F.when(
        F.col("visits") > 2, (1 - 2 * FIRST_LAST_TOUCH_WEIGHT) / (F.col("visits") - 2)
    ).otherwise(0.0)


def _order_credits_per_visit(block_decay: Column) -> dict[str, Column]:
    """Return the credit an order assigns to each visit in its window. Time-decay credit is per unit of recency weight."""
    usd = F.col("usd_amt")
    return {
        "linear_orders": 1 / F.col("visits"),
        "linear_usd": usd / F.col("visits"),
        "time_decay_usd": usd * block_decay / F.col("weight"),
        "position_usd": usd * _middle_touch_weight(),
    }


def _visit_credits(credit_timeline: DataFrame) -> DataFrame:
    def sum_credit(name: str) -> Column:
        return F.coalesce(f"before_{name}", F.lit(0.0)) + F.coalesce(
            f"after_{name}", F.lit(0.0)
        )

    credits = {name: sum_credit(name) for name in _CREDIT_COLUMNS}
    credits["time_decay_usd"] *= F.col("recency")
    return credit_timeline.filter(
        (F.col("phase") == _VISIT) & (credits["linear_orders"] > 0)
    ).select(
        "visit.media_source",
        "visit.campaign_id",
        *(credit.alias(name) for name, credit in credits.items()),
    )


def _first_last_touch_credits(order_windows: DataFrame) -> DataFrame:
    """Return position-based credit for the first and last visits in excess of the middle-touch weight.

    A single visit counts as both first and last.
    """
    first_last_weight = F.when(F.col("visits") > 2, FIRST_LAST_TOUCH_WEIGHT).otherwise(
        0.5
    )
    return order_windows.withColumn(
        "visit", F.explode(F.array("first", "last"))
    ).select(
        "visit.media_source",
        "visit.campaign_id",
        (F.col("usd_amt") * (first_last_weight - _middle_touch_weight())).alias(
            "position_usd"
        ),
    )


def _unattributed_credits(order_windows: DataFrame) -> DataFrame:
    return order_windows.filter(F.col("visits").isNull()).select(
        F.lit(UNATTRIBUTED).alias("media_source"),
        F.lit(1.0).alias("linear_orders"),
        *(F.col("usd_amt").alias(name) for name in _CREDIT_COLUMNS[1:]),
    )
