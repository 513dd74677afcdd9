"""Streaming jobs that build live orders from the three webhook sources and flag refunds close to an approval."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.json_values import json_whole
from martwright.functions.text import empty_as_null, label_by_value
from martwright.functions.times import WEEK, period_index, seconds_between, within
from martwright.jobs.warehouse import Warehouse
from martwright.operators.documents import parse_json_columns
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.merges import filter_new_records
from martwright.plans import order_events
from martwright.plans.marts import Marts
from martwright.plans.order_events import (
    APPROVED,
    CANDIDATE_ORDER,
    DEDUP_GROUPS,
    REFUNDED,
    dedup_group,
)
from martwright.plans.orders import (
    deduplicate_by_channel_precedence,
    is_approved,
    is_refunded,
    order_states,
    with_order_usd,
)
from martwright.sources.keyed_tables import KeyedTable
from martwright.sources.tables import Table, partition_by_day
from martwright.streaming.inbox import Inbox, foreach_batch_sink

MATCH_WINDOW_SECONDS = WEEK

_MATCH_SALT_BUCKETS = 32

# Gateway statuses (card or APM channel) that indicate an approval or a refund.
_SIGNAL_STATUSES = {
    APPROVED: ("auth_ok", "approved"),
    REFUNDED: ("refunded", "void_ok"),
}

_ORDER_SCHEMA = """
    channel string, order_id string, order_status string, order_created_at timestamp_ntz, order_country string,
    order_original_amt decimal(18,10), order_original_currency string, order_converted_amt double,
    subscription_id string
"""
_SIGNAL_SCHEMA = """
    event_id string, event_created_at timestamp_ntz, order_id string, order_status string, amount bigint,
    currency string
"""
_MATCH_SCHEMA = """
    approval_event_id string, refund_event_id string, order_id string, approved_at timestamp_ntz,
    refunded_at timestamp_ntz, seconds_between bigint, refund_amount bigint, currency string
"""


def live_orders(warehouse: Warehouse) -> KeyedTable:
    """Return the live orders table: one row per payment or refund, based on its highest-ranked event so far."""
    return KeyedTable(
        warehouse.spark, warehouse.path("live/orders"), _ORDER_SCHEMA, "order_id"
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the highest-ranked candidate for each order and deduplication group."""
    sort_key = F.struct(
        *(term for name in CANDIDATE_ORDER for term in (F.isnull(name), F.col(name)))
    )
    ranked_candidate = F.struct(
        sort_key.alias("standing"), F.struct(*candidates.columns).alias("candidate")
    )
    best_per_group = (
        F.min(F.when(dedup_group() == name, ranked_candidate))["candidate"]
        for name in DEDUP_GROUPS
    )
    orders_df = candidates.groupBy("order_id").agg(
        F.array(*best_per_group).alias("winners")
    )
    return orders_df.select(F.inline(F.array_compact("winners")))


def stream_orders(
    inbox: Inbox, warehouse: Warehouse, lookups: Marts
) -> list[DataStreamWriter]:
    """Build the stream that upserts live orders, updating rows when a higher-priority channel or event arrives.

    The state store, which ``run_streams`` keeps on disk, holds only each order's top-ranked candidates. The
    result does not depend on arrival order, so late events are never dropped, and each micro-batch processes
    only the orders it contains.
    """

    def process_batch(best_candidates_df: DataFrame, batch_id: int) -> None:
        states_df = deduplicate_by_channel_precedence(
            order_states(best_candidates_df, lookups.mappings)
        )
        live_orders(warehouse).upsert(
            with_order_usd(states_df, lookups.rates), batch_id
        )

    gateway_df = inbox.stream("gateway_events")
    candidates = union_all(
        order_events.card_candidates(gateway_df),
        order_events.apm_candidates(gateway_df),
        order_events.subscription_candidates(inbox.stream("subscription_events")),
        order_events.store_candidates(inbox.stream("store_events"), lookups.mappings),
    )
    return [
        foreach_batch_sink(
            _select_best_candidates(candidates), warehouse, "orders", process_batch
        )
    ]


def refund_matches(warehouse: Warehouse) -> Table:
    """Return the table of matched approval and refund events, partitioned by the date of the later event."""
    return warehouse.table(
        "live/refund_matches",
        _MATCH_SCHEMA,
        partition_by_day("greatest(approved_at, refunded_at)", "match_day"),
    )


def extract_payment_signals(events_df: DataFrame) -> DataFrame:
    """Extract the gateway approval and refund events that have an order ID."""
    return (
        parse_json_columns(events_df, order_json=order_events.GATEWAY_ORDER_SCHEMA)
        .select(
            "event_id",
            "event_created_at",
            empty_as_null("order_json.order_id").alias("order_id"),
            label_by_value("order_json.status", _SIGNAL_STATUSES).alias("order_status"),
            json_whole("order_json.amount").alias("amount"),
            empty_as_null("order_json.currency").alias("currency"),
        )
        .dropna(subset=["order_id", "order_status"])
    )


def match_refunds(signals_df: DataFrame) -> DataFrame:
    """Join each approval to every refund of the same order that arrived within a week before or after it.

    The week is part of the join key, so an approval is compared only with refunds from the same or adjacent
    weeks. A hot order produces far more matches than input rows, which Spark's skew handling cannot detect,
    so the join is also salted: approvals are hashed into buckets, and each refund is replicated to all of them.
    """
    week = period_index("event_created_at", MATCH_WINDOW_SECONDS)
    approvals_df = signals_df.filter(is_approved()).select(
        F.col("event_id").alias("approval_event_id"),
        "order_id",
        F.col("event_created_at").alias("approved_at"),
        week.alias("week"),
        F.pmod(F.hash("event_id"), F.lit(_MATCH_SALT_BUCKETS)).alias("lane"),
    )
    refunds_df = signals_df.filter(is_refunded()).select(
        F.col("event_id").alias("refund_event_id"),
        "order_id",
        F.col("event_created_at").alias("refunded_at"),
        F.col("amount").alias("refund_amount"),
        "currency",
        F.explode(F.sequence(week - 1, week + 1)).alias("week"),
    )
    refunds_df = refunds_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_MATCH_SALT_BUCKETS - 1)))
    )
    delay_seconds = seconds_between("approved_at", "refunded_at")
    matched_df = null_safe_join(
        approvals_df,
        refunds_df,
        ["order_id", "week", "lane"],
        where=F.abs(delay_seconds) <= MATCH_WINDOW_SECONDS,
    )
    return matched_df.withColumn("seconds_between", delay_seconds).drop("week", "lane")


def stream_refund_matches(inbox: Inbox, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Build the stream that appends each refund match once both events have arrived, using a one-week lookback."""
    matches_table = refund_matches(warehouse)
    signals_table = warehouse.table(
        "live/payment_signals",
        _SIGNAL_SCHEMA,
        partition_by_day("event_created_at", "arrival_day"),
    )
    staging_table = warehouse.table("staging/payment_signals", _SIGNAL_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged_df = staging_table.rebuild(batch_df.distinct())
        (first_arrival,) = staged_df.agg(F.min("event_created_at")).first()
        if first_arrival is None:
            return
        signals_table.append(
            filter_new_records(
                signals_table.read_days(first_arrival.date()), staged_df, ["event_id"]
            )
        )
        recent_signals_df = signals_table.read_days(
            (first_arrival - timedelta(seconds=MATCH_WINDOW_SECONDS)).date()
        )
        matched_df = match_refunds(recent_signals_df).filter(
            within(F.greatest("approved_at", "refunded_at"), first_arrival)
        )
        existing_df = matches_table.read_days(first_arrival.date())
        matches_table.append(
            filter_new_records(
                existing_df, matched_df, ["approval_event_id", "refund_event_id"]
            )
        )

    return [
        foreach_batch_sink(
            extract_payment_signals(inbox.stream("gateway_events")),
            warehouse,
            "refund_matches",
            process_batch,
        )
    ]
