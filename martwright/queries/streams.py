"""Queries that replay historical data through the streaming jobs in batches, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.warehouse import Warehouse
from martwright.plans.marts import Marts
from martwright.queries.backfill import create_temp_warehouse
from martwright.sources.inputs import Inputs
from martwright.streaming import orders, spend, touches, traffic, users
from martwright.streaming.inbox import replay_history


def _replay_into_warehouse(
    spark: SparkSession, folder: str, define: Callable, *input_names: str
) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    replay_history(Inputs(spark, folder), input_names, warehouse, define)
    return warehouse


def stream_touch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest visit events, deduplicating by event ID across redeliveries and restarts."""
    return touches.live_events_table(
        _replay_into_warehouse(spark, folder, touches.stream_events, "touch_events")
    ).read()


def stream_fact_user_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visit events from raw files into bronze, classify them and load the visit fact table."""
    define = partial(touches.stream_visit_fact, lookups=Marts.of(spark, folder))
    return _replay_into_warehouse(
        spark, folder, define, "touch_events"
    ).fact_user_log.read()


def stream_ad_spend_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert live campaign spend so that restated values are not double-counted."""
    return spend.campaign_spend(
        _replay_into_warehouse(
            spark, folder, spend.stream_campaign_spend, "feed_ad_reports"
        )
    ).read()


def stream_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain user attribute history ordered by change time, handling late-arriving versions."""
    return users.user_history(
        _replay_into_warehouse(
            spark, folder, users.stream_user_history, "user_extracts"
        )
    ).read()


def stream_marketing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live order table from three webhook streams, updating rows as higher-precedence events arrive."""
    define = partial(orders.stream_orders, lookups=Marts.of(spark, folder))
    warehouse = _replay_into_warehouse(
        spark, folder, define, "gateway_events", "subscription_events", "store_events"
    )
    return orders.live_orders(warehouse).read()


def stream_refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Join refund and approval webhooks by order as they arrive, to alert on refunds shortly after approval."""
    return orders.refund_matches(
        _replay_into_warehouse(
            spark, folder, orders.stream_refund_matches, "gateway_events"
        )
    ).read()


def stream_hourly_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per hour and source, separating out events that arrive more than three days late."""
    warehouse = _replay_into_warehouse(
        spark, folder, traffic.stream_hourly_touches, "touch_events"
    )
    return traffic.hourly_touches(warehouse).read().drop("batch_id")


def stream_touch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize visits by browser, allowing late-arriving visits to extend or merge sessions."""
    warehouse = _replay_into_warehouse(
        spark, folder, traffic.stream_sessions, "touch_events"
    )
    return traffic.browser_sessions(warehouse).read().drop("batch_id")
