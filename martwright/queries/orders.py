"""Queries for exchange rates, the four order channels and the order fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs.orders import (
    load_order_facts,
    load_subscription_fact,
    rebuild_channel,
    get_start_dates,
)
from martwright.jobs.rates import load_exchange_rates
from martwright.plans import order_events
from martwright.plans.marts import Marts
from martwright.plans.orders import (
    deduplicate_by_channel_precedence,
    fill_from_subscriptions,
    with_order_usd,
)
from martwright.plans.rates import mark_current
from martwright.queries.backfill import (
    AS_OF_DAY,
    BACKFILL_AND_INCREMENTAL_RUN_TIMES,
    RUN_TIMES,
    RunTimes,
    create_temp_warehouse,
    runs,
)
from martwright.settings import Settings
from martwright.sources.inputs import Inputs


def _gateway_orders(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    marts = Marts.of(spark, folder)
    return rebuild_channel(
        create_temp_warehouse(spark),
        marts,
        channel,
        subscriptions=marts.channel_orders(["subscription"]),
    )


def exchange_rates(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = BACKFILL_AND_INCREMENTAL_RUN_TIMES,
) -> DataFrame:
    """Append USD cross rates to the rate table in overlapping loads, and flag each day's latest revision."""
    warehouse = create_temp_warehouse(spark)
    for run in runs(spark, folder, run_times):
        load_exchange_rates(warehouse, run.marts.inputs.read("fx_quotes"))
    return mark_current(warehouse.exchange_rates.read())


def gateway_usd_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each gateway event's amount from minor currency units to USD."""
    marts = Marts.of(spark, folder)
    return with_order_usd(
        order_events.extract_gateway_amounts(marts.inputs.read("gateway_events")),
        marts.rates,
    )


def subscription_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the invoices in subscription webhooks into one row per event and order."""
    order_lines = order_events.explode_subscription_lines(
        Inputs(spark, folder).read("subscription_events")
    )
    return order_lines.drop("period_days").distinct()


def subscription_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the approved and refunded subscription orders."""
    return rebuild_channel(
        create_temp_warehouse(spark), Marts.of(spark, folder), "subscription"
    )


def card_order_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card order's first approval and first successful refund, with the card country."""
    states = Marts.of(spark, folder).order_states(["card"])
    return states.select(
        "order_id",
        "order_status",
        "event_id",
        "order_created_at",
        "order_country",
        "amount",
        F.col("order_original_currency").alias("currency"),
        "subscription_id",
        F.col("product_name").alias("product"),
        "user_id",
        F.col("order_platform").alias("project"),
    )


def card_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the card orders, filling in a missing product or user from the matching subscription order."""
    return _gateway_orders(spark, folder, "card")


def apm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the alternative payment method (APM) orders, with billing country and subscription fallbacks."""
    return _gateway_orders(spark, folder, "apm")


def store_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the app store orders, with a refund row for each order whose latest event is a refund."""
    return rebuild_channel(
        create_temp_warehouse(spark), Marts.of(spark, folder), "store"
    )


def marketing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Union the four order channels, deduplicating payments reported by multiple web channels."""
    return Marts.of(spark, folder).marketing_orders()


def recent_orders_lookback(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF_DAY,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute an incremental batch of orders from the events in each channel's lookback window."""
    marts = Marts.of(spark, folder)
    recent_orders = marts.channel_orders(
        since=get_start_dates(settings.lookbacks, as_of)
    )
    return deduplicate_by_channel_precedence(
        fill_from_subscriptions(recent_orders, marts.channel_orders(["subscription"]))
    )


def fact_subscription_order(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Backfill the subscription fact table (three runs by default), appending only new orders in each run."""
    warehouse = create_temp_warehouse(spark)
    for run in runs(spark, folder, run_times):
        load_subscription_fact(warehouse, run.marts, run.number)
    return warehouse.fact_subscription_order.read()


def fact_marketing_order(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Backfill the order fact table with the end-to-end order job (three runs by default)."""
    warehouse = create_temp_warehouse(spark)
    load_exchange_rates(warehouse, Inputs(spark, folder).read("fx_quotes"))
    for run in runs(spark, folder, run_times):
        load_order_facts(warehouse, folder, run.number, run.cutoff)
    return warehouse.fact_marketing_order.read()


def card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the transaction histories in card webhooks into one row per transaction."""
    marts = Marts.of(spark, folder)
    return order_events.extract_card_transactions(
        marts.inputs.read("gateway_events"), marts.mappings
    )
