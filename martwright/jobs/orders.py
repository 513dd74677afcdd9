"""Load the subscription and marketing order fact tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.jobs.parallel import run_concurrently
from martwright.jobs.stored_marts import StoredMarts
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import prefilter_by_keys, union_all
from martwright.plans.marts import Marts, StartDays
from martwright.plans.order_events import CHANNELS, GATEWAY_CHANNELS
from martwright.plans.orders import (
    ORDER_KEY,
    deduplicate_by_channel_precedence,
    fill_from_subscriptions,
)
from martwright.settings import Lookbacks
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize, materialized, release_materialized


def get_start_dates(lookbacks: Lookbacks, as_of: date | None) -> StartDays:
    """Return the earliest arrival date to read for each channel."""
    return {
        channel: getattr(lookbacks, f"{channel}_orders").first_day(as_of)
        for channel in CHANNELS
    }


def rebuild_channel(
    warehouse: Warehouse,
    marts: Marts,
    channel: str,
    since: StartDays = None,
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Rebuild a channel's silver table, filling missing values in gateway orders from ``subscriptions``."""
    orders_df = marts.channel_orders([channel], since)
    if subscriptions is not None and channel in GATEWAY_CHANNELS:
        orders_df = fill_from_subscriptions(orders_df, subscriptions)
    return warehouse.channel_orders(channel).rebuild(orders_df)


def load_subscription_fact(
    warehouse: Warehouse, marts: Marts, load_number: int, since: StartDays = None
) -> None:
    """Rebuild the silver subscription orders and append those not yet in the fact table."""
    orders_df = rebuild_channel(warehouse, marts, "subscription", since)
    warehouse.fact_subscription_order.append_unseen(
        orders_df.withColumn("load_number", F.lit(load_number)), ORDER_KEY
    )


def load_order_facts(
    warehouse: Warehouse,
    input_dir: str,
    load_number: int,
    cutoff: date | None = None,
    since: StartDays = None,
) -> None:
    """Load both order fact tables using the events received and exchange rates stored before ``cutoff``.

    Existing rows are immutable bookings, even if data arrives late. Retry an interrupted load with the same
    ``load_number``, so an order it already wrote for one channel doesn't suppress that order's row for another.
    """
    marts = StoredMarts(Inputs(warehouse.spark, input_dir, cutoff), warehouse)
    gateway_orders_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(marts.channel_orders(GATEWAY_CHANNELS, since)),
        partial(load_subscription_fact, warehouse, marts, load_number, since),
        partial(rebuild_channel, warehouse, marts, "store", since),
    )
    _rebuild_gateway_channels(warehouse, gateway_orders_df)
    release_materialized(gateway_orders_df)

    tables = ((channel, warehouse.channel_orders(channel)) for channel in CHANNELS)
    silver_df = union_all(
        *(
            table.read().withColumn("channel", F.lit(channel))
            for channel, table in tables
        )
    )
    batch_df = deduplicate_by_channel_precedence(silver_df).withColumn(
        "load_number", F.lit(load_number)
    )
    warehouse.fact_marketing_order.append_sightings(
        batch_df, ORDER_KEY, "load_number", ["channel"], staged=silver_df
    )


def _rebuild_gateway_channels(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Rebuild both gateway channels, enriching their orders with a single scan of the subscription fact table."""
    with materialized(
        prefilter_by_keys(
            warehouse.fact_subscription_order.read(), orders_df, ORDER_KEY
        )
    ) as subscriptions:
        enriched_df = fill_from_subscriptions(orders_df, subscriptions)
        channel_dfs = {
            channel: enriched_df.filter(F.col("channel") == channel)
            for channel in GATEWAY_CHANNELS
        }
        rebuild_steps = (
            partial(warehouse.channel_orders(channel).rebuild, df)
            for channel, df in channel_dfs.items()
        )
        run_concurrently(warehouse.spark, *rebuild_steps)
