"""Order mart: resolve candidates into a common order schema with USD amount, product type and user.

An order's approval and refund are separate rows. Every function accepts any combination of channels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.keys import row_hash
from martwright.functions.money import cents
from martwright.functions.times import add_seconds
from martwright.operators.joins import null_safe_join
from martwright.operators.picks import first_per_key
from martwright.plans.lookups import Mappings, with_mapped_member
from martwright.plans.order_events import (
    APPROVED,
    CANDIDATE_ORDER,
    GATEWAY_CHANNELS,
    REFUNDED,
    WEB_CHANNELS,
    dedup_group,
)
from martwright.plans.rates import ExchangeRates
from martwright.sources.schemas import names

ORDER_KEY = ("order_id", "order_status")
ORDER_COLUMNS = names("""
    order_sk order_id order_status order_created_at order_country order_converted_amt
    order_converted_currency order_original_amt order_original_currency order_payment_method
    order_platform product_name product_type user_id subscription_id product_renewal_number
""")

_SUBSCRIPTION_FALLBACK_COLUMNS = ("product_name", "product_type", "user_id")


def is_approved() -> Column:
    """Return whether an order row is an approval."""
    return F.col("order_status") == APPROVED


def is_refunded() -> Column:
    """Return whether an order row is a refund."""
    return F.col("order_status") == REFUNDED


def usd_or_zero() -> Column:
    """Return the order's USD amount with exact cent precision, or 0 if it could not be converted."""
    return cents(F.coalesce("order_converted_amt", F.lit(0.0)))


def channel_precedence() -> Column:
    """Return the web channel's precedence, where 1 is the highest."""
    return F.array_position(F.lit(list(WEB_CHANNELS)), F.col("channel"))


def order_states(candidates: DataFrame, mappings: Mappings) -> DataFrame:
    """Deduplicate candidates to one row per channel, order and status, with an alpha-2 country code.

    If there are multiple card countries, the lowest code is used. A store refund also emits the
    implied purchase, one second before the refund.
    """
    dedup_key = ["order_id", "contest"]
    deduplicated = first_per_key(
        candidates.withColumn("contest", dedup_group()), dedup_key, CANDIDATE_ORDER
    )
    exploded = deduplicated.withColumn("alpha3", F.explode_outer("alpha3_countries"))
    with_country = first_per_key(
        mappings.with_meaning(exploded, "country", "alpha3", "alpha2"),
        dedup_key,
        ["alpha2"],
    )
    is_store_refund = (F.col("channel") == "store") & is_refunded()
    statuses = F.when(is_store_refund, F.lit([APPROVED, REFUNDED])).otherwise(
        F.array("order_status")
    )
    return (
        with_country.withColumn("order_status", F.explode(statuses))
        .withColumn(
            "order_created_at",
            add_seconds("order_created_at", is_store_refund.cast("int")),
        )
        .withColumn("order_country", F.coalesce("order_country", "alpha2"))
        .drop("alpha3_countries", "alpha3", "alpha2", "contest")
    )


def with_order_usd(orders: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Add the converted amount and its currency."""
    converted = rates.with_dollars(
        orders,
        "order_original_amt",
        "order_original_currency",
        "order_created_at",
        "order_converted_amt",
    )
    return converted.withColumn("order_converted_currency", F.lit("USD"))


def resolve_orders(
    states: DataFrame, mappings: Mappings, id_map: DataFrame, rates: ExchangeRates
) -> DataFrame:
    """Conform order states to the common order schema, without cross-channel enrichment.

    A web id that maps to a null member id is retained on gateway orders and set to null on all others.
    """
    orders = with_mapped_member(states, id_map, "user_id")
    orders = with_order_usd(
        mappings.with_meaning(orders, "product_type", "product_name", "product_type"),
        rates,
    )
    user_id = (
        F.when(
            F.col("channel").isin(*GATEWAY_CHANNELS),
            F.coalesce("mapped_member", "user_id"),
        )
        .when(F.col("is_mapped"), F.col("mapped_member"))
        .otherwise(F.col("user_id"))
    )
    return orders.withColumns(
        {"order_sk": row_hash(*ORDER_KEY), "user_id": user_id}
    ).select("channel", *ORDER_COLUMNS)


def fill_from_subscriptions(
    orders: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Fill a gateway order's missing product and user from the matching subscription order.

    If ``subscriptions`` is omitted, the subscription rows in ``orders`` are used. This needs no join
    because each order and status has at most one row per channel.
    """
    fallback_fields = F.struct(*_SUBSCRIPTION_FALLBACK_COLUMNS)
    if subscriptions is None:
        subscription = F.max(
            F.when(F.col("channel") == "subscription", fallback_fields)
        ).over(Window.partitionBy(*ORDER_KEY))
        matched = orders.withColumn("subscription", subscription)
    else:
        matched = null_safe_join(
            orders,
            subscriptions.select(*ORDER_KEY, fallback_fields.alias("subscription")),
            ORDER_KEY,
            "left",
        )
    use_fallback = (
        F.col("channel").isin(*GATEWAY_CHANNELS) & F.col("order_id").isNotNull()
    )
    fallback = F.when(use_fallback, F.col("subscription"))
    filled_columns = {
        name: F.coalesce(name, fallback[name])
        for name in _SUBSCRIPTION_FALLBACK_COLUMNS
    }
    return matched.withColumns(filled_columns).drop("subscription")


def deduplicate_by_channel_precedence(orders: DataFrame) -> DataFrame:
    """Deduplicate web payments, keeping the highest-precedence channel. All store orders are retained."""
    precedence = F.when(F.col("channel").isin(*WEB_CHANNELS), channel_precedence())
    should_keep = precedence.isNull() | (
        precedence == F.min(precedence).over(Window.partitionBy(*ORDER_KEY))
    )
    return (
        orders.withColumn("_is_kept", should_keep).filter("_is_kept").drop("_is_kept")
    )


def get_approvals_with_refund_status(orders: DataFrame) -> DataFrame:
    """Return approved orders with a non-null id, adding ``refunded`` and the earliest refund time across channels."""
    order_window = Window.partitionBy("order_id")
    refund_columns = {
        "refunded": F.bool_or(is_refunded()).over(order_window),
        "refunded_at": F.min(F.when(is_refunded(), F.col("order_created_at"))).over(
            order_window
        ),
    }
    return (
        orders.dropna(subset="order_id")
        .withColumns(refund_columns)
        .filter(is_approved())
    )
