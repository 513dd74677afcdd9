"""Parse webhooks from the four order channels into candidate order states.

Every channel sends multiple events per order. Candidates share one schema, in which ``rank`` and
``tie_rank`` encode the channel's event precedence (lowest first), so a single shuffle deduplicates
all channels in both batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.json_values import json_whole
from martwright.functions.money import AMOUNT_TYPE, from_minor_units
from martwright.functions.parsing import (
    read_decimal,
    parse_epoch_millis,
    read_epoch_or_time,
    parse_timestamp,
    read_whole,
)
from martwright.functions.text import empty_as_null, label_by_value
from martwright.functions.times import epoch_seconds
from martwright.operators.documents import parse_json_columns
from martwright.plans.lookups import Mappings

# Channels that can report the same payment, highest precedence first.
WEB_CHANNELS = ("card", "apm", "subscription")
GATEWAY_CHANNELS = ("card", "apm")
CHANNELS = (*WEB_CHANNELS, "store")

APPROVED = "approved"
REFUNDED = "refunded"

# Raw gateway statuses that map to approved or refunded, by source.
INVOICE_STATUSES = {
    APPROVED: ("auth_ok", "settle_ok", "partial_settled", "approved"),
    REFUNDED: ("refunded", "void_ok"),
}
CARD_STATUSES = {APPROVED: ("auth_ok",), REFUNDED: ("void_ok", "refunded")}
CARD_REFUND_OPERATIONS = ("void", "refund")
STORE_TRANSACTION_TYPES = {APPROVED: ("income",), REFUNDED: ("outcome",)}
STORE_PLATFORMS = ("ios", "android")

# Store transactions are deduplicated across statuses, because a later purchase event reverses a refund.
DEDUP_GROUPS = (
    *(
        f"{channel} {status}"
        for channel in WEB_CHANNELS
        for status in (APPROVED, REFUNDED)
    ),
    "store",
)
# Deduplication keeps the first candidate when sorted by these columns (ascending, nulls last).
CANDIDATE_ORDER = ("rank", "tie_rank", "event_id", "invoice_id", "order_key")

_CANDIDATE_TYPES = {
    "channel": "string",
    "order_id": "string",
    "order_status": "string",
    "rank": "bigint",
    "tie_rank": "bigint",
    "event_id": "string",
    "invoice_id": "string",
    "order_key": "string",
    "order_created_at": "timestamp_ntz",
    "order_country": "string",
    "alpha3_countries": "array<string>",
    "amount": "bigint",
    "order_original_amt": AMOUNT_TYPE,
    "order_original_currency": "string",
    "order_payment_method": "string",
    "order_platform": "string",
    "product_name": "string",
    "user_id": "string",
    "subscription_id": "string",
    "product_renewal_number": "int",
    "period_days": "int",
}

GATEWAY_ORDER_SCHEMA = """struct<
    order_id string, status string, amount variant, currency string, subscription_id string,
    created_at string, updated_at string, provider_data struct<billing_address struct<country string>>
>"""
_METADATA_SCHEMA = "struct<product string, user_id string, project string>"
_TRANSACTION_SCHEMA = (
    "struct<operation string, status string, created_at string, updated_at string>"
)
_TRANSACTION_MAP_SCHEMA = "map<string, struct<operation string, status string, amount variant, card struct<country string>>>"
_INVOICE_MAP_SCHEMA = """map<string, struct<orders map<string, struct<
    id string, status string, created_at string, amount variant, retry_attempt variant
>>>>"""


def _to_candidate_schema(df: DataFrame, channel: str, **columns: Column) -> DataFrame:
    """Conform to the candidate schema, filling missing columns with null and dropping rows without a status."""
    df = df.withColumns({"channel": F.lit(channel), **columns})
    existing_columns = set(df.columns)
    select_exprs = (
        name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _CANDIDATE_TYPES.items()
    )
    return df.selectExpr(*select_exprs).filter(F.col("order_status").isNotNull())


def explode_subscription_lines(events: DataFrame) -> DataFrame:
    """Explode each event into one row per invoice order. Duplicate deliveries produce duplicate rows."""
    parsed = parse_json_columns(
        events,
        subscription_json="struct<id string, payment_type string>",
        product_json="struct<name string, currency string, period_days variant>",
        customer_json="struct<customer_account_id string>",
        invoices_json=_INVOICE_MAP_SCHEMA,
    )
    invoices = parsed.select(
        "*", F.explode("invoices_json").alias("invoice_id", "invoice")
    )
    return invoices.select(
        "*", F.explode("invoice.orders").alias("order_key", "order")
    ).select(
        "event_id",
        "invoice_id",
        "order_key",
        empty_as_null("order.id").alias("order_id"),
        empty_as_null("order.status").alias("raw_status"),
        parse_timestamp("order.created_at").alias("order_created_at"),
        json_whole("order.amount").alias("amount"),
        json_whole("order.retry_attempt", "int").alias("retry_attempt"),
        empty_as_null("subscription_json.id").alias("subscription_id"),
        empty_as_null("subscription_json.payment_type").alias("order_payment_method"),
        empty_as_null("product_json.name").alias("product_name"),
        empty_as_null("product_json.currency").alias("currency"),
        empty_as_null("customer_json.customer_account_id").alias("customer_account_id"),
        json_whole("product_json.period_days", "int").alias("period_days"),
    )


def subscription_candidates(events: DataFrame) -> DataFrame:
    """Build candidates from approved and refunded invoice lines, ranked latest first."""
    return _to_candidate_schema(
        explode_subscription_lines(events),
        "subscription",
        order_status=label_by_value("raw_status", INVOICE_STATUSES),
        rank=-epoch_seconds("order_created_at"),
        order_original_amt=from_minor_units("amount"),
        order_original_currency=F.col("currency"),
        user_id=F.col("customer_account_id"),
    )


def _gateway_orders(events: DataFrame, channel: str, **extra_schemas: str) -> DataFrame:
    parsed = parse_json_columns(
        events.filter(F.col("channel") == channel),
        order_json=GATEWAY_ORDER_SCHEMA,
        metadata_json=_METADATA_SCHEMA,
        **extra_schemas,
    )
    return parsed.withColumns(
        {
            "order_id": empty_as_null("order_json.order_id"),
            "amount": json_whole("order_json.amount"),
            "order_original_currency": empty_as_null("order_json.currency"),
            "subscription_id": empty_as_null("order_json.subscription_id"),
            "product_name": empty_as_null("metadata_json.product"),
            "user_id": empty_as_null("metadata_json.user_id"),
        }
    ).withColumn("order_original_amt", from_minor_units("amount"))


def card_candidates(events: DataFrame) -> DataFrame:
    """Build candidates from card approvals and successful refunds, ranked earliest transaction first."""
    orders = _gateway_orders(
        events,
        "card",
        transaction_json=_TRANSACTION_SCHEMA,
        transactions_json=_TRANSACTION_MAP_SCHEMA,
    )
    transaction = F.col("transaction_json")
    status = label_by_value("order_json.status", CARD_STATUSES)
    is_successful_refund = transaction["operation"].isin(*CARD_REFUND_OPERATIONS) & (
        transaction["status"] == "success"
    )
    created_at = parse_timestamp(transaction["created_at"])
    updated_at = parse_timestamp(transaction["updated_at"])
    return _to_candidate_schema(
        orders,
        "card",
        order_status=F.when((status == APPROVED) | is_successful_refund, status),
        rank=epoch_seconds(created_at),
        tie_rank=epoch_seconds(updated_at),
        order_created_at=F.when(status == APPROVED, created_at).otherwise(updated_at),
        alpha3_countries=F.array_distinct(
            F.map_values("transactions_json")["card"]["country"]
        ),
        order_payment_method=F.lit("card"),
        order_platform=empty_as_null("metadata_json.project"),
    )


def apm_candidates(events: DataFrame) -> DataFrame:
    """Build candidates from alternative payment method (APM) approvals and refunds, ranked earliest first."""
    status = F.col("order_json.status")
    order_time = F.when(
        status == REFUNDED, parse_timestamp("order_json.updated_at")
    ).otherwise(parse_timestamp("order_json.created_at"))
    return _to_candidate_schema(
        _gateway_orders(events, "apm").withColumn("order_created_at", order_time),
        "apm",
        order_status=F.when(status.isin(APPROVED, REFUNDED), status),
        rank=epoch_seconds("order_created_at"),
        alpha3_countries=F.array("order_json.provider_data.billing_address.country"),
        order_payment_method=F.lit("paypal"),
    )


def store_candidates(events: DataFrame, mappings: Mappings) -> DataFrame:
    """Build candidates from app store purchases and refunds, ranked latest event first; refunds win ties."""
    platform = F.coalesce("platform", "source")
    sales = mappings.with_entry(
        events, "excluded_product", "product_id", "excluded"
    ).filter(
        platform.isin(*STORE_PLATFORMS)
        & F.col("product_id").isNotNull()
        & F.col("excluded").isNull()
    )
    status = label_by_value("transaction_type", STORE_TRANSACTION_TYPES)
    renewal_number = read_whole("renewal_number", "int")
    is_free = (F.col("trial") == 1) | (renewal_number == 0)
    return _to_candidate_schema(
        sales,
        "store",
        order_id=F.col("transaction_id"),
        order_status=status,
        rank=-parse_epoch_millis("event_time"),
        tie_rank=(status == APPROVED).cast("bigint"),
        order_created_at=read_epoch_or_time("purchase_date"),
        order_country=F.col("country"),
        order_original_amt=F.when(is_free, F.lit(0).cast(AMOUNT_TYPE)).otherwise(
            read_decimal("usd_gross")
        ),
        order_original_currency=F.lit("USD"),
        order_payment_method=F.lit("store_payment"),
        order_platform=platform,
        product_name=F.col("product_id"),
        product_renewal_number=renewal_number,
    )


def dedup_group() -> Column:
    """Return the candidate's group in ``DEDUP_GROUPS``. One candidate is kept per order and group."""
    return F.concat_ws(
        " ", "channel", F.when(F.col("channel") != "store", F.col("order_status"))
    )


def extract_gateway_amounts(events: DataFrame) -> DataFrame:
    """Extract the order id, timestamp and amount from each gateway event, regardless of status."""
    parsed = parse_json_columns(
        events, order_json=GATEWAY_ORDER_SCHEMA, transaction_json=_TRANSACTION_SCHEMA
    )
    is_card = F.col("channel") == "card"
    created_at = F.when(is_card, F.col("transaction_json.created_at")).otherwise(
        F.col("order_json.created_at")
    )
    return parsed.select(
        "event_id",
        empty_as_null("order_json.order_id").alias("order_id"),
        parse_timestamp(created_at).alias("order_created_at"),
        from_minor_units(json_whole("order_json.amount")).alias("order_original_amt"),
        empty_as_null("order_json.currency").alias("order_original_currency"),
    ).distinct()


def extract_card_transactions(events: DataFrame, mappings: Mappings) -> DataFrame:
    """Extract each transaction's latest state and occurrence count from the histories in card events."""
    parsed = parse_json_columns(
        events.filter(F.col("channel") == "card"),
        order_json="struct<order_id string>",
        transactions_json=_TRANSACTION_MAP_SCHEMA,
    )
    transaction_state = F.struct(
        (-epoch_seconds("event_created_at")).alias("age"),
        "event_id",
        empty_as_null("shown.operation").alias("operation"),
        empty_as_null("shown.status").alias("status"),
        json_whole("shown.amount").alias("amount"),
        empty_as_null("shown.card.country").alias("card_country"),
    )
    snapshots = (
        parsed.filter(F.col("order_json.order_id") != "")
        .select("*", F.explode("transactions_json").alias("transaction_id", "shown"))
        .select(
            "order_json.order_id",
            "transaction_id",
            "event_created_at",
            transaction_state.alias("shown"),
        )
        .distinct()
    )
    transactions = snapshots.groupBy("order_id", "transaction_id").agg(
        F.min("shown").alias("latest"),
        F.count("*").alias("sightings"),
        F.min("event_created_at").alias("first_seen_at"),
    )
    return mappings.with_meaning(
        transactions, "country", "latest.card_country", "country_code"
    ).select(
        "order_id",
        "transaction_id",
        *(
            f"latest.{name}"
            for name in ("operation", "status", "amount", "card_country")
        ),
        "country_code",
        "sightings",
        "first_seen_at",
    )
