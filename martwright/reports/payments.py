"""Revenue, refund and payment reconciliation reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.json_values import json_whole
from martwright.functions.money import CENTS_TYPE, cents, from_minor_units, sum_or_zero
from martwright.functions.parsing import parse_timestamp
from martwright.functions.text import empty_as_null, label_by_value
from martwright.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    week_of,
)
from martwright.operators.documents import parse_json_columns
from martwright.operators.joins import null_safe_join
from martwright.operators.picks import descending, first_per_key
from martwright.operators.sequences import (
    with_running_aggregates,
    max_aggregate,
    median_from_counts,
)
from martwright.plans.order_events import (
    APPROVED,
    GATEWAY_CHANNELS,
    INVOICE_STATUSES,
    REFUNDED,
    WEB_CHANNELS,
)
from martwright.plans.orders import (
    ORDER_KEY,
    deduplicate_by_channel_precedence,
    is_approved,
    is_refunded,
    usd_or_zero,
    get_approvals_with_refund_status,
)
from martwright.plans.rates import RATE_COLUMNS, ExchangeRates, convert_to_usd
from martwright.sources.scratch import materialize

_UNPAID = "unpaid"


def reconcile_payments(gateway_orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile card and alternative-payment orders from webhooks against the latest gateway reports."""
    webhook_orders = (
        deduplicate_by_channel_precedence(gateway_orders.dropna(subset="order_id"))
        .groupBy("order_id")
        .agg(
            F.when(F.bool_or(is_refunded()), REFUNDED)
            .otherwise(APPROVED)
            .alias("webhook_status"),
            F.max(F.when(is_approved(), F.col("order_original_amt"))).alias(
                "webhook_amt"
            ),
        )
    )
    webhook_status = F.col("webhook_status")
    report_status = F.col("report_status")
    outcome = (
        F.when(report_status.isNull(), "missing_in_reports")
        .when(webhook_status.isNull(), "missing_in_webhooks")
        .when(webhook_status != report_status, "status_differs")
        .when(~F.col("webhook_amt").eqNullSafe(F.col("report_amt")), "amount_differs")
        .otherwise("match")
    )
    return (
        webhook_orders.join(_get_latest_reported_orders(reports), "order_id", "full")
        .filter(webhook_status.isNotNull() | (report_status != _UNPAID))
        .withColumn("outcome", outcome)
    )


def _get_latest_reported_orders(reports: DataFrame) -> DataFrame:
    parsed = parse_json_columns(
        reports.filter(F.col("report_type").isin(*GATEWAY_CHANNELS)),
        payload="struct<order_id string, status string, amount variant, updated_at string>",
    )
    reported_orders = parsed.select(
        empty_as_null("payload.order_id").alias("order_id"),
        parse_timestamp("payload.updated_at").alias("updated_at"),
        "pulled_at",
        empty_as_null("payload.status").alias("status"),
        from_minor_units(json_whole("payload.amount")).alias("report_amt"),
    ).dropna(subset="order_id")
    order_by = [
        descending("updated_at"),
        descending("pulled_at"),
        "status",
        "report_amt",
    ]
    status = F.coalesce(label_by_value("status", INVOICE_STATUSES), F.lit(_UNPAID))
    return first_per_key(reported_orders, ["order_id"], order_by).select(
        "order_id", status.alias("report_status"), "report_amt"
    )


def find_channel_conflicts(web_orders: DataFrame) -> DataFrame:
    """Find payments reported by multiple web channels, with the highest-precedence channel and mismatch flags."""

    def has_mismatch(*columns: str) -> Column:
        return F.min(F.struct(*columns)) != F.max(F.struct(*columns))

    reporting_channels = [
        F.max(F.when(F.col("channel") == channel, channel)) for channel in WEB_CHANNELS
    ]
    comparison = (
        web_orders.dropna(subset="order_id")
        .groupBy(*ORDER_KEY)
        .agg(
            F.concat_ws(",", *reporting_channels).alias("channels"),
            F.coalesce(*reporting_channels).alias("winner"),
            has_mismatch("order_original_amt", "order_original_currency").alias(
                "amount_differs"
            ),
            has_mismatch("user_id").alias("user_differs"),
            has_mismatch("product_name").alias("product_differs"),
            seconds_between(F.min("order_created_at"), F.max("order_created_at")).alias(
                "seconds_apart"
            ),
        )
    )
    return comparison.filter(F.col("channels") != F.col("winner"))


def revalue_orders(orders: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Revalue foreign-currency orders at the rate effective on the order date and compare with the booked USD."""
    foreign_orders = orders.filter(
        F.col("order_original_currency").isin(*RATE_COLUMNS)
    ).dropna(subset=["order_id", "order_created_at", "order_original_amt"])
    booked_usd = cents("order_converted_amt")
    revalued_usd = cents(convert_to_usd("order_original_amt", "rate"))
    return rates.with_rate_in_force(
        foreign_orders, "order_original_currency", "order_created_at"
    ).select(
        *ORDER_KEY,
        "order_created_at",
        "order_original_currency",
        "order_original_amt",
        booked_usd.alias("booked_usd"),
        "rate_date",
        revalued_usd.alias("revalued_usd"),
        cents(revalued_usd - booked_usd).alias("difference_usd"),
    )


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of revenue and buyer counts over week, channel, product type and country.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with week as the most significant bit.
    """
    dimensions = ("order_week", "channel", "product_type", "order_country")
    # The cube expands its input 16x, so pre-aggregate to one row per dimension combination and buyer.
    by_buyer = (
        orders.dropna(subset="order_created_at")
        .withColumn("order_week", week_of("order_created_at"))
        .groupBy(*dimensions, F.when(is_approved(), F.col("user_id")).alias("buyer"))
        .agg(
            F.count_if(is_approved()).alias("approvals"),
            F.count_if(is_refunded()).alias("refunds"),
            F.sum(F.when(is_approved(), usd_or_zero())).alias("gross"),
            F.sum(F.when(is_refunded(), usd_or_zero())).alias("refunded"),
            F.count_if(F.col("order_converted_amt").isNull()).alias("unconverted"),
        )
    )
    gross_usd = sum_or_zero("gross", CENTS_TYPE)
    refunded_usd = sum_or_zero("refunded", CENTS_TYPE)
    measures = {
        "approved_orders": sum_or_zero("approvals"),
        "refunded_orders": sum_or_zero("refunds"),
        "gross_usd": gross_usd,
        "refunded_usd": refunded_usd,
        "net_usd": cents(gross_usd - refunded_usd),
        "unconverted_rows": sum_or_zero("unconverted"),
        "buyers": F.count_distinct("buyer"),
    }
    return (
        by_buyer.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def compute_refund_rates(orders: DataFrame) -> DataFrame:
    """Compute the refund rate and median time to refund of approved orders by product, payment method and country."""
    group_keys = ["product_name", "order_payment_method", "order_country"]
    delay_counts = materialize(
        get_approvals_with_refund_status(orders)
        .groupBy(
            *group_keys,
            seconds_between("order_created_at", "refunded_at").alias("wait"),
        )
        .agg(F.count("*").alias("orders"), F.count_if("refunded").alias("refunds"))
    )
    totals = delay_counts.groupBy(*group_keys).agg(
        F.sum("orders").alias("approved_orders"),
        F.sum("refunds").alias("refunded_orders"),
        (F.sum("refunds") / F.sum("orders")).alias("refund_rate"),
    )
    medians = median_from_counts(delay_counts, group_keys, "wait", "orders", HOUR)
    return null_safe_join(
        totals,
        medians.withColumnRenamed("median", "median_wait_seconds"),
        group_keys,
        "left",
    )


def compute_approval_rates(transactions: DataFrame) -> DataFrame:
    """Compute the card authorisation approval rate by week and card country."""
    approval_count = F.count_if(F.col("status") == "success")
    return (
        transactions.filter(F.col("operation") == "auth")
        .groupBy(week_of("first_seen_at").alias("attempt_week"), "country_code")
        .agg(F.count("*").alias("attempts"), approval_count.alias("approvals"))
        .withColumn("approval_rate", F.col("approvals") / F.col("attempts"))
    )


def find_duplicate_charges(orders: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Find possible duplicate charges: paid orders repeating a user, product and price within ``within_seconds``."""
    purchase_key = F.struct(
        "user_id", "product_name", "order_original_amt", "order_original_currency"
    )
    charges = materialize(
        orders.filter(is_approved() & (F.col("order_original_amt") > 0))
        .dropna(subset=["user_id", "order_id", "order_created_at"])
        .select(
            purchase_key.alias("purchase"),
            F.struct("order_created_at", "order_id", "channel").alias("charge"),
        )
    )
    minute_bucket = period_index("charge.order_created_at", MINUTE)
    with_previous = with_running_aggregates(
        charges,
        ["purchase"],
        ["charge"],
        minute_bucket,
        before={"previous": max_aggregate("charge")},
    )
    return with_previous.select(
        "charge.*",
        "purchase.*",
        F.col("previous.order_id").alias("previous_order_id"),
        seconds_between("previous.order_created_at", "charge.order_created_at").alias(
            "seconds_after"
        ),
    ).filter(F.col("seconds_after") <= within_seconds)
