"""Reports on payments and subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.stored_marts import open_marts
from martwright.plans.marts import Marts
from martwright.plans.order_events import (
    GATEWAY_CHANNELS,
    WEB_CHANNELS,
    extract_card_transactions,
    explode_subscription_lines,
)
from martwright.plans.orders import fill_from_subscriptions, with_order_usd
from martwright.reports import payments, subscriptions
from martwright.reports.recurring_revenue import compute_weekly_mrr_movements
from martwright.sources.inputs import Inputs


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile card and alternative payment method (APM) orders from webhooks against the gateway reports."""
    marts = Marts.of(spark, folder)
    return payments.reconcile_payments(
        marts.order_states(GATEWAY_CHANNELS), marts.inputs.read("payment_reports")
    )


def order_channel_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments reported by multiple web channels, showing which takes precedence and whether values differ."""
    return payments.find_channel_conflicts(
        fill_from_subscriptions(Marts.of(spark, folder).channel_orders(WEB_CHANNELS))
    )


def fx_revaluation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Revalue foreign-currency orders at the rate effective on the order date, with the variance from booked USD."""
    marts = open_marts(spark, folder, warehouse)
    return payments.revalue_orders(marts.marketing_orders(WEB_CHANNELS), marts.rates)


def revenue_cube(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build a cube of gross, refunded and net revenue by week, channel, product type and country."""
    return payments.build_revenue_cube(
        open_marts(spark, folder, warehouse).marketing_orders()
    )


def refund_rates(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute refund rate and time to refund by product, payment method and country."""
    return payments.compute_refund_rates(
        open_marts(spark, folder, warehouse).marketing_orders()
    )


def subscription_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate of each weekly subscription cohort by payment number."""
    return subscriptions.compute_retention(
        Marts.of(spark, folder).order_states(["subscription"])
    )


def recurring_revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Split weekly changes in monthly recurring revenue into new, expansion, contraction, churn and reactivation."""
    marts = Marts.of(spark, folder)
    return compute_weekly_mrr_movements(
        with_order_usd(marts.order_states(["subscription"]), marts.rates)
    )


def subscription_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscriptions by product and status at the end of every day."""
    return subscriptions.count_daily_statuses(
        Inputs(spark, folder).read("subscription_events")
    )


def payment_retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and when a retry recovered invoices whose first charge failed."""
    return subscriptions.compute_retry_recovery(
        explode_subscription_lines(Inputs(spark, folder).read("subscription_events"))
    )


def card_approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approval rate of card authorizations by week and card country."""
    marts = Marts.of(spark, folder)
    return payments.compute_approval_rates(
        extract_card_transactions(marts.inputs.read("gateway_events"), marts.mappings)
    )


def repeated_charges(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find duplicate charges with the same user, product and price within one day."""
    return payments.find_duplicate_charges(
        open_marts(spark, folder, warehouse).marketing_orders()
    )
