"""Monthly recurring revenue (MRR) and its weekly movements."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import CENTS_TYPE, cents, sum_or_zero
from martwright.functions.times import to_calendar_date
from martwright.operators.slices import explode_integer_range
from martwright.plans.orders import is_approved
from martwright.sources.scratch import materialize

MOVEMENT_TYPES = ("new", "expanded", "contracted", "churned", "returning")

_EPOCH_MONDAY = date(1970, 1, 5)
_DAYS_PER_MONTH = 30


def compute_weekly_mrr_movements(subscription_orders: DataFrame) -> DataFrame:
    """Compute weekly opening and closing MRR, with the subscription count and USD amount of each movement type.

    Orders must include USD amounts and ``period_days``. A subscription's end-of-week MRR is its latest payment
    normalised to 30 days, or zero if that billing period has expired. Refunds do not reduce MRR.
    """
    weekly_payments = materialize(_get_last_payment_per_week(subscription_orders))
    week_bounds = weekly_payments.agg(
        F.min("week").alias("first"), F.max("week").alias("last")
    )
    by_movement = _compute_movements(weekly_payments).groupBy("week", "movement")
    movement_totals = by_movement.agg(
        F.sum("change").alias("usd"), F.count("*").alias("subscriptions")
    )

    def sum_by_movement(column: str, data_type: str) -> list[Column]:
        values = (
            (name, F.when(F.col("movement") == name, F.col(column)))
            for name in MOVEMENT_TYPES
        )
        return [
            sum_or_zero(value, data_type).alias(f"{name}_{column}")
            for name, value in values
        ]

    by_week = (
        explode_integer_range(week_bounds, "first", "last", "week")
        .join(movement_totals, "week", "left")
        .groupBy("week")
    )
    net_change = sum_or_zero("usd", CENTS_TYPE).alias("net")
    weekly_totals = by_week.agg(
        net_change,
        *sum_by_movement("usd", CENTS_TYPE),
        *sum_by_movement("subscriptions", "bigint"),
    )
    closing_mrr = F.sum("net").over(Window.orderBy("week"))
    return weekly_totals.select(
        F.date_add(F.lit(_EPOCH_MONDAY), (7 * F.col("week")).cast("int")).alias(
            "week_start"
        ),
        cents(closing_mrr - F.col("net")).alias("opening_usd"),
        *(f"{name}_usd" for name in MOVEMENT_TYPES),
        cents(closing_mrr).alias("closing_usd"),
        *(f"{name}_subscriptions" for name in MOVEMENT_TYPES),
    )


def _get_last_payment_per_week(orders: DataFrame) -> DataFrame:
    """Return the last payment's MRR (``worth``) and expiry week (``lapses``) per subscription and ``week`` index."""
    day_index = F.datediff(to_calendar_date("order_created_at"), F.lit(_EPOCH_MONDAY))
    period_days = F.col("period_days").cast("bigint")
    payment = F.struct(
        "order_created_at",
        "order_id",
        cents(
            cents("order_converted_amt") * _DAYS_PER_MONTH / F.col("period_days")
        ).alias("worth"),
        F.floor((day_index + period_days) / 7).alias("lapses"),
    )
    return (
        orders.filter(
            is_approved() & (F.col("order_converted_amt") > 0) & (period_days > 0)
        )
        .dropna(subset=["subscription_id", "order_id", "order_created_at"])
        .groupBy("subscription_id", F.floor(day_index / 7).alias("week"))
        .agg(F.max(payment).alias("last"))
        .select("subscription_id", "week", "last.worth", "last.lapses")
    )


def _compute_movements(weekly_payments: DataFrame) -> DataFrame:
    """Classify each subscription's MRR changes. Only weeks with a payment or an expiry can produce a row."""
    subscription_window = Window.partitionBy("subscription_id").orderBy("week")
    week = F.col("week")
    expiry_week = F.col("lapses")
    zero = F.lit(0).cast(CENTS_TYPE)
    payment_event = F.struct(
        week.alias("week"),
        F.when(expiry_week > week, F.col("worth")).otherwise(zero).alias("value"),
    )
    expires_without_renewal = (expiry_week > week) & ~(
        F.col("next_paid") <= expiry_week
    ).eqNullSafe(True)
    expiry_event = F.when(
        expires_without_renewal,
        F.struct(expiry_week.alias("week"), zero.alias("value")),
    )
    with_next_payment = weekly_payments.withColumn(
        "next_paid", F.lead("week").over(subscription_window)
    )
    mrr_events = with_next_payment.select(
        "subscription_id",
        F.inline(F.array_compact(F.array(payment_event, expiry_event))),
    )

    mrr = F.col("value")
    previous_mrr = F.coalesce(F.lag("value").over(subscription_window), zero)
    had_prior_mrr = (
        F.max("value").over(
            subscription_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    movement = (
        F.when(previous_mrr == 0, F.when(had_prior_mrr, "returning").otherwise("new"))
        .when(mrr == 0, "churned")
        .otherwise(F.when(mrr > previous_mrr, "expanded").otherwise("contracted"))
    )
    return mrr_events.select(
        "week", movement.alias("movement"), (mrr - previous_mrr).alias("change")
    ).filter("change <> 0")
