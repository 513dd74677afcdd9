"""Subscription lifecycle reports: retention, daily status counts and recovery of failed charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_epoch_timestamp, parse_epoch_millis
from martwright.functions.text import empty_as_null, label_by_value
from martwright.functions.times import to_calendar_date, seconds_between, week_of
from martwright.operators.documents import parse_json_columns
from martwright.operators.joins import null_safe_join
from martwright.operators.picks import descending, first_per_key
from martwright.operators.slices import explode_date_range, explode_integer_range
from martwright.plans.order_events import INVOICE_STATUSES
from martwright.plans.orders import is_approved
from martwright.sources.scratch import materialize


def compute_retention(subscription_orders: DataFrame) -> DataFrame:
    """Compute retention by payment number for each weekly cohort and product."""
    payments = subscription_orders.filter(is_approved()).dropna(
        subset=["subscription_id", "order_id", "order_created_at"]
    )
    lifetime_counts = (
        payments.groupBy("subscription_id")
        .agg(
            F.min(F.struct("order_created_at", "order_id", "product_name")).alias(
                "first"
            ),
            F.count("*").alias("paid"),
        )
        .groupBy(
            week_of("first.order_created_at").alias("cohort_week"),
            "first.product_name",
            "paid",
        )
        .count()
    )
    cohort_window = Window.partitionBy("cohort_week", "product_name")
    lifetime_desc_window = cohort_window.orderBy(F.desc("paid"))
    cumulative_counts = lifetime_counts.withColumns(
        {
            "subscriptions": F.sum("count").over(lifetime_desc_window),
            "cohort_size": F.sum("count").over(cohort_window),
            "next_shorter": F.lead("paid", default=0).over(lifetime_desc_window),
        }
    )
    return explode_integer_range(
        cumulative_counts, F.col("next_shorter") + 1, "paid", "number"
    ).select(
        "cohort_week",
        "product_name",
        F.col("number").cast("int").alias("payment_number"),
        "subscriptions",
        (F.col("subscriptions") / F.col("cohort_size")).alias("retention"),
    )


def count_daily_statuses(events: DataFrame) -> DataFrame:
    """Count end-of-day subscriptions by product and status, and how many entered that status that day.

    Aggregates only the changes and forward-fills their running totals, avoiding a row per subscription per day.
    """
    changes = materialize(_count_status_changes(events))
    status_window = Window.partitionBy("product_name", "status").orderBy("day")
    last_day = changes.agg(F.max("day")).scalar()
    running_totals = changes.withColumns(
        {
            "subscriptions": F.sum("change").over(status_window),
            "until": F.date_sub(F.lead("day").over(status_window), 1),
        }
    ).withColumn("until", F.coalesce("until", last_day))
    return explode_date_range(
        running_totals.filter(F.col("subscriptions") > 0), "day", "until", "status_date"
    ).select(
        "status_date",
        "product_name",
        "status",
        "subscriptions",
        F.when(F.col("status_date") == F.col("day"), F.col("entered"))
        .otherwise(0)
        .alias("entered"),
    )


def _count_status_changes(events: DataFrame) -> DataFrame:
    parsed = parse_json_columns(
        events,
        subscription_json="struct<id string, status string>",
        product_json="struct<name string>",
    )
    state = F.struct(
        empty_as_null("product_json.name").alias("product_name"),
        empty_as_null("subscription_json.status").alias("status"),
    )
    state_events = parsed.select(
        empty_as_null("subscription_json.id").alias("id"),
        to_calendar_date(parse_epoch_timestamp("event_time")).alias("day"),
        parse_epoch_millis("event_time").alias("millis"),
        "event_id",
        state.alias("state"),
    ).dropna(subset=["id", "day"])
    daily_states = first_per_key(
        state_events, ["id", "day"], [descending("millis"), "event_id"]
    ).withColumn(
        "previous", F.lag("state").over(Window.partitionBy("id").orderBy("day"))
    )
    is_new_status = F.col("previous").isNull() | ~F.col("previous.status").eqNullSafe(
        F.col("state.status")
    )
    deltas = F.stack(
        F.lit(2), "state", F.lit(1), is_new_status, "previous", F.lit(-1), F.lit(False)
    )
    return (
        daily_states.select("day", deltas.alias("counted", "change", "entered"))
        .dropna(subset="counted")
        .groupBy("day", "counted.product_name", "counted.status")
        .agg(F.sum("change").alias("change"), F.count_if("entered").alias("entered"))
    )


def compute_retry_recovery(invoice_lines: DataFrame) -> DataFrame:
    """Return invoices whose first charge failed, with the first successful retry, if any."""
    invoice_keys = ["subscription_id", "invoice_id"]
    attempts = materialize(
        invoice_lines.dropna(subset="subscription_id")
        .groupBy(*invoice_keys, "order_key")
        .agg(
            F.min("order_created_at").alias("time"),
            F.bool_or(label_by_value("raw_status", INVOICE_STATUSES).isNotNull()).alias(
                "is_paid"
            ),
        )
        .dropna(subset="time")
        .select(
            *invoice_keys, F.struct("time", "order_key").alias("attempt"), "is_paid"
        )
    )
    failed_invoices = (
        attempts.groupBy(*invoice_keys)
        .agg(
            F.min("attempt").alias("first"),
            F.min(F.when(F.col("is_paid"), F.col("attempt"))).alias("first_paid"),
        )
        .filter(~F.col("first").eqNullSafe(F.col("first_paid")))
    )
    failed_at = F.min("first.time")
    recovered_at = F.min("first_paid.time")
    attempts_until_paid = F.count_if(F.col("attempt") <= F.col("first_paid")).cast(
        "int"
    )
    return (
        null_safe_join(attempts, failed_invoices, invoice_keys)
        .groupBy(*invoice_keys)
        .agg(
            failed_at.alias("failed_at"),
            F.count("*").cast("int").alias("attempts"),
            F.when(recovered_at.isNotNull(), attempts_until_paid).alias(
                "recovered_attempt"
            ),
            recovered_at.alias("recovered_at"),
            seconds_between(failed_at, recovered_at).alias("seconds_to_recover"),
        )
    )
