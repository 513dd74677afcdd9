"""User acquisition, conversion and post-acquisition revenue reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import CENTS_TYPE, cents, safe_divide, sum_or_zero
from martwright.functions.times import WEEK, seconds_between, week_of
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.picks import first_per_key
from martwright.operators.versions import join_dimension_as_of
from martwright.plans.orders import is_approved, usd_or_zero
from martwright.sources.scratch import materialize

ENTRY_COLUMNS = ("media_source", "campaign_id", "funnel", "locale", "platform")


def get_first_visits(touches: DataFrame) -> DataFrame:
    """Return each user's first classified touch, with its timestamp as ``acquired_at``.

    The result is materialized because every report reads it twice.
    """
    first_touches = first_per_key(
        touches.dropna(subset="user_id"),
        ["user_id"],
        ["event_time", "event_id", *ENTRY_COLUMNS],
    )
    return materialize(
        first_touches.select(
            "user_id", F.col("event_time").alias("acquired_at"), *ENTRY_COLUMNS
        )
    )


def counted_orders(acquired_users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders placed at or after their user's acquisition, with that user's columns.

    ``net_usd`` is negative for refunds. ``purchased_at`` is set only for approved orders with a positive amount.
    """
    is_post_acquisition = F.col("order_created_at") >= F.col("acquired_at")
    is_purchase = is_approved() & (F.col("order_original_amt") > 0)
    return null_safe_join(
        orders.dropna(subset=["order_id", "user_id"]),
        acquired_users,
        ["user_id"],
        where=is_post_acquisition,
    ).select(
        *acquired_users.columns,
        "order_created_at",
        F.when(is_approved(), usd_or_zero()).otherwise(-usd_or_zero()).alias("net_usd"),
        F.when(is_purchase, F.col("order_created_at")).alias("purchased_at"),
    )


def user_acquisition(acquired_users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each acquired user with their purchase count, first purchase time and net revenue."""
    totals = (
        counted_orders(acquired_users, orders)
        .groupBy("user_id")
        .agg(
            F.count("purchased_at").alias("purchases"),
            F.min("purchased_at").alias("first_purchase_at"),
            cents(F.sum("net_usd")).alias("net_usd"),
        )
    )
    return acquired_users.join(totals, "user_id", "left").fillna(
        0, ["purchases", "net_usd"]
    )


def purchased_in_first_week() -> Column:
    """Return whether a user made a purchase within 168 hours of acquisition."""
    return (seconds_between("acquired_at", "first_purchase_at") <= WEEK).eqNullSafe(
        True
    )


def compute_funnel_conversion(users: DataFrame, user_extracts: DataFrame) -> DataFrame:
    """Compute conversion from visit to registration, first-week purchase and repeat purchase by entry funnel and platform."""
    members = user_extracts.select(
        F.col("id").cast("string").alias("user_id"), F.lit(True).alias("is_member")
    )
    is_registered = F.col("is_member")
    is_buyer = is_registered & purchased_in_first_week()
    return (
        users.join(members.distinct(), "user_id", "left")
        .groupBy("funnel", "platform")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if(is_registered).alias("registered"),
            F.count_if(is_buyer).alias("buyers"),
            F.count_if(is_buyer & (F.col("purchases") >= 2)).alias("repeat_buyers"),
            (F.count_if(is_buyer) / F.count("*")).alias("conversion_rate"),
        )
    )


def compute_cohort_revenue(acquired_users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute net and cumulative revenue by weeks since acquisition for each weekly cohort and media source."""
    cohort_keys = ["cohort_week", "media_source"]
    cohort_members = acquired_users.withColumn("cohort_week", week_of("acquired_at"))
    age_week = F.floor(seconds_between("acquired_at", "order_created_at") / WEEK).cast(
        "int"
    )
    weekly_totals = (
        union_all(
            cohort_members.select(
                *cohort_keys, F.lit(0).alias("week"), F.lit(1).alias("joined")
            ),
            counted_orders(cohort_members, orders).select(
                *cohort_keys, age_week.alias("week"), "net_usd"
            ),
        )
        .groupBy(*cohort_keys, "week")
        .agg(
            F.sum("joined").alias("joined"),
            sum_or_zero("net_usd", CENTS_TYPE).alias("net_usd"),
        )
    )
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("week")
    running_totals = weekly_totals.withColumns(
        {
            "cohort_users": F.sum("joined").over(cohort_window),
            "cumulative_usd": cents(F.sum("net_usd").over(cohort_window)),
            "last_quiet_week": F.coalesce(
                F.lead("week").over(cohort_window) - 1, "week"
            ),
        }
    )
    return running_totals.withColumn(
        "age_week", F.explode(F.sequence("week", "last_quiet_week"))
    ).select(
        *cohort_keys,
        "age_week",
        "cohort_users",
        cents(
            F.when(F.col("age_week") == F.col("week"), F.col("net_usd")).otherwise(0)
        ).alias("net_usd"),
        "cumulative_usd",
        safe_divide("cumulative_usd", "cohort_users").alias("usd_per_user"),
    )


def orders_with_user_version(orders: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Join each order to its user's profile as of the order time, excluding test users."""
    user_versions = dim_user.withColumn("user_id", F.col("user_id").cast("string"))
    joined = join_dimension_as_of(
        orders.dropna(subset="order_id"), user_versions, ["user_id"], "order_created_at"
    )
    return joined.filter(~F.col("is_test").eqNullSafe(True)).select(
        "channel",
        "order_id",
        "order_status",
        "order_created_at",
        "user_id",
        cents("order_converted_amt").alias("usd_amt"),
        F.col("valid_from").alias("version_from"),
        "gender",
        F.col("country").alias("user_country"),
        "relationship_status",
        "utc_timezone",
    )
