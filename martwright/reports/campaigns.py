"""Campaign performance reports: return on ad spend (ROAS), payback and unmatched ads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import CENTS_TYPE, cents, safe_divide, sum_or_zero
from martwright.functions.times import to_calendar_date
from martwright.operators.joins import null_safe_join, union_all
from martwright.plans.ads import AD_KEY
from martwright.plans.rates import ExchangeRates
from martwright.reports.acquisition import counted_orders
from martwright.sources.scratch import materialize


def with_spend_usd(spend: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Add ``spend_usd``, rounded to cents, using that day's exchange rate and falling back to the latest rate."""
    converted = rates.with_dollars(
        spend, "spend_amt", "currency_iso_code", "ad_spend_time", "spend_usd"
    )
    return converted.withColumn("spend_usd", cents("spend_usd"))


def compute_daily_roas(
    spend: DataFrame, visits: DataFrame, attributed_orders: DataFrame
) -> DataFrame:
    """Compute daily spend, traffic, last-touch revenue and ROAS per campaign.

    The three inputs are unioned and aggregated once to avoid double counting from join fan-out.
    """
    activity = union_all(
        spend.select(
            "campaign_id",
            to_calendar_date("ad_spend_time").alias("activity_date"),
            "spend_usd",
            "impression_qty",
            "click_qty",
        ),
        visits.select(
            "campaign_id",
            to_calendar_date("event_time").alias("activity_date"),
            F.lit(True).alias("is_touch"),
        ),
        attributed_orders.select(
            "campaign_id",
            to_calendar_date("touch_time").alias("activity_date"),
            "usd_amt",
        ),
    )
    return (
        activity.dropna(subset="campaign_id")
        .groupBy("campaign_id", "activity_date")
        .agg(
            sum_or_zero("spend_usd", CENTS_TYPE).alias("spend_usd"),
            sum_or_zero("impression_qty").alias("impressions"),
            sum_or_zero("click_qty").alias("clicks"),
            F.count("is_touch").alias("touches"),
            F.count("usd_amt").alias("order_count"),
            sum_or_zero("usd_amt", CENTS_TYPE).alias("revenue_usd"),
        )
        .withColumn("roas", safe_divide("revenue_usd", "spend_usd"))
    )


def compute_payback(
    spend: DataFrame, acquired_users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each campaign's cost per buyer and the first date its users' cumulative net revenue covers its spend."""
    campaign_spend = (
        spend.groupBy("campaign_id")
        .agg(cents(F.sum("spend_usd")).alias("spend_usd"))
        .filter("spend_usd > 0")
    )
    users = acquired_users.dropna(subset="campaign_id").select(
        "user_id", "acquired_at", "campaign_id"
    )
    post_acquisition_orders = materialize(counted_orders(users, orders))

    daily_revenue = (
        post_acquisition_orders.groupBy(
            "campaign_id", to_calendar_date("order_created_at").alias("day")
        )
        .agg(F.sum("net_usd").alias("net_usd"))
        .withColumn(
            "so_far",
            F.sum("net_usd").over(Window.partitionBy("campaign_id").orderBy("day")),
        )
    )
    payback = (
        campaign_spend.join(daily_revenue, "campaign_id", "left")
        .groupBy("campaign_id", "spend_usd")
        .agg(
            sum_or_zero("net_usd", CENTS_TYPE).alias("net_usd"),
            F.min(F.when(F.col("so_far") >= F.col("spend_usd"), F.col("day"))).alias(
                "payback_date"
            ),
        )
    )
    user_counts = users.groupBy("campaign_id").agg(F.count("*").alias("acquired_users"))
    purchases = post_acquisition_orders.dropna(subset="purchased_at")
    buyer_counts = purchases.groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("buyers")
    )
    return (
        payback.join(user_counts, "campaign_id", "left")
        .join(buyer_counts, "campaign_id", "left")
        .fillna(0, ["acquired_users", "buyers"])
        .withColumn("cost_per_buyer", safe_divide("spend_usd", "buyers"))
        .select(
            "campaign_id",
            "spend_usd",
            "acquired_users",
            "buyers",
            "net_usd",
            "cost_per_buyer",
            "payback_date",
        )
    )


def find_unmatched_ads(visits: DataFrame, ads: DataFrame) -> DataFrame:
    """Return ad and campaign IDs found on visits but in no ad report, with the reason for each mismatch."""
    referenced_ads = (
        visits.dropna(how="all", subset=list(AD_KEY))
        .groupBy("media_source", "campaign_id", "ad_id")
        .agg(
            F.count("*").alias("touches"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
        )
    )
    known_ads = materialize(ads.select(*AD_KEY))
    known_campaigns = known_ads.select(
        "campaign_id", F.lit(True).alias("is_known")
    ).distinct()
    reason = (
        F.when(F.col("campaign_id").isNull(), "no_campaign")
        .when(F.col("is_known"), "unknown_ad")
        .otherwise("unknown_campaign")
    )
    unmatched = null_safe_join(
        null_safe_join(referenced_ads, known_ads, AD_KEY, "left_anti"),
        known_campaigns,
        ["campaign_id"],
        "left",
    )
    return unmatched.select(
        *referenced_ads.columns[:3], reason.alias("reason"), *referenced_ads.columns[3:]
    )
