"""Daily spend and revenue by market, used as inputs to the media mix model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.parsing import read_day, read_decimal
from martwright.functions.times import to_calendar_date
from martwright.operators.joins import null_safe_join
from martwright.operators.slices import explode_date_range
from martwright.plans.orders import is_approved, usd_or_zero
from martwright.sources.scratch import materialize

# Longer gaps between orders (e.g. after an outlier date) are treated as missing data rather than zero sales.
_RECORD_GAP_DAYS = 28


def build_country_markets(
    ad_spend: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return daily USD spend and approved order revenue, treating each country (including null) as a market.

    Revenue is zero-filled for every market on every day covered by the order history. Earlier spend is
    retained because its effect carries over into that period.
    """
    spend = materialize(
        ad_spend.filter(F.col("spend_usd") > 0)
        .groupBy(
            F.col("country_iso_code").alias("market"),
            to_calendar_date("ad_spend_time").alias("day"),
            "media_source",
        )
        .agg(F.sum("spend_usd").alias("spend"))
    )
    sales = materialize(
        orders.filter(is_approved() & F.col("order_created_at").isNotNull())
        .groupBy(
            F.col("order_country").alias("market"),
            to_calendar_date("order_created_at").alias("day"),
        )
        .agg(F.sum(usd_or_zero()).cast("double").alias("revenue"))
    )
    gap_days = F.datediff(F.lead("day").over(Window.orderBy("day")), "day")
    fill_end_date = F.when(
        gap_days <= _RECORD_GAP_DAYS, F.date_add("day", gap_days - 1)
    ).otherwise(F.col("day"))
    covered_days = explode_date_range(
        sales.select("day").distinct().withColumn("until", fill_end_date),
        "day",
        "until",
        "day",
    )

    markets = spend.select("market").union(sales.select("market")).distinct()
    markets = markets.withColumn(
        "days", covered_days.agg(F.collect_list("day")).scalar()
    )
    calendar = markets.select("market", F.explode("days").alias("day"))
    return spend, null_safe_join(calendar, sales, ["market", "day"], "left").fillna(
        0.0, ["revenue"]
    )


def build_trial_markets(
    market_spend: DataFrame, market_revenue: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse and deduplicate spend and revenue from the regional budget trials.

    Unparseable rows are dropped. Days without valid revenue are treated as missing, not zero.
    """
    market = F.col("market_id").alias("market")
    spend = market_spend.select(
        market,
        read_day("spend_date").alias("day"),
        "media_source",
        read_decimal("spend_usd").alias("spend"),
    )
    revenue = market_revenue.select(
        market,
        read_day("revenue_date").alias("day"),
        read_decimal("revenue_usd").cast("double").alias("revenue"),
    )
    return (
        spend.dropna(subset=["day", "spend"]).distinct(),
        revenue.dropna(subset=["day", "revenue"]).distinct(),
    )
