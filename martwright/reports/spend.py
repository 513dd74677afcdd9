"""Ad spend reports and data quality checks. Window functions run only over daily or per-pull aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import AMOUNT_TOTAL_TYPE, safe_divide, sum_or_zero
from martwright.functions.parsing import read_day, read_decimal
from martwright.functions.text import token_as_null
from martwright.functions.times import to_calendar_date, week_of
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.picks import descending, top_n_per_key
from martwright.operators.versions import join_dimension_as_of
from martwright.plans.ads import AD_KEY
from martwright.sources.scratch import materialize

_SPEND_DAY_COLUMN = "ad_spend_time"


def spend_by_ad_version(fact_ad_spend: DataFrame, dim_ad: DataFrame) -> DataFrame:
    """Aggregate weekly spend and video completion by each ad's manager, funnel and creative type as of spend time."""
    views_25_pct = F.col("video_time_25_pct_qty")
    views_100_pct = F.col("video_time_100_pct_qty")
    has_video_metrics = views_25_pct.isNotNull() & views_100_pct.isNotNull()
    return (
        join_dimension_as_of(fact_ad_spend, dim_ad, AD_KEY, _SPEND_DAY_COLUMN)
        .groupBy(
            week_of(_SPEND_DAY_COLUMN).alias("spend_week"),
            "manager",
            "funnel",
            "ad_media_type",
            "currency_iso_code",
        )
        .agg(
            sum_or_zero("spend_amt", AMOUNT_TOTAL_TYPE).alias("spend_amt"),
            sum_or_zero("impression_qty").alias("impressions"),
            sum_or_zero("click_qty").alias("clicks"),
            F.count_distinct(F.struct(*AD_KEY)).alias("ads"),
            safe_divide(
                F.sum(F.when(has_video_metrics, views_100_pct)),
                F.sum(F.when(has_video_metrics, views_25_pct)),
            ).alias("video_completion"),
        )
    )


def rank_top_ads(spend: DataFrame, ads: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` ads by clicks for each week and country, with their click share."""
    market_keys = ["spend_week", "country_iso_code"]
    ad_clicks = materialize(
        spend.dropna(subset=["ad_id", "country_iso_code"])
        .groupBy(
            week_of(_SPEND_DAY_COLUMN).alias("spend_week"), "country_iso_code", *AD_KEY
        )
        .agg(
            sum_or_zero("click_qty").alias("clicks"),
            sum_or_zero("impression_qty").alias("impressions"),
        )
        .filter(F.col("clicks") > 0)
    )
    market_totals = ad_clicks.groupBy(*market_keys).agg(
        F.sum("clicks").alias("market_clicks")
    )
    top_ads = top_n_per_key(
        ad_clicks,
        market_keys,
        [descending("clicks"), "impressions", *AD_KEY],
        top_n,
        "ad_rank",
    )
    return null_safe_join(
        top_ads.join(market_totals, market_keys), ads, AD_KEY, "left"
    ).select(
        *market_keys,
        "ad_rank",
        *AD_KEY,
        "ad_name",
        "funnel",
        "clicks",
        "impressions",
        safe_divide("clicks", "market_clicks").alias("click_share"),
    )


def detect_spend_anomalies(
    spend: DataFrame,
    factor: int = 3,
    baseline_days: int = 7,
    min_baseline_days: int = 4,
) -> DataFrame:
    """Find days when a campaign's spend is above ``factor`` or below ``1 / factor`` times its trailing daily mean."""
    series_keys = ["campaign_id", "currency_iso_code"]
    daily_spend = (
        spend.dropna(subset="spend_amt")
        .groupBy(*series_keys, to_calendar_date(_SPEND_DAY_COLUMN).alias("spend_date"))
        .agg(F.sum("spend_amt").cast(AMOUNT_TOTAL_TYPE).alias("spend_amt"))
    )
    baseline_window = (
        Window.partitionBy(*series_keys)
        .orderBy(F.unix_date("spend_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_spend.withColumns(
        {
            "baseline_days": F.count("*").over(baseline_window).cast("int"),
            "baseline": F.sum("spend_amt")
            .over(baseline_window)
            .cast(AMOUNT_TOTAL_TYPE),
        }
    )
    # Multiply by low-precision decimals instead of dividing to avoid rounding errors at the threshold.
    baseline = F.col("baseline")
    multiplier = F.lit(factor).cast("decimal(3,0)")
    scaled_spend = F.col("spend_amt") * F.col("baseline_days").cast("decimal(3,0)")
    direction = F.when(scaled_spend > baseline * multiplier, "spike").when(
        scaled_spend * multiplier < baseline, "drop"
    )
    return (
        with_baseline.filter(
            (F.col("baseline_days") >= min_baseline_days)
            & (baseline > 0)
            & direction.isNotNull()
        )
        .withColumns(
            {
                "baseline_mean": safe_divide(baseline, "baseline_days"),
                "direction": direction,
            }
        )
        .drop("baseline")
    )


def reconcile_spend(cost_log: DataFrame, spend: DataFrame) -> DataFrame:
    """Reconcile the cost log against the fact table by day and currency, breaking down differences by cause."""
    join_keys = ["spend_date", "currency"]
    amount = read_decimal("spend")
    log_totals = cost_log.groupBy(
        to_calendar_date("event_time").alias("spend_date"), "currency"
    ).agg(
        F.count("*").alias("log_rows"),
        F.count_if(amount.isNull()).alias("unreadable_rows"),
        sum_or_zero(amount, AMOUNT_TOTAL_TYPE).alias("logged_spend"),
        sum_or_zero(
            F.when(token_as_null("campaign_id").isNull(), amount), AMOUNT_TOTAL_TYPE
        ).alias("no_campaign_spend"),
    )
    fact_totals = spend.groupBy(
        to_calendar_date(_SPEND_DAY_COLUMN).alias("spend_date"),
        F.col("currency_iso_code").alias("currency"),
    ).agg(sum_or_zero("spend_amt", AMOUNT_TOTAL_TYPE).alias("fact_spend"))
    residual_spend = (
        F.col("logged_spend") - F.col("no_campaign_spend") - F.col("fact_spend")
    )
    return (
        null_safe_join(log_totals, fact_totals, join_keys, "left")
        .fillna(0, ["fact_spend"])
        .withColumn("displaced_spend", residual_spend.cast(AMOUNT_TOTAL_TYPE))
    )


def find_restatements(feed_reports: DataFrame) -> DataFrame:
    """Find spend values that the feed platform restated after it had already reported the completed day."""
    series_keys = [*AD_KEY, "spend_date", "country"]
    spend_by_pull = (
        feed_reports.withColumn("spend_date", read_day("date_stop"))
        .groupBy(*series_keys, "pulled_at")
        .agg(F.max(read_decimal("spend")).alias("new_spend"))
        .dropna(subset=["spend_date", "new_spend"])
    )
    pull_window = Window.partitionBy(*series_keys).orderBy("pulled_at")
    with_previous = spend_by_pull.withColumns(
        {
            "previous_spend": F.lag("new_spend").over(pull_window),
            "previous_pull": F.lag("pulled_at").over(pull_window),
        }
    )
    spend_change = F.col("new_spend") - F.col("previous_spend")
    return with_previous.filter(
        (spend_change != 0) & (to_calendar_date("previous_pull") > F.col("spend_date"))
    ).select(
        *series_keys,
        "pulled_at",
        "previous_spend",
        "new_spend",
        spend_change.cast(AMOUNT_TOTAL_TYPE).alias("spend_change"),
        F.datediff(to_calendar_date("pulled_at"), "spend_date").alias("days_late"),
    )


def estimate_cpc_quantiles(spend: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 cost per click, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        safe_divide("spend_amt", "click_qty"), list(quantiles.values()), accuracy
    )
    return (
        spend.filter((F.col("spend_amt") > 0) & (F.col("click_qty") > 0))
        .groupBy("country_iso_code", "currency_iso_code")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_stale_spend(fact_ad_spend: DataFrame, latest_spend: DataFrame) -> DataFrame:
    """Find days and currencies where the fact table is stale, e.g. after changes outside its lookback window."""
    combined = union_all(
        fact_ad_spend.select(
            _SPEND_DAY_COLUMN,
            "currency_iso_code",
            F.col("spend_amt").alias("fact_spend"),
        ),
        latest_spend.select(
            _SPEND_DAY_COLUMN,
            "currency_iso_code",
            F.col("spend_amt").alias("latest_spend"),
        ),
    )
    return (
        combined.groupBy(
            to_calendar_date(_SPEND_DAY_COLUMN).alias("spend_date"), "currency_iso_code"
        )
        .agg(
            *(
                sum_or_zero(name, AMOUNT_TOTAL_TYPE).alias(name)
                for name in ("fact_spend", "latest_spend")
            )
        )
        .withColumn(
            "missed_spend",
            (F.col("latest_spend") - F.col("fact_spend")).cast(AMOUNT_TOTAL_TYPE),
        )
        .filter(F.col("missed_spend") != 0)
    )
