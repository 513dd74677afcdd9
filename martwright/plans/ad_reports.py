"""Transform raw reports from the two ad platforms into bronze spend records."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.keys import row_hash
from martwright.functions.parsing import (
    read_day,
    read_double,
    parse_timestamp,
    read_truncated,
    read_whole,
)
from martwright.functions.times import to_calendar_date, start_of_day
from martwright.operators.evaluation import with_columns_evaluated_once
from martwright.operators.joins import union_all
from martwright.operators.picks import get_latest_records
from martwright.plans.lookups import Mappings, mapped_value_or_default
from martwright.sources.schemas import FEED_PLAIN_COLUMNS, FEED_VIDEO_COLUMNS

FEED_KEY = ("date_stop", "ad_id", "campaign_id", "country")
VIDEO_KEY = ("ad_spend_time", "ad_id", "campaign_id", "country_code")

# Default media source labels for accounts without a mapping override.
FEED_SOURCE = "Facebook_ads"
FEED_LANDING_PAGE_SOURCE = "Social_facebook"
VIDEO_SOURCE = "TikTok"
VIDEO_SPECIAL_SOURCE = "TikTok_ads"


def _filter_reports_since(
    reports: DataFrame, date_col: str, since: date | None
) -> DataFrame:
    """Filter on the raw date string to allow Parquet predicate pushdown. Valid dates sort lexicographically."""
    return (
        reports
        if since is None
        else reports.filter(F.col(date_col) >= since.isoformat())
    )


def is_valid_feed_report() -> Column:
    """Return whether a raw feed report has a parseable date."""
    return read_day("date_stop").isNotNull()


def conform_feed_reports(
    reports: DataFrame, mappings: Mappings, since: date | None = None
) -> DataFrame:
    """Return valid feed reports dated on or after ``since``, with scalar video metrics and a media source."""
    valid_df = _filter_reports_since(reports, "date_stop", since).filter(
        is_valid_feed_report()
    )
    is_landing_page = F.lower("account_name").contains("landing")
    default_source = F.when(is_landing_page, FEED_LANDING_PAGE_SOURCE).otherwise(
        FEED_SOURCE
    )
    return mappings.with_entry(
        valid_df, "feed_account", "account_id", "account"
    ).select(
        *FEED_PLAIN_COLUMNS,
        *(F.get(name, 0)["value"].alias(name) for name in FEED_VIDEO_COLUMNS),
        mapped_value_or_default("account", default_source).alias("media_source"),
        "pulled_at",
    )


def _typed_video_fields() -> dict[str, Column]:
    return {
        "ad_spend_time": to_calendar_date(parse_timestamp("dimensions.stat_time_day")),
        "spend": read_double("metrics.spend"),
        "impressions": read_whole("metrics.impressions", "int"),
        "clicks": read_whole("metrics.clicks", "int"),
        **{
            f"video_watched_{pct}": read_whole(f"metrics.video_views_p{pct}", "int")
            for pct in (25, 50, 75, 100)
        },
        "video_watched_2s": read_truncated("metrics.video_watched_2s"),
        "average_video_play": read_truncated("metrics.average_video_play"),
    }


def is_valid_video_report() -> Column:
    """Return whether a raw video report's date and all of its metrics are parseable."""
    return F.least(*(expr.isNotNull() for expr in _typed_video_fields().values()))


def conform_video_reports(
    reports: DataFrame, mappings: Mappings, since: date | None = None
) -> DataFrame:
    """Return valid video reports dated on or after ``since``, flattened and typed, with a media source."""
    typed_cols = _typed_video_fields()
    recent_df = _filter_reports_since(reports, "dimensions.stat_time_day", since)
    valid_df = with_columns_evaluated_once(recent_df, typed_cols).dropna(
        subset=list(typed_cols)
    )
    return mappings.with_entry(
        valid_df, "video_special", "advertiser_id", "special"
    ).select(
        "advertiser_id",
        "advertiser_name",
        "metrics.campaign_id",
        "metrics.campaign_name",
        F.col("metrics.adgroup_id").alias("adset_id"),
        F.col("metrics.adgroup_name").alias("adset_name"),
        "dimensions.ad_id",
        "metrics.ad_name",
        "dimensions.country_code",
        *typed_cols,
        F.when(F.col("special").isNotNull(), VIDEO_SPECIAL_SOURCE)
        .otherwise(VIDEO_SOURCE)
        .alias("media_source"),
        "pulled_at",
    )


def feed_spend(conformed: DataFrame) -> DataFrame:
    """Convert conformed feed reports to the bronze schema."""
    return _with_hashes(
        conformed.withColumn("date_stop", start_of_day("date_stop")), FEED_KEY
    )


def video_spend(conformed: DataFrame) -> DataFrame:
    """Convert conformed video reports to the bronze schema. The platform always bills in USD."""
    return _with_hashes(conformed.withColumn("currency", F.lit("USD")), VIDEO_KEY)


def _with_hashes(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    report_cols = sorted(set(df.columns) - {"pulled_at"})
    return df.withColumns(
        {"fingerprint": row_hash(*report_cols), "ad_spend_sk": row_hash(*key)}
    )


def latest_pulls(
    spend_df: DataFrame,
    key: tuple[str, ...],
    gather_by: tuple[str, ...] = (),
    attribute_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return the distinct rows of the latest pull per ad, date and country. Each pull restates the daily totals.

    If a subset of the key columns is not skewed, pass it as ``gather_by`` to partition on it. Rows are then
    shuffled only once, with a fingerprint replacing the highly repetitive ``attribute_cols``. Each distinct set
    of attributes is shuffled as a separate row and reattached to its metrics by ``gather_by`` and fingerprint.
    """
    if not gather_by:
        return get_latest_records(spend_df, key, "pulled_at", distinct=True)
    fingerprint = row_hash(*gather_by, *attribute_cols).alias("_fingerprint")
    metrics_df = spend_df.select("*", fingerprint).drop(*attribute_cols)
    attributes_df = (
        spend_df.select(*gather_by, *attribute_cols)
        .distinct()
        .select(
            *gather_by, fingerprint, F.struct(*attribute_cols).alias("_description")
        )
    )
    # Both windows lead with a hash: Spark sorts fastest on an 8-byte prefix, and ID prefixes rarely differ.
    partitioned_df = (
        union_all(metrics_df, attributes_df)
        .repartition(*gather_by)
        .withColumns(
            {"_group": F.xxhash64(*key), "_has_figures": F.isnull("_description")}
        )
    )
    latest_df = get_latest_records(
        partitioned_df,
        ("_group", "_has_figures", *key),
        "pulled_at",
        distinct=True,
        gathered=True,
    )
    attributes = F.first("_description", ignorenulls=True).over(
        Window.partitionBy("_fingerprint", *gather_by)
    )
    enriched_df = latest_df.withColumn("_description", attributes).filter(
        "_has_figures"
    )
    return enriched_df.select("*", "_description.*").select(*spend_df.columns)
