"""The ad mart: a cross-platform cost log, and the ad dimension and daily spend derived from it.

Ads and spend can also be built from a *pull log*, which still contains duplicates and superseded pulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName
from martwright.functions.keys import concat_key, hash_concat_key, row_hash
from martwright.functions.parsing import read_decimal, read_whole
from martwright.functions.text import (
    contains_any,
    pack_strings,
    plain_digits,
    token_as_null,
    unpack_strings,
)
from martwright.functions.times import to_calendar_date, start_of_day
from martwright.operators.joins import (
    null_safe_join,
    split_duplicate_candidates,
    union_all,
)
from martwright.operators.picks import SortOrder, descending, first_per_key
from martwright.plans.ad_reports import latest_pulls
from martwright.plans.campaigns import with_campaign_attributes
from martwright.plans.lookups import Mappings, mapped_value_or_default
from martwright.sources.schemas import names

COST_LOG_COLUMNS = names("""
    event_time country_code media_source advertiser_id advertiser_name campaign_id campaign_name
    adset_id adset_name ad_id ad_name ad_short_name impressions clicks spend currency video_watched_25
    video_watched_50 video_watched_75 video_watched_100 video_watched_2s avg_play_time app_name platform
""")
AD_COLUMNS = names("""
    ad_id ad_short_name ad_name ad_media_type adset_id adset_name campaign_id campaign_name
    advertiser_id advertiser_name locale funnel funnel_target_unit media_source app_name platform
    manager budget_optimisation campaign_goal
""")
AD_KEY = ("ad_id", "campaign_id")
SPEND_KEY = ("ad_spend_time", *AD_KEY, "country_iso_code")

# Keywords in a lowercased ad name that identify a video creative.
VIDEO_KEYWORDS = (".mp4", ".mov", "video")
# Fallback business unit when neither the funnel nor the advertiser is mapped.
DEFAULT_BUSINESS_UNIT = "web_app"

# The grain at which pulls restate data. Date formats differ by platform, so keys never collide across platforms.
_REPORT_KEY = ("event_time", "ad_id", "campaign_id", "country_code")
# Ad attributes that repeat across dates and countries.
_ATTRIBUTE_COLUMNS = names("""
    media_source advertiser_id advertiser_name campaign_name adset_id adset_name ad_name ad_short_name
    currency app_name platform
""")
_METRIC_COLUMNS = tuple(
    name for name in COST_LOG_COLUMNS if name not in (*_REPORT_KEY, *_ATTRIBUTE_COLUMNS)
)
_VIDEO_QUARTILES = (25, 50, 75, 100)
_FEED_RENAMES = {
    "date_stop": "event_time",
    "country": "country_code",
    "account_id": "advertiser_id",
    "account_name": "advertiser_name",
    "account_currency": "currency",
    **{
        f"video_p{pct}_watched_actions": f"video_watched_{pct}"
        for pct in _VIDEO_QUARTILES
    },
}
_VIDEO_RENAMES = {"ad_spend_time": "event_time", "average_video_play": "avg_play_time"}


def ad_surrogate_key() -> Column:
    """Return the ``ad_sk`` shared by the ad dimension, the spend fact and the visit fact."""
    return row_hash(*AD_KEY).alias("ad_sk")


def cost_log(feed_df: DataFrame, video_df: DataFrame) -> DataFrame:
    """Union both platforms' bronze spend into a common schema of string columns."""
    return build_pull_log(feed_df, video_df).drop("pulled_at")


def build_pull_log(feed_df: DataFrame, video_df: DataFrame) -> DataFrame:
    """Union both platforms' spend into the cost log schema, keeping ``pulled_at``."""
    video_df = video_df.withColumnsRenamed(_VIDEO_RENAMES).withColumn(
        "spend", plain_digits("spend")
    )
    return _to_log_schema(feed_df.withColumnsRenamed(_FEED_RENAMES)).union(
        _to_log_schema(video_df)
    )


def _to_log_schema(df: DataFrame) -> DataFrame:
    existing_cols = set(df.columns)
    cast_exprs = (
        f"CAST({name if name in existing_cols else 'NULL'} AS string) AS {name}"
        for name in COST_LOG_COLUMNS
    )
    return df.selectExpr(*cast_exprs, "pulled_at")


def deduplicate_cost_log(
    log_df: DataFrame, gather_by: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate a pull log into a cost log, or return a cost log as is. See ``latest_pulls`` for ``gather_by``."""
    if "pulled_at" not in log_df.columns:
        return log_df
    packed_df = log_df.withColumn("_figures", pack_strings(*_METRIC_COLUMNS)).drop(
        *_METRIC_COLUMNS
    )
    return (
        latest_pulls(packed_df, _REPORT_KEY, gather_by, _ATTRIBUTE_COLUMNS)
        .withColumn("_figures", unpack_strings("_figures"))
        .withColumns(
            {
                name: F.col("_figures")[index]
                for index, name in enumerate(_METRIC_COLUMNS)
            }
        )
        .select(*COST_LOG_COLUMNS)
    )


def _select_ranking_candidates(
    log_df: DataFrame, columns: Sequence[ColumnOrName], order_by: SortOrder
) -> DataFrame:
    """Select ``columns`` from the deduplicated rows that could rank first under ``order_by``.

    For a pull log this is one row per report key, which costs half as much as deduplicating the full log.
    """
    if "pulled_at" not in log_df.columns:
        return log_df.select(*columns)
    report_key_cols = {f"reported_{name}": F.col(name) for name in _REPORT_KEY}
    pulls_df = log_df.withColumns(report_key_cols).select(
        *columns, *report_key_cols, "pulled_at"
    )
    return first_per_key(
        pulls_df, list(report_key_cols), [descending("pulled_at"), *order_by]
    ).drop(*report_key_cols, "pulled_at")


def unique_ads(log_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Return the latest cleaned and classified attributes for each ad, and each campaign reported without ads."""
    attribute_cols = names(
        "ad_name adset_id adset_name campaign_name advertiser_id advertiser_name"
    )
    sparse_cols = names("ad_short_name app_name platform")
    cleaned_cols = {
        name: token_as_null(name) for name in (*AD_KEY, *attribute_cols, *sparse_cols)
    }
    has_ad = cleaned_cols["ad_id"].isNotNull()
    cleaned_cols |= {
        name: F.when(has_ad, cleaned_cols[name]) for name in ("adset_id", "adset_name")
    }
    cleaned_cols["event_time"] = to_calendar_date("event_time")
    columns = [
        "media_source",
        *(expr.alias(name) for name, expr in cleaned_cols.items()),
    ]
    order_by = [descending("event_time"), *attribute_cols, "media_source", *sparse_cols]
    valid_df = log_df.filter(has_ad | cleaned_cols["campaign_id"].isNotNull())
    latest_df = first_per_key(
        _select_ranking_candidates(valid_df, columns, order_by), AD_KEY, order_by
    )
    return _classify_ads(
        with_campaign_attributes(latest_df, mappings, names_from=log_df), mappings
    ).select(
        ad_surrogate_key(),
        *AD_COLUMNS,
        row_hash(*AD_COLUMNS).alias("fingerprint"),
        "event_time",
    )


def _classify_ads(ads: DataFrame, mappings: Mappings) -> DataFrame:
    ads = mappings.with_entry(ads, "funnel_unit", "funnel", "by_funnel")
    ads = mappings.with_entry(
        ads, "advertiser_unit", "advertiser_name", "by_advertiser"
    )
    return ads.withColumns(
        {
            "ad_media_type": F.when(
                contains_any(F.lower("ad_name"), VIDEO_KEYWORDS), "Video"
            ).otherwise("Static"),
            "funnel_target_unit": mapped_value_or_default(
                "by_funnel",
                mapped_value_or_default("by_advertiser", DEFAULT_BUSINESS_UNIT),
            ),
        }
    )


def ad_spend(log_df: DataFrame) -> DataFrame:
    """Return typed spend with one row per ad, date and country.

    Campaign-level rows are summed first. If a key still has multiple rows, such as when it is billed in
    two currencies, the row with the highest spend is kept. The spend reconciliation reports what is dropped.
    """
    measures = {
        "impression_qty": read_whole("impressions", "int").cast("bigint"),
        "click_qty": read_whole("clicks", "int").cast("bigint"),
        "spend_amt": read_decimal("spend"),
        **{
            f"video_time_{pct}_pct_qty": read_whole(f"video_watched_{pct}", "int")
            for pct in _VIDEO_QUARTILES
        },
        "video_time_2s_qty": read_whole("video_watched_2s", "int"),
        "video_time_avg_qty": read_decimal("avg_play_time"),
    }
    ad_id = token_as_null("ad_id")
    campaign_id = token_as_null("campaign_id")
    typed_cols = [
        ad_id.alias("ad_id"),
        campaign_id.alias("campaign_id"),
        start_of_day(to_calendar_date("event_time")).alias("ad_spend_time"),
        token_as_null("country_code").alias("country_iso_code"),
        F.col("currency").alias("currency_iso_code"),
        "media_source",
        *(expr.alias(name) for name, expr in measures.items()),
    ]
    order_by = [descending("spend_amt"), "media_source", "currency_iso_code", *measures]
    ad_level_df = _select_ranking_candidates(
        log_df.filter(campaign_id.isNotNull() & ad_id.isNotNull()), typed_cols, order_by
    )
    campaign_level_df = (
        deduplicate_cost_log(log_df.filter(ad_id.isNull() & campaign_id.isNotNull()))
        .select(*typed_cols)
        .groupBy(*SPEND_KEY, "media_source", "currency_iso_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("impression_qty", "click_qty", "spend_amt")
            )
        )
    )
    # Nearly all cost log keys are unique and can skip the shuffle. A pull log is too expensive to rescan for the split.
    candidates_df, *unique_dfs = (
        (ad_level_df,)
        if "pulled_at" in log_df.columns
        else split_duplicate_candidates(ad_level_df, SPEND_KEY)
    )
    deduplicated_df = union_all(
        first_per_key(union_all(candidates_df, campaign_level_df), SPEND_KEY, order_by),
        *unique_dfs,
    )
    return deduplicated_df.select(
        row_hash(*SPEND_KEY).alias("ad_spend_sk"), ad_surrogate_key(), "*"
    )


def build_concatenated_keys(feed_reports: DataFrame) -> DataFrame:
    """Build keys by hashing IDs concatenated without a separator, and flag ads whose keys collide.

    The warehouse's own keys hash each ID separately. These are for systems keyed on the concatenated string.
    """
    key_text = concat_key(*AD_KEY).alias("ad_key_text")
    collisions_df = (
        feed_reports.select(*AD_KEY)
        .distinct()
        .groupBy(key_text)
        .agg((F.count("*") > 1).alias("is_ambiguous"))
        .filter("is_ambiguous")
    )
    keys_df = (
        feed_reports.select(*AD_KEY, "date_stop", "country")
        .distinct()
        .select("*", key_text)
    )
    return (
        null_safe_join(keys_df, collisions_df, ["ad_key_text"], "left")
        .fillna(False, ["is_ambiguous"])
        .withColumn("ad_sk", hash_concat_key("ad_key_text"))
        .withColumn("ad_spend_sk", hash_concat_key("ad_sk", "date_stop", "country"))
    )
