"""Visit mart: transform raw web events into one classified row per visit."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import row_hash
from martwright.functions.parsing import parse_epoch_timestamp
from martwright.functions.text import bounded_text, empty_as_null, label_by_keywords
from martwright.functions.times import to_calendar_date, within
from martwright.operators.picks import get_earliest_records, first_per_key
from martwright.plans.ads import ad_surrogate_key
from martwright.plans.lookups import (
    Mappings,
    mapped_value_or_default,
    with_mapped_member,
)
from martwright.sources.schemas import TOUCH_FIELDS, names

VISIT_KEY = ("event_time", "app_name", "event_name", "user_id")

# Bronze columns required for classification.
CLASSIFICATION_INPUT_COLUMNS = names("""
    event_id event_time event_created_at app_name user_id member_id action quiz locale media_source
    seo_channel placement user_agent campaign_id ad_id
""")

ORGANIC = "organic"

# User agent keywords for platform detection; the first matching platform is used.
PLATFORM_KEYWORDS = {"ios": ("iPhone", "iPad", "iOS"), "android": ("Android",)}

# Paid sources whose links have no usable ad id.
SOURCES_WITHOUT_AD_IDS = ("google", "bing", "aqgoogle")

# Maximum length of the funnel, locale and source labels, in characters.
_MAX_LABEL_LENGTH = 254


def flatten_touches(events: DataFrame) -> DataFrame:
    """Flatten payload fields into columns and add a hash of the raw row, dropping rows without an event id."""
    fields = {name: empty_as_null(f"event_data.{name}") for name in TOUCH_FIELDS}
    fields["user_agent"] = bounded_text("event_data.user_agent")
    envelope_columns = ("event_id", "event_time", "event_created_at")
    content_hash = row_hash(
        *envelope_columns, *(f"event_data.{name}" for name in TOUCH_FIELDS)
    )
    return events.filter(F.col("event_id").isNotNull()).select(
        F.xxhash64(content_hash, F.col("event_data").isNull()).alias("fingerprint"),
        *envelope_columns,
        *(value.alias(name) for name, value in fields.items()),
    )


def first_day_deliveries(touches: DataFrame, distinct: bool = True) -> DataFrame:
    """Return the rows from each event id's earliest arrival date, dropping exact duplicates if ``distinct``."""
    return get_earliest_records(
        touches.distinct() if distinct else touches,
        ["event_id"],
        to_calendar_date("event_created_at"),
    )


def with_is_paid(df: DataFrame, mappings: Mappings) -> DataFrame:
    """Add ``is_paid`` based on the media source; unmapped sources are treated as unpaid."""
    mapped = mappings.with_meaning(df, "paid_source", "media_source", "is_paid")
    return mapped.withColumn("is_paid", F.col("is_paid").eqNullSafe("true"))


def classify_touches(
    touches: DataFrame, mappings: Mappings, id_map: DataFrame, since: date | None = None
) -> DataFrame:
    """Derive the user, event, funnel, source and platform for touches with a valid time on or after ``since``.

    Shared and bookmarked links retain their ad ids, so ad ids are kept only for paid traffic or
    when the source is null.
    """
    valid_touches = touches.withColumn(
        "event_time", parse_epoch_timestamp("event_time")
    ).dropna(subset="event_time")
    enriched = with_mapped_member(
        valid_touches.filter(within("event_time", since)), id_map, "user_id"
    )
    enriched = with_is_paid(
        mappings.with_entry(enriched, "quiz_funnel", "quiz", "quiz_entry"), mappings
    )

    source = F.col("media_source")
    is_paid = F.col("is_paid")
    user_id = F.when(F.col("is_mapped"), F.col("mapped_member")).otherwise(
        F.coalesce("member_id", "user_id")
    )
    is_organic_search = (source == ORGANIC) & F.col("seo_channel").isNotNull()
    labels = {
        "funnel": mapped_value_or_default("quiz_entry", F.col("quiz")),
        "locale": F.when(F.col("locale") == "ja", "jp").otherwise(F.col("locale")),
        "media_source": F.when(is_organic_search, "SEO").otherwise(
            F.coalesce(source, F.lit(ORGANIC))
        ),
    }
    keep_ad_id = source.isNull() | (is_paid & ~source.isin(*SOURCES_WITHOUT_AD_IDS))
    return enriched.select(
        "event_id",
        "event_time",
        "event_created_at",
        "app_name",
        user_id.alias("user_id"),
        F.when(F.col("action") == "update", "web_remarketing")
        .otherwise("web_marketing")
        .alias("event_name"),
        *(
            label.substr(1, _MAX_LABEL_LENGTH).alias(name)
            for name, label in labels.items()
        ),
        "placement",
        F.coalesce(
            label_by_keywords("user_agent", PLATFORM_KEYWORDS), F.lit("web")
        ).alias("platform"),
        "user_agent",
        F.when(is_paid, F.col("campaign_id")).alias("campaign_id"),
        F.when(keep_ad_id, F.col("ad_id")).alias("ad_id"),
    )


def visits(classified_touches: DataFrame) -> DataFrame:
    """Keep the earliest-arriving touch per user, second, app and event name, and add surrogate keys."""
    sort_columns = names(
        "event_created_at event_id placement platform user_agent ad_id campaign_id media_source"
    )
    return first_per_key(classified_touches, VISIT_KEY, sort_columns).select(
        row_hash(*VISIT_KEY).alias("user_log_sk"),
        ad_surrogate_key(),
        F.lit(None).cast("bigint").alias("non_paid_source_sk"),
        *names(
            "event_id user_id event_time app_name event_name placement platform user_agent"
        ),
        *names("ad_id campaign_id media_source"),
    )


def visit_sort_struct(*extra_columns: str) -> Column:
    """Build a struct that sorts a user's visits by time, event name and app (nulls last), followed by ``extra_columns``."""
    return F.struct(
        "event_time",
        "event_name",
        F.col("app_name").isNull().alias("lacks_app"),
        "app_name",
        *extra_columns,
    )


def summarize_non_paid_sources(visits_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Aggregate unpaid visits by source and placement, with first and last seen times and a visit count."""
    group_key = ("media_source", "placement")
    sources = visits_df.groupBy(*group_key).agg(
        F.min("event_time").alias("first_seen_at"),
        F.max("event_time").alias("last_seen_at"),
        F.count("*").alias("touches"),
    )
    unpaid_sources = with_is_paid(sources, mappings).filter(~F.col("is_paid"))
    return unpaid_sources.select(
        row_hash(*group_key).alias("non_paid_source_sk"), *sources.columns
    )
