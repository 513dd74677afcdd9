"""Schema definitions for the raw inputs."""

from collections.abc import Iterable


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL fragment that declares every column as a string."""
    return ", ".join(f"`{name}` string" for name in names)


def columns(names: Iterable[str], **type_overrides: str) -> str:
    """Build a DDL fragment in which each column is a string unless its type is overridden."""
    return ", ".join(f"`{name}` {type_overrides.get(name, 'string')}" for name in names)


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


FEED_PLAIN_COLUMNS = names("""
    date_stop account_id account_name campaign_id campaign_name adset_id adset_name ad_id ad_name
    spend account_currency impressions clicks country
""")
FEED_VIDEO_COLUMNS = tuple(
    f"video_p{percent}_watched_actions" for percent in (25, 50, 75, 100)
)

_VIDEO_METRICS = names("""
    campaign_id campaign_name adgroup_id adgroup_name ad_name mobile_app_id spend impressions clicks
    video_views_p25 video_views_p50 video_views_p75 video_views_p100 video_watched_2s average_video_play
""")

TOUCH_FIELDS = names("""
    app_name user_id member_id token action gender zodiac_sign partner_gender partner_sign country
    locale email media_source campaign campaign_id adset_id ad_id birth_date quiz user_agent placement
    associated_id associate_id ip app_user_id app_quiz utm_medium message_id seo_referrer seo_channel
    seo_landing_page delivery_id
""")

USER_COLUMNS = names("""
    id zodiac_id birth_day birth_time name birth_place coordinates short_info push_id gender
    relationship zodiac_prefer interests send_push time_for_push utc time_for_push_by_utc created_at
    updated_at deleted_at device_ad_id device_vendor_id device_tracker_id start_version locale platform
    synced_at uuid extra_data created_by_id is_full specialist_id is_anonymous member_type
    app_instance_id media_source init_country is_fraud web_funnel web_source
""")

CONTACT_COLUMNS = names("""
    id user_id phone_number active_email mailer_id name gender birth_date platform extra_data
    created_at updated_at
""")

_TIMESTAMP_TYPE = "timestamp_ntz"
_FEED_VIDEO_ARRAY_TYPES = dict.fromkeys(
    FEED_VIDEO_COLUMNS, "array<struct<action_type string, value string>>"
)
_USER_TIMESTAMP_TYPES = dict.fromkeys(
    ("created_at", "updated_at", "deleted_at", "synced_at", "extracted_at"),
    _TIMESTAMP_TYPE,
)

INPUT_SCHEMAS = {
    "feed_ad_reports": columns(
        (*FEED_PLAIN_COLUMNS, *FEED_VIDEO_COLUMNS, "pulled_at"),
        pulled_at=_TIMESTAMP_TYPE,
        **_FEED_VIDEO_ARRAY_TYPES,
    ),
    "video_ad_reports": columns(
        names("advertiser_id advertiser_name dimensions metrics pulled_at"),
        dimensions="struct<ad_id string, country_code string, stat_time_day string>",
        metrics=f"struct<{string_columns_ddl(_VIDEO_METRICS)}>",
        pulled_at=_TIMESTAMP_TYPE,
    ),
    "touch_events": columns(
        names("event_id event_time event_created_at event_data"),
        event_created_at=_TIMESTAMP_TYPE,
        event_data=f"struct<{string_columns_ddl(TOUCH_FIELDS)}>",
    ),
    "user_id_map": "id string, member_id bigint",
    "user_extracts": columns(
        (*USER_COLUMNS, "extracted_at"),
        id="bigint",
        created_by_id="bigint",
        **_USER_TIMESTAMP_TYPES,
    ),
    "contact_extracts": columns(
        ("kind", *CONTACT_COLUMNS, "extracted_at"),
        id="bigint",
        user_id="bigint",
        **_USER_TIMESTAMP_TYPES,
    ),
    "gateway_events": columns(
        names(
            "event_id event_created_at channel order_json transaction_json metadata_json transactions_json"
        ),
        event_created_at=_TIMESTAMP_TYPE,
    ),
    "subscription_events": columns(
        names(
            "event_id event_created_at event_time subscription_json product_json customer_json invoices_json"
        ),
        event_created_at=_TIMESTAMP_TYPE,
    ),
    "store_events": columns(
        names("""
            event_id event_created_at event_time transaction_id transaction_type purchase_date trial
            renewal_number usd_gross platform source country product_id user_id
        """),
        trial="int",
    ),
    "payment_reports": "merchant string, report_type string, payload string, pulled_at timestamp_ntz",
    "fx_quotes": "currency string, exchangedate string, rate double, fetched_at timestamp_ntz",
    "ref_mappings": "entry_id bigint, kind string, term string, meaning string",
    "market_spend": "market_id bigint, spend_date string, media_source string, spend_usd string",
    "market_revenue": "market_id bigint, revenue_date string, country string, revenue_usd string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}
