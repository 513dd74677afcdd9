"""Warehouse table definitions: paths, schemas and partitioning.

Where possible, large tables are partitioned by a date that is part of their key, so a load
reads and rewrites only the partitions affected by its batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.ads import AD_COLUMNS, AD_KEY, COST_LOG_COLUMNS
from martwright.settings import ExtractLayout, ReportLayout, Settings
from martwright.sources.schemas import (
    FEED_PLAIN_COLUMNS,
    FEED_VIDEO_COLUMNS,
    INPUT_SCHEMAS,
    TOUCH_FIELDS,
    columns,
    names,
    string_columns_ddl,
)
from martwright.sources.tables import (
    JsonTable,
    Partitioning,
    Table,
    partition_by_day,
    partition_by_month,
    partition_by_validity,
)

_FEED_REPORT_COLUMNS = (*FEED_PLAIN_COLUMNS, *FEED_VIDEO_COLUMNS, "media_source")
_VIDEO_ADS_DDL = f"""
    ad_spend_time date,
    {string_columns_ddl(names("advertiser_id advertiser_name campaign_id campaign_name adset_id adset_name ad_id ad_name"))}
"""
_VIDEO_METRICS_DDL = """
    impressions int, clicks int, country_code string, video_watched_25 int, video_watched_50 int,
    video_watched_75 int, video_watched_100 int, video_watched_2s int, average_video_play int, media_source string
"""
_PULLED_AT_DDL = "pulled_at timestamp_ntz"
_SPEND_HASHES_DDL = "fingerprint bigint, ad_spend_sk bigint"
_AD_DDL = f"ad_sk bigint, {string_columns_ddl(AD_COLUMNS)}, fingerprint bigint"
_AD_SPEND_DDL = """
    ad_spend_sk bigint, ad_sk bigint, ad_id string, campaign_id string, ad_spend_time timestamp_ntz,
    country_iso_code string, currency_iso_code string, impression_qty bigint, click_qty bigint,
    spend_amt decimal(28,10), video_time_25_pct_qty int, video_time_50_pct_qty int, video_time_75_pct_qty int,
    video_time_100_pct_qty int, video_time_2s_qty int, video_time_avg_qty decimal(18,10)
"""
_RATES_DDL = """
    fingerprint bigint, rate_date date, usd_to_eur double, usd_to_gbp double, usd_to_mxn double,
    first_fetched_at timestamp_ntz
"""
_ORDER_DDL = """
    order_sk bigint, order_id string, order_status string, order_created_at timestamp_ntz, order_country string,
    order_converted_amt double, order_converted_currency string, order_original_amt decimal(18,10),
    order_original_currency string, order_payment_method string, order_platform string, product_name string,
    product_type string, user_id string, subscription_id string, product_renewal_number int
"""
_BOOKED_ORDER_DDL = f"{_ORDER_DDL}, load_number int"
_USER_DDL = """
    user_id bigint, user_name string, email string, gender string, country string, birth_day date,
    birth_place string, relationship_status string, utc_timezone string, phone_number string, fingerprint bigint
"""
_TOUCH_ENVELOPE_DDL = (
    "event_id string, event_time string, event_created_at timestamp_ntz"
)
_CLASSIFIED_TOUCH_DDL = """
    event_id string, event_time timestamp_ntz, event_created_at timestamp_ntz, app_name string, user_id string,
    event_name string, funnel string, locale string, media_source string, placement string, platform string,
    user_agent string, campaign_id string, ad_id string
"""
_VISIT_DDL = """
    user_log_sk bigint, ad_sk bigint, non_paid_source_sk bigint, event_id string, user_id string,
    event_time timestamp_ntz, app_name string, event_name string, placement string, platform string,
    user_agent string, ad_id string, campaign_id string, media_source string
"""
_NON_PAID_SOURCE_DDL = """
    non_paid_source_sk bigint, media_source string, placement string, first_seen_at timestamp_ntz,
    last_seen_at timestamp_ntz, touches bigint
"""
_SCD2_DDL = (
    "version int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean"
)
_INSERTION_TIME_DDL = "insertion_time timestamp_ntz"

_BY_ARRIVAL_DAY = partition_by_day("event_created_at", "arrival_day")
_BY_ORDER_MONTH = partition_by_month("order_created_at", "order_month")


class Warehouse:
    """Catalog of the tables under a root directory, laid out as ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        table = self.table

        self.staged_rates = table("staging/exchange_rates", _RATES_DDL)
        self.exchange_rates = table("reference/exchange_rates", _RATES_DDL)

        # Rows for the same ad repeat long names, so sorting by ad greatly improves file and shuffle compression.
        ad_sort_columns = ("campaign_id", "ad_id")
        self.staged_feed_ad_spend = table(
            "staging/feed_ad_spend",
            f"{string_columns_ddl(_FEED_REPORT_COLUMNS)}, {_PULLED_AT_DDL}",
            None,
            "date_stop",
            *ad_sort_columns,
            "country",
        )
        self.bronze_feed_ad_spend = table(
            "bronze/feed_ad_spend",
            f"{_SPEND_HASHES_DDL}, {columns(_FEED_REPORT_COLUMNS, date_stop='timestamp_ntz')}, {_PULLED_AT_DDL}",
            partition_by_day("date_stop", "spend_day"),
            "date_stop",
        )
        self.staged_video_ad_spend = table(
            "staging/video_ad_spend",
            f"{_VIDEO_ADS_DDL}, spend double, {_VIDEO_METRICS_DDL}, {_PULLED_AT_DDL}",
            None,
            "ad_spend_time",
            *ad_sort_columns,
            "country_code",
        )
        self.bronze_video_ad_spend = table(
            "bronze/video_ad_spend",
            f"{_SPEND_HASHES_DDL}, {_VIDEO_ADS_DDL}, spend double, currency string, {_VIDEO_METRICS_DDL}, {_PULLED_AT_DDL}",
            partition_by_day("ad_spend_time", "spend_day"),
        )
        self.cost_log = table("silver/cost_log", string_columns_ddl(COST_LOG_COLUMNS))
        self.unique_ads = table("silver/unique_ads", f"{_AD_DDL}, event_time date")
        self.ad_spend = table("silver/ad_spend", _AD_SPEND_DDL)
        self.dim_ad = table(
            "gold/dim_ad",
            f"{_AD_DDL}, {_SCD2_DDL}",
            partition_by_validity(AD_KEY, settings.dimension_buckets),
        )
        self.fact_ad_spend = table(
            "gold/fact_ad_spend",
            f"{_AD_SPEND_DDL}, {_INSERTION_TIME_DDL}",
            partition_by_day("ad_spend_time", "spend_day"),
        )

        self.fact_subscription_order = table(
            "gold/fact_subscription_order",
            _BOOKED_ORDER_DDL,
            _BY_ORDER_MONTH,
            "order_created_at",
        )
        self.fact_marketing_order = table(
            "gold/fact_marketing_order",
            f"channel string, {_BOOKED_ORDER_DDL}",
            _BY_ORDER_MONTH,
            "order_created_at",
        )

        self.current_users = table("silver/users", _USER_DDL)
        user_partitioning = partition_by_validity(
            ["user_id"], settings.dimension_buckets
        )
        self.dim_user = table(
            "gold/dim_user",
            f"{_USER_DDL}, {_SCD2_DDL}, is_test boolean",
            user_partitioning,
        )

        self.touch_archive = table(
            "landing/touch_events", INPUT_SCHEMAS["touch_events"], _BY_ARRIVAL_DAY
        )
        self.staged_touches = table(
            "staging/touch_events", f"{_TOUCH_ENVELOPE_DDL}, event_data string"
        )
        self.bronze_touch_log = table(
            "bronze/touch_log",
            f"fingerprint bigint, app_name string, {_TOUCH_ENVELOPE_DDL}, {string_columns_ddl(TOUCH_FIELDS[1:])}",
            _BY_ARRIVAL_DAY,
            "event_time",
        )
        self.classified_touches = table("silver/touches", _CLASSIFIED_TOUCH_DDL)
        self.fact_user_log = table(
            "gold/fact_user_log",
            f"{_VISIT_DDL}, {_INSERTION_TIME_DDL}",
            partition_by_day("event_time", "event_day"),
            "event_time",
        )
        self.dim_non_paid_source = table(
            "gold/dim_non_paid_source", _NON_PAID_SOURCE_DDL
        )
        self.daily_audiences = table(
            "gold/daily_audiences",
            "media_source string, activity_date date, touches bigint, users binary",
        )

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the warehouse root."""
        return f"{self.root}/{relative_path}"

    def table(
        self,
        name: str,
        ddl: str,
        partitioning: Partitioning | None = None,
        *sort_by: str,
    ) -> Table:
        """Define a table under the warehouse root."""
        return Table(self.spark, self.path(name), ddl, partitioning, sort_by)

    def channel_orders(self, channel: str) -> Table:
        """Return the silver orders table for a channel."""
        return self.table(f"silver/{channel}_orders", _ORDER_DDL)

    def staged_reports(self, layout: ReportLayout) -> Table:
        """Return the staging table for one load of a payment report, including invalid records."""
        metadata_ddl = f"merchant string, {_PULLED_AT_DDL}, slice_start timestamp_ntz, problem string, broken_text string"
        return self.table(
            f"staging/{layout.report_type}_report",
            f"{metadata_ddl}, {string_columns_ddl(layout.fields)}",
        )

    def bronze_reports(self, layout: ReportLayout) -> Table:
        """Return the bronze table holding every version of the orders in a payment report."""
        ddl = (
            f"fingerprint bigint, {string_columns_ddl(layout.fields)}, {_PULLED_AT_DDL}"
        )
        partitioning = partition_by_month("pulled_at", "pull_month")
        return self.table(
            f"bronze/{layout.report_type}_report", ddl, partitioning, layout.sort_field
        )

    def latest_pulls(self, report_name: str, ddl: str, date_column: str) -> Table:
        """Return the JSON landing table, partitioned by day, for a report that is re-pulled incrementally."""
        return JsonTable(
            self.spark,
            self.path(f"landing/latest_pulls/{report_name}"),
            ddl,
            partition_by_day(date_column, "day"),
        )

    def latest_reports(self, layout: ReportLayout) -> Table:
        """Return the landing table holding a payment report's latest pull per day, merchant and slice."""
        ddl = f"merchant string, {_PULLED_AT_DDL}, slice_start timestamp_ntz, {string_columns_ddl(layout.fields)}"
        return self.latest_pulls(f"{layout.report_type}_report", ddl, "pulled_at")

    def staged_extract(self, layout: ExtractLayout) -> Table:
        """Return the staging table for one load of a product table, with source columns as strings."""
        return self.table(
            f"staging/{layout.table}",
            f"{string_columns_ddl(layout.extracted)}, extracted_at timestamp_ntz",
        )

    def bronze_extract(self, layout: ExtractLayout) -> Table:
        """Return the bronze table holding every row version of a product table."""
        change_column = layout.change_column
        source_ddl = columns(
            layout.extracted,
            **({change_column: "timestamp_ntz"} if change_column else {}),
        )
        ddl = f"fingerprint bigint, {source_ddl}, first_extracted_at timestamp_ntz"
        return self.table(
            f"bronze/{layout.table}",
            ddl,
            (
                partition_by_month(change_column, "update_month")
                if change_column
                else None
            ),
        )

    def quarantined(self, source: str) -> Table:
        """Return a source's quarantine table: rejected rows as JSON, with the reason and occurrence count."""
        return self.table(
            f"quarantine/{source}", "problem string, record string, copies bigint"
        )

    def quarantine(self, source: str, df: DataFrame, reason: Column | str) -> None:
        """Append rows to the quarantine table for inspection, skipping any that are already quarantined."""
        record_json = F.to_json(F.struct(*df.columns))
        records_df = df.select(
            F.lit(reason).alias("problem"), record_json.alias("record")
        )
        counts_df = records_df.groupBy("problem", "record").agg(
            F.count("*").alias("copies")
        )
        self.quarantined(source).append_unseen(counts_df, ["record"], staged=records_df)
