"""Data quality reports for source feeds: duplicates, late arrivals, gaps and schema drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.json_values import JSON_OBJECT_TYPE, json_type
from martwright.functions.money import AMOUNT_TOTAL_TYPE, sum_or_zero
from martwright.functions.parsing import (
    read_day,
    read_decimal,
    parse_epoch_timestamp,
    parse_timestamp,
)
from martwright.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    to_calendar_date,
    start_of_day,
    period_start,
    seconds_between,
)
from martwright.operators.documents import parse_json_columns
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.slices import explode_date_range, explode_time_slices
from martwright.plans.ad_reports import is_valid_feed_report, is_valid_video_report
from martwright.plans.payment_reports import INCOMPLETE_ORDER
from martwright.settings import ReportLayout
from martwright.sources.inputs import arrival_time
from martwright.sources.scratch import materialize

# The required JSON column for each source. A row is invalid if it is missing or malformed.
_JSON_PAYLOAD_COLUMNS = {
    "gateway_events": "order_json",
    "subscription_events": "invoices_json",
    "payment_reports": "payload",
}

QUALITY_SOURCES = (
    "feed_ad_reports",
    "video_ad_reports",
    "touch_events",
    *_JSON_PAYLOAD_COLUMNS,
)
EVENT_TIME_SOURCES = ("touch_events", "subscription_events", "store_events")


def compute_source_quality(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, duplicate and invalid rows per source and arrival date.

    Rows are compared by a 128-bit hash to avoid shuffling full rows.
    """
    row_hashes = (
        _with_is_bad(
            name, df.withColumn("digest", F.unhex(F.md5(F.to_json(F.struct("*")))))
        ).select(
            F.lit(name).alias("source_table"),
            to_calendar_date(arrival_time(name)).alias("arrival_date"),
            "digest",
            "is_bad",
        )
        for name, df in sources.items()
    )
    hash_counts = (
        union_all(*row_hashes)
        .groupBy("source_table", "arrival_date", "digest", "is_bad")
        .count()
    )
    return hash_counts.groupBy("source_table", "arrival_date").agg(
        F.sum("count").alias("total_rows"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        sum_or_zero(F.when(F.col("is_bad"), F.col("count"))).alias("bad_rows"),
    )


def _with_is_bad(source_name: str, df: DataFrame) -> DataFrame:
    if source_name == "feed_ad_reports":
        return df.withColumn("is_bad", ~is_valid_feed_report())
    if source_name == "video_ad_reports":
        return df.withColumn("is_bad", ~is_valid_video_report())
    if source_name == "touch_events":
        required_columns = (
            F.col("event_id"),
            F.col("event_data"),
            parse_epoch_timestamp("event_time"),
        )
        return df.withColumn(
            "is_bad", F.greatest(*(column.isNull() for column in required_columns))
        )
    json_column = _JSON_PAYLOAD_COLUMNS[source_name]
    return parse_json_columns(df, **{json_column: "struct<>"}).withColumn(
        "is_bad", F.col(json_column).isNull()
    )


def profile_late_arrivals(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count events by first-arrival delay in days, with the share that a lookback of that length would cover."""
    delays = (
        df.select(
            F.lit(name).alias("source_table"),
            "event_id",
            F.datediff(
                to_calendar_date(arrival_time(name)),
                to_calendar_date(parse_epoch_timestamp("event_time")),
            ).alias("delay_days"),
        )
        for name, df in sources.items()
    )
    counts = (
        union_all(*delays)
        .dropna()
        .groupBy("source_table", "event_id")
        .agg(F.min("delay_days").alias("delay_days"))
        .groupBy("source_table", "delay_days")
        .agg(F.count("*").alias("event_count"))
    )
    source_window = Window.partitionBy("source_table")
    event_total = F.sum("event_count")
    return counts.withColumn(
        "covered_share",
        event_total.over(source_window.orderBy("delay_days"))
        / event_total.over(source_window),
    )


def detect_schema_drift(reports: DataFrame) -> DataFrame:
    """Profile top-level payment report fields by JSON type, with their frequency and first and last pull times."""
    fields = (
        parse_json_columns(reports, payload=JSON_OBJECT_TYPE)
        .filter(F.col("payload").isNotNull())
        .select(
            "report_type",
            "pulled_at",
            F.posexplode_outer("payload").alias("position", "field_name", "value"),
        )
    )
    field_stats = fields.groupBy(
        "report_type", "field_name", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("payloads"),
        # Every payload, even an empty object, yields one first row, so payloads can be counted in the same pass.
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("first_rows"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )
    return (
        field_stats.withColumn(
            "share",
            F.col("payloads")
            / F.sum("first_rows").over(Window.partitionBy("report_type")),
        )
        .filter(F.col("field_name").isNotNull())
        .select(
            "report_type",
            "field_name",
            "json_type",
            "payloads",
            "share",
            "first_pulled_at",
            "last_pulled_at",
        )
    )


def compute_day_coverage(feed_reports: DataFrame) -> DataFrame:
    """Compute daily coverage per account, marking days that are missing or not pulled after they ended as incomplete."""
    daily_stats = materialize(
        feed_reports.groupBy("account_id", read_day("date_stop").alias("report_date"))
        .agg(
            F.count_distinct("campaign_id").alias("campaigns"),
            F.count_distinct("pulled_at").alias("pulls"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
        .dropna(subset="report_date")
    )
    period = daily_stats.agg(
        F.struct(
            F.min("report_date").alias("first"), F.max("report_date").alias("last")
        )
    ).scalar()
    accounts = daily_stats.select("account_id").distinct().withColumn("period", period)
    date_spine = explode_date_range(
        accounts, "period.first", "period.last", "report_date"
    ).drop("period")
    return (
        date_spine.join(daily_stats, ["account_id", "report_date"], "left")
        .fillna(0, ["campaigns", "pulls"])
        .withColumn(
            "is_complete",
            (to_calendar_date("last_pulled_at") > F.col("report_date")).eqNullSafe(
                True
            ),
        )
    )


def _slice_seconds(layouts: Sequence[ReportLayout]) -> Column:
    durations = (
        F.when(
            F.col("report_type") == layout.report_type, layout.slice_minutes * MINUTE
        )
        for layout in layouts
    )
    return F.coalesce(*durations, F.lit(DAY))


def build_request_slices(
    reports: DataFrame, layouts: Sequence[ReportLayout]
) -> DataFrame:
    """Split each merchant's reporting period into request slices and count rows pulled in each, keeping empty slices."""
    keys = ["merchant", "report_type"]
    slice_seconds = _slice_seconds(layouts)
    pulls = reports.groupBy(*keys, "pulled_at").count()
    periods = pulls.groupBy(*keys).agg(
        start_of_day(to_calendar_date(F.min("pulled_at"))).alias("start"),
        add_seconds(F.max("pulled_at"), MINUTE).alias("end"),
    )
    slice_start = add_seconds(
        "pulled_at", -(seconds_between("start", "pulled_at") % slice_seconds)
    ).alias("slice_start")
    slice_counts = (
        null_safe_join(pulls, periods, keys)
        .groupBy(*keys, slice_start)
        .agg(F.sum("count").alias("row_count"))
    )
    slices = explode_time_slices(periods, "start", "end", slice_seconds).drop(
        "start", "end"
    )
    return slices.join(slice_counts, [*keys, "slice_start"], "left").fillna(
        0, ["row_count"]
    )


def summarize_landed_partitions(
    feed: DataFrame, payments: Mapping[ReportLayout, DataFrame]
) -> DataFrame:
    """Count landed records and sum their amounts per feed campaign day and per merchant time slice."""
    feed_records = feed.select(
        F.lit("feed").alias("report_type"),
        F.col("account_id").alias("owner_id"),
        "campaign_id",
        start_of_day("date_stop").alias("slice_start"),
        "pulled_at",
        F.col("spend").alias("amount"),
    )
    payment_records = (
        records.withColumns(
            {"report_type": F.lit(layout.report_type), "owner_id": F.col("merchant")}
        )
        for layout, records in payments.items()
    )
    total_amount = sum_or_zero(
        read_decimal("amount", AMOUNT_TOTAL_TYPE), "decimal(38,10)"
    )
    by_partition = union_all(feed_records, *payment_records).groupBy(
        *feed_records.drop("amount").columns
    )
    return by_partition.agg(F.count("*").alias("records"), total_amount.alias("amount"))


def reconcile_landing(
    reports: DataFrame, landed_reports: Mapping[ReportLayout, DataFrame]
) -> DataFrame:
    """Reconcile received payload counts with landed record counts per merchant and time slice."""
    keys = ["report_type", "merchant", "slice_start"]
    layouts = list(landed_reports)
    known_reports = reports.filter(
        F.col("report_type").isin([layout.report_type for layout in layouts])
    )
    received_payloads = parse_json_columns(
        known_reports, payload="struct<updated_at string>"
    ).select(
        "report_type",
        "merchant",
        period_start(
            parse_timestamp("payload.updated_at"), _slice_seconds(layouts)
        ).alias("slice_start"),
        F.lit(True).alias("payloads"),
        F.col("payload").isNull().alias("broken_payloads"),
    )
    landed_records = (
        records.select(
            F.lit(layout.report_type).alias("report_type"),
            "merchant",
            "slice_start",
            F.col("problem").isNull().alias("records"),
            (F.col("problem") == INCOMPLETE_ORDER).alias("skipped_orders"),
        )
        for layout, records in landed_reports.items()
    )
    counts = (
        F.count_if(name).alias(name)
        for name in ("payloads", "broken_payloads", "records", "skipped_orders")
    )
    return union_all(received_payloads, *landed_records).groupBy(*keys).agg(*counts)


def summarize_daily_arrivals(events: DataFrame) -> DataFrame:
    """Return the row count, distinct event count, event time range and late-arriving row count per arrival date."""
    arrivals = events.select(
        to_calendar_date("event_created_at").alias("arrival_date"),
        "event_id",
        parse_epoch_timestamp("event_time").alias("event_time"),
    )
    return arrivals.groupBy("arrival_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_if(to_calendar_date("event_time") < F.col("arrival_date")).alias(
            "earlier_day_rows"
        ),
    )


def parse_staged_payloads(staged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each staged event's JSON payload, count its non-null fields and extract the requested ones."""
    parsed = parse_json_columns(
        staged.withColumn("event_json", F.col("event_data")),
        event_data="map<string,string>",
    )
    non_null_count = F.array_size(F.array_compact(F.map_values("event_data")))
    return parsed.select(
        "event_id",
        "event_time",
        "event_created_at",
        "event_json",
        F.coalesce(non_null_count, F.lit(0)).alias("filled_fields"),
        *(F.col("event_data")[name].alias(name) for name in fields),
    )
