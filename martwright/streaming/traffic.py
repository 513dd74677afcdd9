"""Streaming traffic metrics: hourly visit counts and browser sessions.

Both streams deduplicate visits and exclude events that arrive more than three days late.
Deduplication state lives in a table partitioned by event date instead of relying on a watermark, so
files can be read in any order and each batch scans only the partitions for its own visits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.money import sum_or_zero
from martwright.functions.parsing import parse_epoch_timestamp
from martwright.functions.text import empty_as_null
from martwright.functions.times import (
    HOUR,
    add_seconds,
    period_index,
    period_start,
    seconds_between,
)
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import prefilter_by_keys, union_all
from martwright.operators.merges import filter_new_records
from martwright.operators.sessions import SESSION_GAP_SECONDS, sessionize
from martwright.plans.touches import ORGANIC
from martwright.sources.tables import Table, partition_by_day
from martwright.streaming.inbox import Inbox, foreach_batch_sink

ALLOWED_LATENESS_SECONDS = 72 * HOUR

_HOURLY_TOUCHES_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, media_source string, touches bigint"
_SESSION_SCHEMA = "web_id string, session_start timestamp_ntz, session_end timestamp_ntz, touches bigint"


def hourly_touches(warehouse: Warehouse) -> Table:
    """Return the table of visit counts by hour and source, with the last batch ID applied to each row."""
    return warehouse.table(
        "live/hourly_touches",
        f"{_HOURLY_TOUCHES_SCHEMA}, batch_id bigint",
        partition_by_day("window_start", "day"),
    )


def browser_sessions(warehouse: Warehouse) -> Table:
    """Return the table of open and closed sessions, with the last batch ID applied to each row."""
    return warehouse.table(
        "live/browser_sessions",
        f"{_SESSION_SCHEMA}, batch_id bigint",
        partition_by_day("session_end", "end_day"),
    )


def _is_on_time() -> Column:
    delay = seconds_between(parse_epoch_timestamp("event_time"), "event_created_at")
    return F.col("event_id").isNotNull() & delay.between(
        0, ALLOWED_LATENESS_SECONDS
    ).eqNullSafe(True)


def _select_on_time_visits(
    events: DataFrame, column_name: str, column_expr: Column
) -> DataFrame:
    """Select the ID, time and one extra column from on-time events, dropping rows where that column is null."""
    visits = events.filter(_is_on_time()).select(
        "event_id", parse_epoch_timestamp("event_time").alias("event_time"), column_expr
    )
    return visits.toDF("event_id", "event_time", column_name).dropna(subset=column_name)


def _register_new_visits(
    warehouse: Warehouse, stream_name: str, visits: DataFrame, batch_id: int
) -> DataFrame:
    """Record and return the visits first seen in this batch. Replaying the batch returns the same visits."""
    ddl = f"{visits.schema.toNullable().toDDL()}, first_batch bigint"
    state_table = warehouse.table(
        f"live/{stream_name}_visits", ddl, partition_by_day("event_time", "day")
    )
    affected_days = state_table.partitions_of(visits)
    stored = prefilter_by_keys(state_table.read(affected_days), visits, visits.columns)
    incoming = visits.distinct().withColumn(
        "first_batch", F.lit(batch_id).cast("bigint")
    )
    state_table.append(filter_new_records(stored, incoming, visits.columns))
    return state_table.read(affected_days).filter(F.col("first_batch") == batch_id)


def _idempotent_touch_aggregates(batch_id: int) -> Sequence[Column]:
    """Return aggregates that add a batch's touches to the stored counts, unless the batch was already applied."""
    stored_touches = sum_or_zero(
        F.when(F.col("batch_id").isNotNull(), F.col("touches"))
    )
    touches = F.when(F.max("batch_id") == batch_id, stored_touches).otherwise(
        F.sum("touches")
    )
    return touches.alias("touches"), F.lit(batch_id).cast("bigint").alias("batch_id")


def stream_hourly_touches(inbox: Inbox, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Count visits by hour and media source, and quarantine late or invalid events."""
    table = hourly_touches(warehouse)
    staging = warehouse.table("staging/hourly_touches", _HOURLY_TOUCHES_SCHEMA)
    group_keys = ["window_start", "window_end", "media_source"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        visits = _register_new_visits(warehouse, "hourly_touches", batch, batch_id)
        window_start = period_start("event_time", HOUR)
        windowed = visits.withColumns(
            {
                "window_start": window_start,
                "window_end": add_seconds(window_start, HOUR),
            }
        )
        counts = staging.rebuild(
            windowed.groupBy(*group_keys).agg(F.count("*").alias("touches"))
        )
        table.upsert(
            counts,
            lambda stored, incoming: union_all(stored, incoming)
            .groupBy(*group_keys)
            .agg(*_idempotent_touch_aggregates(batch_id)),
        )

    def quarantine_batch(events: DataFrame, _: int) -> None:
        warehouse.quarantine("hourly_touches", events, "late_or_unusable")

    events = inbox.stream("touch_events")
    media_source = F.coalesce(empty_as_null("event_data.media_source"), F.lit(ORGANIC))
    return [
        foreach_batch_sink(
            _select_on_time_visits(events, "media_source", media_source),
            warehouse,
            "hourly_touches",
            process_batch,
        ),
        foreach_batch_sink(
            events.filter(~_is_on_time()),
            warehouse,
            "hourly_touches_set_aside",
            quarantine_batch,
        ),
    ]


def stream_sessions(inbox: Inbox, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Maintain browser sessions, allowing a late visit to extend a session or merge two.

    Spark's session windows emit a session only once it is final. Merging into a stored table
    also exposes open sessions and rewrites only the day partitions the batch can affect.
    """
    table = browser_sessions(warehouse)
    staging = warehouse.table("staging/browser_sessions", _SESSION_SCHEMA)
    min_start = F.min("session_start").alias("session_start")
    max_end = F.max("session_end").alias("session_end")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        visits = _register_new_visits(warehouse, "browser_sessions", batch, batch_id)
        visit_intervals = visits.withColumns(
            {"session_start": F.col("event_time"), "session_end": F.col("event_time")}
        )
        time_buckets = visit_intervals.groupBy(
            "web_id", period_index("event_time", SESSION_GAP_SECONDS)
        )
        partial_sessions = staging.rebuild(
            time_buckets.agg(min_start, max_end, F.count("*").alias("touches"))
        )
        (lookback_start,) = partial_sessions.agg(
            add_seconds(F.min("session_start"), -SESSION_GAP_SECONDS)
        ).first()
        if lookback_start is None:
            return

        def merge_sessions(stored: DataFrame) -> DataFrame:
            sessionized = sessionize(
                union_all(stored, partial_sessions),
                "web_id",
                "session_start",
                "session_end",
                SESSION_GAP_SECONDS,
            )
            return sessionized.groupBy("web_id", "session_number").agg(
                min_start, max_end, *_idempotent_touch_aggregates(batch_id)
            )

        table.recover()
        affected_days = {
            day for day in table.partitions() if day >= str(lookback_start.date())
        } | table.partitions_of(partial_sessions)
        table.rewrite(affected_days, merge_sessions, may_empty=True)

    visits = _select_on_time_visits(
        inbox.stream("touch_events"), "web_id", empty_as_null("event_data.user_id")
    )
    return [foreach_batch_sink(visits, warehouse, "browser_sessions", process_batch)]
