"""Load web visit events into the bronze layer and the visit fact table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import to_calendar_date, instant
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.warehouse import Warehouse
from martwright.operators.documents import serialize_nested
from martwright.plans import touches
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def archive_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Archive complete days of raw events as Parquet partitioned by arrival day, overwriting those partitions."""
    warehouse.touch_archive.overwrite_partitions(events)


def read_archived_events(
    warehouse: Warehouse, start_date: date | None, end_date: date | None = None
) -> DataFrame:
    """Read the events that arrived within an inclusive date range, scanning only those partitions."""
    return warehouse.touch_archive.read_days(start_date, end_date)


def stage_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite staging with the events, serializing payloads to JSON for consumers without nested type support."""
    return warehouse.staged_touches.rebuild(serialize_nested(events))


def quarantine_events_without_id(
    warehouse: Warehouse, events: DataFrame, source: str = "touch_events"
) -> None:
    """Quarantine events with a null ``event_id``, since they cannot be deduplicated."""
    warehouse.quarantine(
        source, events.filter(F.col("event_id").isNull()), "no_event_id"
    )


def load_touch_log(warehouse: Warehouse, events: DataFrame) -> None:
    """Append new rows from each event ID's earliest arrival day to bronze. Loads can safely overlap."""
    batch_df = touches.flatten_touches(events)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze_touch_log.append_sightings(
            batch_df,
            ["event_id"],
            to_calendar_date("event_created_at"),
            ["fingerprint"],
            events,
            touches.first_day_deliveries,
        ),
        lambda: quarantine_events_without_id(warehouse, events),
    )


def load_visit_fact(
    warehouse: Warehouse, classified_touches: DataFrame, run_time: datetime
) -> None:
    """Append new visits from materialized, classified touches, checking only their date partitions for duplicates."""
    batch_df = touches.visits(classified_touches).withColumn(
        "insertion_time", instant(run_time)
    )
    warehouse.fact_user_log.append_unseen(
        batch_df, touches.VISIT_KEY, staged=classified_touches
    )


def compact_visits(
    fact_table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the visit fact table's small files and return daily visit stats with file counts before and after."""

    def count_files(column_name: str) -> DataFrame:
        return (
            fact_table.file_counts()
            .select(to_calendar_date("partition"), F.col("files").cast("int"))
            .toDF("event_date", column_name)
        )

    fact_table.recover()
    files_before_df = materialize(count_files("files_before"))
    fact_table.compact(target_bytes)
    visits_by_date = fact_table.read().groupBy(
        to_calendar_date("event_time").alias("event_date")
    )
    daily_stats_df = visits_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return daily_stats_df.join(files_before_df, "event_date").join(
        count_files("files_after"), "event_date"
    )
