"""Deduplicate streaming visit events and load them into the visit fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.parsing import parse_epoch_timestamp
from martwright.functions.times import within
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.touches import (
    load_touch_log,
    load_visit_fact,
    quarantine_events_without_id,
)
from martwright.jobs.warehouse import Warehouse
from martwright.operators.picks import first_per_key
from martwright.plans.marts import Marts
from martwright.plans.touches import classify_touches, flatten_touches
from martwright.sources.tables import Table
from martwright.streaming.inbox import Inbox, foreach_batch_sink

_EVENT_SCHEMA = """
    event_id string, event_created_at timestamp_ntz, event_time timestamp_ntz, app_name string, user_id string,
    action string, media_source string, campaign_id string, ad_id string, placement string, user_agent string
"""


def live_events_table(warehouse: Warehouse) -> Table:
    """Return the table holding the first delivery of each event."""
    return warehouse.table("live/touch_events", _EVENT_SCHEMA, None, "event_created_at")


def stream_events(inbox: Inbox, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Deduplicate events by event ID and store the first delivery of each.

    Duplicates can arrive arbitrarily late, so deduplication uses the stored IDs instead of a watermark.
    """
    table = live_events_table(warehouse)

    def process_batch(events: DataFrame, _: int) -> None:
        flattened = (
            flatten_touches(events)
            .withColumn("event_time", parse_epoch_timestamp("event_time"))
            .select(*table.columns)
        )
        deduplicated = first_per_key(flattened, ["event_id"], table.columns[1:])
        run_concurrently(
            warehouse.spark,
            lambda: table.append_unseen(deduplicated, ["event_id"], staged=events),
            lambda: quarantine_events_without_id(
                warehouse, events, "live_touch_events"
            ),
        )

    return [
        foreach_batch_sink(
            inbox.stream("touch_events"), warehouse, "touch_events", process_batch
        )
    ]


def stream_visit_fact(
    inbox: Inbox, warehouse: Warehouse, lookups: Marts
) -> list[DataStreamWriter]:
    """Run the bronze and visit fact loads on every micro-batch, replacing their scheduled runs.

    The batch's latest arrival time is used as its load time, so a replay produces the same timestamps.
    """

    def process_batch(events: DataFrame, _: int) -> None:
        first_arrival, last_arrival = events.agg(
            F.min("event_created_at"), F.max("event_created_at")
        ).first()
        if first_arrival is None:
            return
        load_touch_log(warehouse, events)
        # Read the batch back from bronze to include rows written by an earlier, interrupted attempt.
        bronze_events = warehouse.bronze_touch_log.read_days(first_arrival.date())
        bronze_events = bronze_events.filter(within("event_created_at", first_arrival))
        classified = classify_touches(bronze_events, lookups.mappings, lookups.id_map)
        load_visit_fact(
            warehouse, warehouse.classified_touches.rebuild(classified), last_arrival
        )

    return [
        foreach_batch_sink(
            inbox.stream("touch_events"), warehouse, "fact_user_log", process_batch
        )
    ]
