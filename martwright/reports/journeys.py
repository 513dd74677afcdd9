"""User journey reports: sessions and conversion paths across traffic sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import MINUTE, period_index
from martwright.operators.joins import null_safe_join
from martwright.operators.picks import descending, top_n_per_key
from martwright.operators.sequences import with_running_aggregates, max_aggregate
from martwright.operators.sessions import SESSION_GAP_SECONDS, sessionize
from martwright.plans.touches import visit_sort_struct
from martwright.reports.acquisition import counted_orders
from martwright.sources.scratch import materialize


def build_sessions(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build user sessions with their entry source. Inactivity longer than ``gap_seconds`` starts a new session."""
    slot_keys = ["user_id", "slot"]
    source_stats = materialize(
        visits.dropna(subset="user_id")
        .groupBy(
            "user_id",
            period_index("event_time", gap_seconds).alias("slot"),
            "media_source",
        )
        .agg(
            F.min(visit_sort_struct("media_source", "campaign_id")).alias("entry"),
            F.max("event_time").alias("end"),
            F.count("*").alias("touches"),
        )
    )
    slot_bounds = source_stats.groupBy(*slot_keys).agg(
        F.min("entry.event_time").alias("start"), F.max("end").alias("end")
    )
    session_numbers = sessionize(
        slot_bounds, "user_id", "start", "end", gap_seconds
    ).select(*slot_keys, "session_number")
    entry_visit = F.min("entry")
    return (
        null_safe_join(source_stats, session_numbers, slot_keys)
        .groupBy("user_id", "session_number")
        .agg(
            entry_visit["event_time"].alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("touches").alias("touches"),
            entry_visit["media_source"].alias("entry_source"),
            entry_visit["campaign_id"].alias("entry_campaign_id"),
            F.count_distinct("media_source").cast("int").alias("distinct_sources"),
        )
    )


def build_journey_steps(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the visits where a user's traffic source changed, up to their first purchase.

    The ``visit`` struct is the sort key for a user's steps and contains ``media_source``. ``previous_source``
    is null on the first step, and ``converted`` indicates whether the user made a purchase.
    """
    identified_visits = visits.dropna(subset="user_id")
    user_visits = materialize(
        identified_visits.select(
            "user_id", visit_sort_struct("media_source").alias("visit")
        )
    )
    acquisitions = user_visits.groupBy("user_id").agg(
        F.min("visit.event_time").alias("acquired_at")
    )
    first_purchases = (
        counted_orders(acquisitions, orders)
        .groupBy("user_id")
        .agg(F.min("purchased_at").alias("purchased_at"))
    )

    minute_bucket = period_index("visit.event_time", MINUTE)
    source_changes = with_running_aggregates(
        user_visits,
        ["user_id"],
        ["visit"],
        minute_bucket,
        before={"previous": max_aggregate("visit")},
    ).filter(~F.col("visit.media_source").eqNullSafe(F.col("previous.media_source")))
    converted = F.col("purchased_at").isNotNull()
    return (
        null_safe_join(source_changes, first_purchases, ["user_id"], "left")
        .filter(~converted | (F.col("visit.event_time") <= F.col("purchased_at")))
        .withColumns(
            {"previous_source": F.col("previous.media_source"), "converted": converted}
        )
        .select("user_id", "visit", "previous_source", "converted")
    )


def count_conversion_paths(steps: DataFrame, length: int = 5) -> DataFrame:
    """Count users and conversions per path, using the last ``length`` sources of each user's journey."""
    last_steps = top_n_per_key(
        steps, ["user_id"], [descending("visit")], length, "steps_from_end"
    )
    path = F.array_join(F.sort_array(F.collect_list("visit"))["media_source"], " > ")
    return (
        last_steps.groupBy("user_id", "converted")
        .agg(path.alias("closing_path"))
        .groupBy("closing_path")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("converted").alias("converted_users"),
            (F.count_if("converted") / F.count("*")).alias("conversion_rate"),
        )
    )
