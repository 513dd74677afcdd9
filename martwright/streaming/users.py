"""Build SCD Type 2 user history from a stream of extracts, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.times import DAY, add_seconds, instant, period_index
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import null_safe_join, prefilter_by_keys
from martwright.operators.picks import descending, first_per_key
from martwright.operators.sequences import (
    with_running_aggregates,
    max_aggregate,
    min_aggregate,
)
from martwright.operators.versions import OPEN_VALID_TO
from martwright.sources.keyed_tables import KeyedTable
from martwright.sources.schemas import string_columns_ddl
from martwright.streaming.inbox import Inbox, foreach_batch_sink

TRACKED_COLUMNS = ("name", "gender", "init_country", "relationship", "utc")

_ATTRIBUTES_SCHEMA = string_columns_ddl(TRACKED_COLUMNS)
_UPDATE_SCHEMA = f"user_id bigint, updated_at timestamp_ntz, extracted_at timestamp_ntz, {_ATTRIBUTES_SCHEMA}"
_VERSION_SCHEMA = f"user_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean, {_ATTRIBUTES_SCHEMA}"


def user_history(warehouse: Warehouse) -> KeyedTable:
    """Return the SCD Type 2 table with one row per version of a user's tracked attributes."""
    return KeyedTable(
        warehouse.spark, warehouse.path("live/user_history"), _VERSION_SCHEMA, "user_id"
    )


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return first_per_key(
        updates, ["user_id", "updated_at"], [descending("extracted_at")]
    )


def build_scd2_history(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from updates, which must be unique by ``user_id`` and ``updated_at``."""
    day = period_index("updated_at", DAY)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    update = F.struct("updated_at", tracked_values.alias("values"))
    changes = with_running_aggregates(
        updates,
        ["user_id"],
        ["updated_at"],
        day,
        before={"previous": max_aggregate(update)},
    ).filter(~tracked_values.eqNullSafe(F.col("previous.values")))
    return with_running_aggregates(
        changes,
        ["user_id"],
        ["updated_at"],
        day,
        after={"replaced_at": min_aggregate("updated_at")},
    ).select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        F.coalesce(add_seconds("replaced_at", -1), instant(OPEN_VALID_TO)).alias(
            "valid_to"
        ),
        F.col("replaced_at").isNull().alias("is_active"),
        *TRACKED_COLUMNS,
    )


def stream_user_history(inbox: Inbox, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Log every update and rebuild the history of the users in each batch.

    The log is needed because a late-arriving row can turn a no-op update into a real change.
    Appending a replayed batch is safe because updates are deduplicated by user and update time.
    """
    update_log = warehouse.table("live/user_updates", _UPDATE_SCHEMA, None, "user_id")
    staging = warehouse.table("staging/user_updates", _UPDATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_log.append(_deduplicate_updates(batch))
        affected_users = batch.select("user_id").distinct()
        logged_updates = null_safe_join(
            prefilter_by_keys(update_log.read(), batch, ["user_id"]),
            affected_users,
            ["user_id"],
            "left_semi",
        )
        updates = staging.rebuild(_deduplicate_updates(logged_updates))
        user_history(warehouse).upsert(build_scd2_history(updates), batch_id)

    updates = (
        inbox.stream("user_extracts")
        .dropna(subset="updated_at")
        .withColumnRenamed("id", "user_id")
    )
    return [
        foreach_batch_sink(
            updates.select(*update_log.columns),
            warehouse,
            "user_history",
            process_batch,
        )
    ]
