"""Update slowly changing dimension (SCD Type 2) tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import prefilter_by_keys
from martwright.operators.merges import upsert_by_key
from martwright.operators.versions import compute_scd2_changes
from martwright.sources.scratch import materialized
from martwright.sources.tables import ACTIVE_BUCKET_PREFIX, Table


def update_scd2_dimension(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    run_time: datetime,
    **derived_cols: Column
) -> None:
    """Apply SCD Type 2 changes in one journaled rewrite, so an interruption can't leave a key with two active versions.

    All active versions are scanned, but only those matching the batch's keys are shuffled, and only
    partitions with new or expired versions are written. ``batch_df`` is read twice, so materialize it first.
    ``derived_cols`` defines additional table columns as expressions evaluated on the versions this run adds.
    """
    table.recover()
    active_df = table.read(
        name for name in table.partitions() if name.startswith(ACTIVE_BUCKET_PREFIX)
    )
    aligned_df = batch_df.withColumns(
        {
            name: F.lit(None).cast(active_df.schema[name].dataType)
            for name in derived_cols
        }
    )
    versions_df = compute_scd2_changes(
        prefilter_by_keys(active_df, batch_df, keys),
        aligned_df,
        keys,
        tracked_cols,
        run_time,
    )
    versions_df = versions_df.withColumns(
        {name: F.coalesce(name, expr) for name, expr in derived_cols.items()}
    )
    if not table.exists():
        table.append(versions_df)
        return
    with materialized(versions_df) as changes_df:
        table.upsert(
            changes_df,
            lambda target_df, source_df: upsert_by_key(
                target_df, source_df, [*keys, "version"]
            ),
        )
