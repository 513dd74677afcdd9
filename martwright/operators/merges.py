"""Idempotent strategies for merging a batch into existing records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import epoch_seconds
from martwright.operators.joins import null_safe_join
from martwright.operators.picks import get_latest_records


def filter_new_records(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``, using null-safe equality."""
    return null_safe_join(batch_df, existing_df.select(*keys), keys, "left_anti")


def upsert_by_key(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch plus the existing rows whose key is not in the batch."""
    return filter_new_records(batch_df, existing_df, keys).unionByName(batch_df)


def merge_latest_records(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    distinct: bool = False,
    range_partition: bool = False,
) -> list[DataFrame]:
    """Return DataFrames that together hold each key's latest rows by ``time_col`` across both inputs.

    On a tie, batch rows replace existing rows. Duplicates are kept unless ``distinct`` is set to keep
    the existing data deduplicated. With ``range_partition``, each row is shuffled once, by key range.
    Otherwise, each input is joined to the latest time per key, which costs more but can split a hot key.
    """

    def with_version(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumn("_version", 2 * epoch_seconds(time_col) + int(is_new))

    versioned_dfs = with_version(existing_df, False), with_version(batch_df, True)
    combined_df = versioned_dfs[0].unionByName(versioned_dfs[1])
    if range_partition:
        return [
            get_latest_records(
                combined_df.repartitionByRange(*keys),
                keys,
                "_version",
                distinct,
                gathered=True,
            ).drop("_version")
        ]
    # Prevent a broadcast: this has one row per key, and Spark underestimates its size from compressed files.
    latest_versions = (
        combined_df.groupBy(*keys)
        .agg(F.max("_version").alias("_version"))
        .hint("merge")
    )
    retained_df, incoming_df = (
        null_safe_join(df, latest_versions, ["_version", *keys], "left_semi").drop(
            "_version"
        )
        for df in versioned_dfs
    )
    return [retained_df, incoming_df.distinct() if distinct else incoming_df]
