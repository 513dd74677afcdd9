"""Top-N selection and deduplication by key.

A sort order lists column names, which sort ascending with nulls last, or ``descending(...)`` expressions.

Filtering on rank lets Spark keep only each key's top rows in every input partition before the
shuffle (``WindowGroupLimit``), so a hot key shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column
from martwright.operators.joins import null_safe_join

SortOrder = Sequence[ColumnOrName]

# Skew detection: the number of hash buckets to count keys in, and the row count one task can easily sort.
_NUM_KEY_BUCKETS = 1024
_MAX_ROWS_PER_TASK = 500_000


def descending(column: ColumnOrName) -> Column:
    """Return a descending sort expression with nulls last."""
    return F.desc_nulls_last(column)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``."""
    sort_exprs = [
        F.asc_nulls_last(expr) if isinstance(expr, str) else expr for expr in order_by
    ]
    # Lead wide keys with a hash: Spark sorts fastest on the first column's 8-byte prefix, which barely distinguishes them.
    partition_cols = [F.xxhash64(*keys), *keys] if len(keys) > 2 else keys
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_exprs)),
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row for each key. Use a sort order without ties to keep task retries deterministic."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task. Triggers a scan of the key columns."""
    bucket_counts = df.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS))
    ).count()
    sizes = [size for _, size in bucket_counts.collect()]
    return (
        max(sizes, default=0) > _MAX_ROWS_PER_TASK + 2 * sum(sizes) / _NUM_KEY_BUCKETS
    )


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    distinct: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Return all rows with the latest ``time_col`` for each key, including duplicates unless ``distinct``.

    Intended for mostly restated data. Uses a join, which can split a key's tied rows across tasks where
    a window cannot. Broadcasting is prevented because the aggregated side has one row per key and Spark
    underestimates its size from compressed files. Set ``gathered`` if the input is already partitioned
    by key to use a window instead, with no shuffle.
    """
    if gathered:
        value_cols = [
            name for name in df.columns if distinct and name not in (*keys, time_col)
        ]
        window = (
            Window.partitionBy(*keys)
            .orderBy(descending(time_col), *value_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        should_keep = F.col(time_col).eqNullSafe(F.first(time_col).over(window))
        if distinct:
            # Duplicates share a rank, which equals the row number only for the first one.
            should_keep &= F.rank().over(window) == F.row_number().over(window)
        return (
            df.withColumn("_is_kept", should_keep).filter("_is_kept").drop("_is_kept")
        )
    df = df.distinct() if distinct else df
    latest_times = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return null_safe_join(
        df, latest_times.hint("merge"), [time_col, *keys], "left_semi"
    )


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], time_col: ColumnOrName
) -> DataFrame:
    """Return all rows with the earliest ``time_col`` for each key, including duplicates.

    Intended for data that is rarely redelivered: only the few keys with multiple timestamps are joined.
    """
    time_col = as_column(time_col)
    earliest_times = df.groupBy(*keys).agg(
        F.when(F.min(time_col) < F.max(time_col), F.min(time_col)).alias("_first_time")
    )
    return null_safe_join(
        df,
        earliest_times.dropna(subset="_first_time"),
        keys,
        "left_anti",
        where=time_col > F.col("_first_time"),
    )
