"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by user sends all rows of the busiest user to one task. This module instead splits
each key's rows into consecutive buckets, usually minutes. One window runs within each bucket, another
runs over the per-bucket aggregates, and a join combines the results. This covers lag and lead values,
running totals and as-of lookups.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. Nulls are ignored."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(column: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum."""
    return MergeableAggregate(
        column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def min_aggregate(column: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum. For structs that start with the sort columns, this selects the first."""
    return MergeableAggregate(column, F.min, F.least)


def max_aggregate(column: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum. For structs that start with the sort columns, this selects the last."""
    return MergeableAggregate(column, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add columns that aggregate the key's rows strictly before, or strictly after, each row.

    ``bucket`` must be non-decreasing in ``order_by``. The result is null where there is nothing to
    aggregate. Rows with a null key aggregate only within their own bucket; wrap the key in a struct to
    treat null as a regular key. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]
    carry_cols = [f"_carried_{name}" for name, _, _ in agg_specs]
    bucket_keys = [*keys, "_bucket"]

    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_aggs_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs)
    )
    cross_bucket_df = bucket_aggs_df.select(
        *bucket_keys,
        *(
            agg.aggregate(name)
            .over(_preceding_rows_window(keys, ["_bucket"], direction))
            .alias(carry_col)
            for (name, agg, direction), carry_col in zip(agg_specs, carry_cols)
        ),
    ).dropna(how="all", subset=carry_cols)

    within_bucket_df = bucketed_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                _preceding_rows_window(bucket_keys, order_by, direction)
            )
            for name, agg, direction in agg_specs
        }
    )
    combined_cols = {
        name: agg.combine(F.col(name), F.col(carry_col))
        for (name, agg, _), carry_col in zip(agg_specs, carry_cols)
    }
    return (
        within_bucket_df.join(cross_bucket_df, bucket_keys, "left")
        .withColumns(combined_cols)
        .drop("_bucket", *carry_cols)
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], direction: Callable[[str], Column]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def median_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    bucket_width: int,
) -> DataFrame:
    """Each key's exact ``median``, from one row per key and distinct value with its count.

    Spark's own median holds all of a group's values in one task's memory. Here a value is a middle
    one if at most half of its group lies on either side of it.
    """
    values_df = counts_df.filter(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("key"), value_col, count_col
    )
    cumulative_df = with_running_aggregates(
        values_df,
        ["key"],
        [value_col],
        F.floor(F.col(value_col) / bucket_width),
        before={"below": total(count_col)},
        after={"above": total(count_col)},
    ).fillna(0, ["below", "above"])
    middle_values_df = cumulative_df.filter(
        F.abs(F.col("below") - F.col("above")) <= F.col(count_col)
    )
    return (
        middle_values_df.groupBy("key")
        .agg(F.avg(value_col).alias("median"))
        .select("key.*", "median")
    )
