"""Explode periods and ranges into one row per time slice, date or integer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.times import add_seconds, seconds_between

_CHUNK_SIZE = 10_000


def explode_time_slices(
    df: DataFrame, start_col: str, end_col: str, slice_seconds: Column | int
) -> DataFrame:
    """Explode each period into consecutive half-open intervals from ``slice_start`` to ``slice_end``.

    The last slice is truncated at the end of the period. Empty periods produce no rows.
    """
    duration = seconds_between(start_col, end_col)
    offsets = F.when(
        duration > 0,
        F.sequence(F.lit(0), duration - 1, F.lit(slice_seconds).cast("bigint")),
    )
    offset = F.col("_offset")
    return (
        df.withColumn("_offset", F.explode(offsets))
        .withColumn("slice_start", add_seconds(start_col, offset))
        .withColumn(
            "slice_end",
            F.least(add_seconds(start_col, offset + slice_seconds), end_col),
        )
        .drop("_offset")
    )


def explode_date_range(
    df: DataFrame, start_col: ColumnOrName, end_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each inclusive date range into one row per date, stored in ``output_col``."""
    dates = F.when(
        as_column(start_col) <= as_column(end_col), F.sequence(start_col, end_col)
    )
    return df.withColumn(output_col, F.explode(dates))


def explode_integer_range(
    df: DataFrame, start_col: ColumnOrName, end_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per integer, in chunks to avoid building one large array."""
    chunk_starts = F.sequence(start_col, end_col, F.lit(_CHUNK_SIZE))
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + _CHUNK_SIZE - 1, end_col)
    )
    return (
        df.withColumn("_start", F.explode(chunk_starts))
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_start")
    )
