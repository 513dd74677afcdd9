"""Group linked ids into duplicate clusters, and filter DataFrames by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.graphs import connected_components
from martwright.operators.joins import null_safe_join, prefilter_by_keys
from martwright.sources.scratch import materialize

# Maximum number of bitmap rows (two bigints each) to broadcast. Covers 134 million consecutive ids.
BROADCAST_WORDS = 1 << 21


def min_reachable_ids(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in the edges ``(a, b)`` to ``least``, the minimum id in its connected component."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    return null_safe_join(components, min_ids, ["component"]).select(
        F.col("node").alias("id"), "least"
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column DataFrame ``ids``. Rows with a null id are dropped."""
    bitmap, is_broadcast = _build_bitmap(ids)
    # If the bitmap is too large to broadcast, a bounded-size prefilter drops most non-matching rows before the shuffle.
    candidates = df if is_broadcast else prefilter_by_keys(df, ids, ids.columns)
    return candidates.join(
        bitmap, _bitmap_contains(bitmap, candidates[ids.columns[0]]), "left_semi"
    )


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the single-column DataFrame ``ids``. Rows with a null id are kept."""
    bitmap, _ = _build_bitmap(ids)
    return df.join(bitmap, _bitmap_contains(bitmap, df[ids.columns[0]]), "left_anti")


def _build_bitmap(ids: DataFrame) -> tuple[DataFrame, bool]:
    """Return a bitmap of the ids, with 64 ``bits`` per ``word`` index, and whether it is small enough to broadcast.

    Consecutive ids cost one bit per document however many are listed, which avoids shuffling the table being filtered.
    """
    (id_col,) = ids.columns
    word_index, bit_mask = _bit_position(ids[id_col])
    bitmap = materialize(
        ids.dropna()
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    is_small = bitmap.count() <= BROADCAST_WORDS
    return F.broadcast(bitmap) if is_small else bitmap, is_small


def _bitmap_contains(bitmap: DataFrame, value: Column) -> Column:
    word_index, bit_mask = _bit_position(value)
    return (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(bit_mask) != 0)


def _bit_position(value: Column) -> tuple[Column, Column]:
    """Return an id's word index and its bit mask within that word."""
    value = value.cast("bigint")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return F.shiftright(value, 6), bit_mask
