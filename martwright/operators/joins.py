"""Join helpers shared by loads and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size, in rows of two bigints. The false positive rate is about 1% at 20 million keys.
_BLOOM_FILTER_WORDS = 1 << 22
# Smaller because there are fewer duplicate keys and several loads build their filters concurrently.
_DUPLICATE_FILTER_WORDS = 1 << 19


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns.

    Put the potentially skewed side on the left. Adaptive query execution splits a skewed join
    partition only if both sides come directly from a shuffle and no downstream step depends on the
    join's partitioning. A null-safe comparison ensures both: it shuffles on derived expressions, so an
    adjacent aggregation on the same columns cannot reuse the partitioning.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key appears in ``keys_df`` (null-safe), possibly with a few false positives.

    Use before joining a large history to a small batch, so the history is scanned but not shuffled.
    The keys are stored in a blocked Bloom filter whose size is bounded regardless of key count.
    """
    return df.join(*_build_bloom_filter(keys_df, _key_hash_sql(df, keys)), "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows ``prefilter_by_keys`` keeps and the definite non-matches, without shuffling either."""
    bloom_df, might_contain = _build_bloom_filter(keys_df, _key_hash_sql(df, keys))
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with possibly duplicate keys and rows with unique keys. Only key hashes are shuffled."""
    hashed_df = df.withColumn("_hash", F.expr(_key_hash_sql(df, keys)))
    bloom_df, might_contain = _build_bloom_filter(
        hashed_df.groupBy("_hash").count().filter("count > 1"),
        "_hash",
        _DUPLICATE_FILTER_WORDS,
    )
    return tuple(
        hashed_df.join(bloom_df, might_contain, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(df.dtypes)
    return "xxhash64({})".format(
        ", ".join(f"CAST(`{key}` AS {dtypes[key]})" for key in keys)
    )


def _build_bloom_filter(
    keys_df: DataFrame, key_hash: str, num_words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the key hashes and the join condition that tests membership."""
    word_index = F.expr(f"pmod({key_hash}, {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 38, 44, 50)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return F.broadcast(bloom_df), (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def union_all(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
