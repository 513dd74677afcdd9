"""Pairwise comparison of rows within a bucket, using bounded-size tiles to handle arbitrarily large buckets."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import change_mask
from martwright.llm.batches import ddl_to_arrow_schema
from martwright.sources.code import ship_library

# Takes a tile's rows, query row indices and member row indices, and returns the output columns.
TileComparator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Sequence[np.ndarray]
]

_ROLE_COLUMNS = ("is_query", "is_member")
_TILES_PER_OUTPUT_BATCH = 256


def compare_in_tiles(
    df: DataFrame, comparator: TileComparator, ddl: str, block_rows: int
) -> DataFrame:
    """Compare each query row with each member of its bucket exactly once.

    Every row is a member of its ``bucket`` and has an ``id``, an ``is_query`` flag, and the bucket's ``queries`` and
    ``members`` counts. Queries and members are hash-partitioned into blocks of about ``block_rows`` rows. A tile pairs
    one query block with one member block, so a skewed bucket is spread across many tasks, which emit only the output
    of ``comparator``.
    """
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    query_blocks, member_blocks = (
        F.ceil(F.col(count_col) / block_rows) for count_col in ("queries", "members")
    )
    query_block, member_block = (
        F.pmod(F.xxhash64("id"), num_blocks)
        for num_blocks in (query_blocks, member_blocks)
    )

    def list_block_ids(num_blocks: Column) -> Column:
        return F.sequence(F.lit(0), num_blocks - 1)

    member_tiles = F.transform(
        list_block_ids(query_blocks), lambda block: block * member_blocks + member_block
    )
    query_tiles = F.transform(
        list_block_ids(member_blocks), lambda block: query_block * member_blocks + block
    )
    tiles = F.when(
        F.col("is_query"), F.array_union(member_tiles, query_tiles)
    ).otherwise(member_tiles)
    roles = {
        "is_query": F.col("is_query")
        & (F.floor(F.col("tile") / member_blocks) == query_block),
        "is_member": F.col("tile") % member_blocks == member_block,
    }
    tiled_df = (
        df.withColumn("tile", F.explode(tiles))
        .withColumns(roles)
        .drop("queries", "members")
    )

    def compare_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence[np.ndarray]]:
        for _, slices in groupby(_iter_tile_slices(batches), itemgetter(0)):
            tile = pa.concat_batches([tile_slice for _, tile_slice in slices])
            queries, members = (
                np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
                for role in _ROLE_COLUMNS
            )
            if len(queries) and len(members):
                yield comparator(tile, queries, members)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compare_tiles(batches)
        while outputs := list(islice(results, _TILES_PER_OUTPUT_BATCH)):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*outputs)], schema=schema
            )

    return (
        tiled_df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(map_partition, ddl)
    )


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at tile boundaries, yielding each slice with its ``(bucket, tile)`` key.

    Most tiles are tiny, so they are sent to Python in shared batches rather than individually.
    """
    for batch in batches:
        buckets, tiles = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("bucket", "tile")
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(change_mask(buckets) | change_mask(tiles)).tolist(),
                len(batch),
            ]
        ):
            yield (buckets[start], tiles[start]), batch[start:end]
