"""Sharding by histogram sort (Kalé and Krishnan, 1993), with built-in functions only.

Each pass counts the exact bytes between candidate boundaries, over a narrow copy of the keys, and probes more finely
where a boundary is still too far from its target. Then the rows are exchanged once. Nothing is sampled, so the shards
depend on the rows alone and a repeated task gives the same answer.
"""

import math
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.ranges import range_partition_id, get_shuffle_partitions
from martwright.sources.scratch import materialized

ROW_OVERHEAD_BYTES = 16

_PROBES_PER_TARGET = 32
_MIN_BIGINT = -(2**63)


class _SplitPoint(NamedTuple):
    """A key boundary, with the exact bytes and rows below it."""

    key: int
    size_below: int
    rows_below: int


@dataclass(frozen=True)
class _HistogramBin:
    """The rows between two neighbouring probes: boundaries at their least key and just past their greatest."""

    start: _SplitPoint
    end: _SplitPoint

    def nearest(self, size: float) -> _SplitPoint:
        return min(self.start, self.end, key=lambda edge: abs(edge.size_below - size))

    def probes(self, count: int) -> list[int]:
        return [
            self.start.key + (self.end.key - self.start.key) * step // count
            for step in range(count)
        ]


def assign_shards(
    rows: DataFrame,
    order: Sequence[Column],
    size: Column,
    shards: int,
    tolerance: float = 0.001,
) -> DataFrame:
    """The rows with a ``shard`` and a ``slot`` in it, both gapless from 0 and rising with the ``order``.

    ``order`` lists integer columns; a null sorts as the least integer. A null ``size`` is 0. Every shard's size is
    within ``tolerance`` of the mean, or as near as whole keys allow: rows of one key share a shard and fill its slots
    in any order, and shards stay empty if keys are too few. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # The leading zero byte leaves room for a boundary past the greatest key.
    key = F.concat(F.lit(b"\0"), *map(_to_sortable_bytes, order))
    width = 1 + 8 * len(order)
    keys = rows.select(
        key.alias("key"), F.coalesce(size.cast("bigint"), F.lit(0)).alias("size")
    )

    # A shard may be far larger than a task, so it is exchanged as several ranges.
    parts = math.ceil(get_shuffle_partitions(rows.sparkSession) / shards)
    with materialized(keys) as stored_keys:
        splitters = _find_split_points(stored_keys, width, shards, parts, tolerance)
    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        below - rows_below[number - number % parts]
        for number, below in enumerate(rows_below)
    ]

    key_name, range_name = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "range"))
    number = range_partition_id(
        F.col(key_name), [splitter.key.to_bytes(width) for splitter in splitters]
    )
    ranged = (
        rows.withColumn(key_name, key)
        .withColumn(range_name, number)
        .repartitionById(shards * parts, range_name)
    )
    first_slot = F.expr(f"array({', '.join(f'{slot}L' for slot in first_slots)})")[
        F.col(range_name)
    ]
    place = F.row_number().over(Window.partitionBy(range_name).orderBy(key_name)) - 1
    placed = ranged.withColumns(
        {"shard": (F.col(range_name) / parts).cast("int"), "slot": first_slot + place}
    )
    return placed.drop(key_name, range_name)


def document_size() -> Column:
    """What a document weighs in a shard: its text's UTF-8 bytes, none if null, and a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def shard_documents(
    documents: DataFrame, shards: int, seed: int = 0, tolerance: float = 0.001
) -> DataFrame:
    """Deal documents into shards of near equal bytes, in an order that mixes sources and changes with the ``seed``.

    Equal texts lie side by side. Their group is divided only where a shard can't otherwise meet the tolerance.
    """
    order = [F.xxhash64(F.lit(seed), "text"), F.col("doc_id")]
    return assign_shards(documents, order, document_size(), shards, tolerance)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write sharded rows to a new folder, with one subfolder per shard and each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _to_sortable_bytes(value: Column) -> Column:
    unsigned = F.coalesce(value.cast("bigint"), F.lit(_MIN_BIGINT)).bitwiseXOR(
        F.lit(_MIN_BIGINT)
    )
    return F.unhex(F.lpad(F.hex(unsigned), 16, "0"))


def _find_split_points(
    keys: DataFrame, width: int, shards: int, parts: int, tolerance: float
) -> list[_SplitPoint]:
    cells = _build_histogram(keys, [], width)
    if not cells:
        return []
    total = cells[-1].end.size_below
    ranges = shards * parts
    targets = [total * number / ranges for number in range(1, ranges)]
    # Both ends of a shard may err. Boundaries inside a shard only have to keep the tasks even.
    slack = [
        total / ranges / 4 if number % parts else tolerance * total / shards / 2
        for number in range(1, ranges)
    ]
    while True:
        starts = [cell.start.size_below for cell in cells]
        holders = [cells[bisect_right(starts, target) - 1] for target in targets]
        splitters = [cell.nearest(target) for cell, target in zip(holders, targets)]
        unsettled = Counter(
            cell
            for cell, splitter, target, allowed in zip(
                holders, splitters, targets, slack
            )
            if abs(splitter.size_below - target) > allowed
            and cell.end.key - cell.start.key > 1
        )
        if not unsettled:
            return splitters
        probes = {edge.key for cell in holders for edge in (cell.start, cell.end)}
        for cell, waiting in unsettled.items():
            probes.update(cell.probes(waiting * _PROBES_PER_TARGET))
        cells = _build_histogram(keys, sorted(probes), width)


def _build_histogram(
    keys: DataFrame, probes: Sequence[int], width: int
) -> list[_HistogramBin]:
    """The cells between the probes that hold rows, in order."""
    cell = range_partition_id(
        F.col("key"), [probe.to_bytes(width) for probe in probes]
    ).alias("cell")
    counts = keys.groupBy(cell).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    cells, size_below, rows_below = [], 0, 0
    for _, least, greatest, size, rows in sorted(counts.collect()):
        start = _SplitPoint(int.from_bytes(least), size_below, rows_below)
        size_below = size_below + size
        rows_below = rows_below + rows
        cells.append(
            _HistogramBin(
                start, _SplitPoint(int.from_bytes(greatest) + 1, size_below, rows_below)
            )
        )
    return cells
