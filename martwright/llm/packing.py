"""Pack documents into fixed-capacity training sequences.

Spark computes a histogram of piece lengths, and a packing plan is fitted to it. Each piece is then assigned a position
in the plan based on its length and its rank among pieces of that length.
"""

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import enumerate_within_groups, lengths_to_offsets
from martwright.llm.batches import ddl_to_arrow_schema, map_batches, select_texts
from martwright.llm.packing_plan import Layout, plan_layouts
from martwright.llm.ranges import get_shuffle_partitions
from martwright.llm.tokenization import CorpusTokenizer
from martwright.sources.scratch import materialize

_PLACEMENTS_DDL = "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, first_offset bigint, copies int"


def tokenize_and_split(
    documents: DataFrame, tokenizer: CorpusTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``, and its token
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text produces a single one-token piece. Rows with
    null or duplicate IDs are processed normally, and other columns are ignored.
    """

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        encoded = tokenizer.encode_batch(texts)
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id
        )
        token_counts = np.diff(offsets) + 1
        doc_indices, piece_indices = enumerate_within_groups(
            -(-token_counts // capacity)
        )
        starts = piece_indices * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        byte_offsets = (token_ids.itemsize * lengths_to_offsets(lengths)).astype(
            np.int32
        )
        serialized_ids = pa.Array.from_buffers(
            pa.binary(),
            len(doc_indices),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        return doc_ids.take(doc_indices), piece_indices, starts, lengths, serialized_ids

    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(documents), tokenize_batch, ddl)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    The input must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise
    ``ValueError``. Extra columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows each get their own position.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length that is not from 1 to {capacity}"
        )

    # The plan is safe to broadcast: it has at most a few layouts per length, regardless of the number of pieces.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _places(plan_layouts(histogram, capacity)), _PLACEMENTS_DDL
        )
    )
    rank_col = f"rank_{uuid.uuid4().hex}"
    ranked = _rank_within_length(pieces, histogram, rank_col)
    rank = ranked[rank_col]
    join_condition = (ranked["length"] == placements["length"]) & rank.between(
        placements["first_rank"], placements["last_rank"]
    )
    relative_rank = rank - placements["first_rank"]
    sequence_id = (
        placements["first_sequence"] + F.floor(relative_rank / placements["copies"])
    ).alias("sequence_id")
    offset = (
        placements["first_offset"]
        + relative_rank % placements["copies"] * placements["length"]
    ).alias("offset")
    return (
        ranked.join(placements, join_condition)
        .select(ranked["*"], sequence_id, offset)
        .drop(rank_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _places(layouts: list[Layout]) -> pa.Table:
    """Build the placement table, assigning each run in each layout a range of ranks for its piece length."""
    rows = []
    placed_counts = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first_rank = placed_counts[length]
            placed_counts[length] += copies * layout.repeats
            rows.append(
                (
                    length,
                    first_rank,
                    placed_counts[length] - 1,
                    first_sequence,
                    offset,
                    copies,
                )
            )
            offset += length * copies
        first_sequence += layout.repeats
    schema = ddl_to_arrow_schema(_PLACEMENTS_DDL)
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(schema)).T), schema=schema
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each piece length. Frequent lengths are salted to avoid partition skew."""
    salt_col = f"stripe_{rank_col}"
    offset_col = f"before_{rank_col}"
    rows_per_salt = (
        sum(histogram.values()) // (8 * get_shuffle_partitions(pieces.sparkSession)) + 1
    )
    salt_counts = (
        histogram.get(length, 0) // rows_per_salt + 1
        for length in range(max(histogram, default=0) + 1)
    )
    num_salts = F.expr(f"array({', '.join(map(str, salt_counts))})")[F.col("length")]
    salted = pieces.withColumn(
        salt_col, F.pmod(F.xxhash64("doc_id", "piece"), num_salts)
    )

    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy(salt_col)
    )
    rank_offsets = salted.groupBy("length", salt_col).agg(
        (running_count - F.count("*")).alias(offset_col)
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
        )
        - 1
    )
    ranked = salted.join(rank_offsets, ["length", salt_col]).withColumn(
        rank_col, F.col(offset_col) + local_rank
    )
    return ranked.drop(salt_col, offset_col)
