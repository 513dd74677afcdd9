"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each distinct chunk gets an id that is verified against its bytes.
A text is represented by its recipe, the ordered list of its chunk ids. Texts are equal if and only if their recipes
are. Chunks are shuffled once, for verification; aggregations and joins shuffle only recipes.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import enumerate_within_groups
from martwright.llm.batches import MAX_BATCH_BYTES, map_batches
from martwright.llm.classes import exclude_ids
from martwright.operators.joins import null_safe_join
from martwright.sources.files import broadcast_if_small
from martwright.sources.scratch import materialize

WHITE_SPACE = b"\t\n\x0b\x0c\r "

_WINDOW_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Chunker:
    """Normalizes and chunks texts. Only ``ignored``, the ASCII characters to remove, affects which texts are equal."""

    ignored: bytes = WHITE_SPACE
    min_bytes: int = 256
    mean_gap_bytes: int = 1024
    max_bytes: int = 8192
    fingerprint_bits: int = 63

    def normalise(self, text: bytes) -> bytes:
        """Remove the ignored characters to get the bytes used for comparison."""
        return text.translate(None, self.ignored)

    def cut(self, content: bytes) -> list[bytes]:
        """Split content into chunks that end at the first anchor after ``min_bytes``, or at ``max_bytes``."""
        boundaries = [*self._anchors(content), len(content)]
        chunks, start = [], 0
        while start < len(content):
            end = min(
                boundaries[
                    bisect_left(
                        boundaries, start + self.min_bytes, hi=len(boundaries) - 1
                    )
                ],
                start + self.max_bytes,
            )
            chunks.append(content[start:end])
            start = end
        return chunks

    def fingerprint(self, chunk: bytes) -> int:
        """Hash a chunk to find candidate duplicates. Different chunks may collide."""
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)

    def _anchors(self, content: bytes) -> list[int]:
        """Return the end offsets of sliding windows with a low hash value, one per ``mean_gap_bytes`` on average."""
        windows = np.ndarray(
            max(len(content) - _WINDOW_BYTES + 1, 0), "<u8", content, strides=1
        )
        threshold = np.uint64((2**64 - 1) // self.mean_gap_bytes)
        anchors = []
        for start in range(0, len(windows), MAX_BATCH_BYTES):
            hashes = windows[start : start + MAX_BATCH_BYTES] * _GOLDEN_RATIO
            anchors += (
                (hashes <= threshold).nonzero()[0] + (start + _WINDOW_BYTES)
            ).tolist()
        return anchors


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among texts that are equal after normalization, the one with the most code points is kept, with ties broken by the
    lowest id. Null texts are treated as empty, and null ids rank last. Repeated rows all count toward ``group_size``
    and get the same ``kept`` flag. ``text_sha256`` is the digest of the normalized text, for use in manifests; it
    doesn't determine which texts are duplicates. Other columns are ignored.
    """
    recipes = build_chunk_recipes(documents, chunker)
    sort_key = F.struct(
        (-F.col("code_points")).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return null_safe_join(recipes, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Drop the duplicates found by ``find_exact_duplicates``, preserving all columns. Null-id rows are always kept."""
    return exclude_ids(
        documents,
        find_exact_duplicates(documents, chunker).filter("NOT kept").select("doc_id"),
    )


def build_chunk_recipes(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id``, ``code_points``, ``text_sha256`` and ``recipe`` for each document.

    A chunk's id is its fingerprint, unless a different chunk in the corpus has the same one. Collisions are resolved
    by inserting an entry before the fingerprint: the chunk's negated rank among the chunks with that fingerprint.
    """
    text = F.coalesce("text", F.lit(""))
    contents = documents.select(
        F.col("doc_id").cast("bigint"), F.length(text), text.cast("binary")
    )
    recipes = materialize(_build_candidate_recipes(contents, chunker))
    distinct_chunks = _distinct_chunks_per_batch(contents, chunker).distinct()
    collisions = materialize(
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    if collisions.isEmpty():
        return recipes
    return _resolve_collisions(
        recipes,
        _explode_chunks(contents, chunker).join(
            broadcast_if_small(collisions), "fingerprint"
        ),
    )


def _build_candidate_recipes(contents: DataFrame, chunker: Chunker) -> DataFrame:
    def transform(ids: pa.Array, code_points: pa.Array, texts: pa.Array) -> tuple:
        normalized = [chunker.normalise(text) for text in texts.to_pylist()]
        recipes = [
            [chunker.fingerprint(chunk) for chunk in chunker.cut(content)]
            for content in normalized
        ]
        return ids, code_points, _sha256_digests(normalized), recipes

    return map_batches(
        contents,
        transform,
        "doc_id bigint, code_points int, text_sha256 string, recipe array<bigint>",
    )


def _distinct_chunks_per_batch(contents: DataFrame, chunker: Chunker) -> DataFrame:
    def transform(_ids: pa.Array, _code_points: pa.Array, texts: pa.Array) -> tuple:
        chunks = list(
            {
                chunk
                for text in texts.unique().to_pylist()
                for chunk in chunker.cut(chunker.normalise(text))
            }
        )
        return [chunker.fingerprint(chunk) for chunk in chunks], chunks

    return map_batches(contents, transform, "fingerprint bigint, chunk binary")


def _explode_chunks(contents: DataFrame, chunker: Chunker) -> DataFrame:
    def transform(ids: pa.Array, _code_points: pa.Array, texts: pa.Array) -> tuple:
        normalized = [chunker.normalise(text) for text in texts.to_pylist()]
        chunks_by_text = [chunker.cut(content) for content in normalized]
        text_indices, positions = enumerate_within_groups(
            np.array([len(chunks) for chunks in chunks_by_text])
        )
        chunks = [chunk for chunks in chunks_by_text for chunk in chunks]
        fingerprints = [chunker.fingerprint(chunk) for chunk in chunks]
        return (
            ids.take(text_indices),
            _sha256_digests(normalized).take(text_indices),
            positions,
            fingerprints,
            chunks,
        )

    schema = (
        "doc_id bigint, text_sha256 string, place int, fingerprint bigint, chunk binary"
    )
    return map_batches(contents, transform, schema)


def _resolve_collisions(recipes: DataFrame, colliding_chunks: DataFrame) -> DataFrame:
    """Insert a disambiguating marker before each colliding chunk's fingerprint in the recipes."""
    colliding_chunks = materialize(colliding_chunks.distinct())
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variants = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("mark", -rank.cast("bigint"))
    )
    # Ids may be null or duplicated, so the digest is also needed to join a chunk back to its row.
    join_keys = ["doc_id", "text_sha256"]
    marker_map = F.map_from_entries(F.collect_list(F.struct("place", "mark")))
    markers = (
        null_safe_join(colliding_chunks, variants, ["fingerprint", "chunk"])
        .groupBy(*join_keys)
        .agg(marker_map.alias("marks"))
    )
    marked_recipe = F.transform(
        "recipe",
        lambda fingerprint, position: F.array(
            F.try_element_at("marks", position), fingerprint
        ),
    )
    return (
        null_safe_join(recipes, markers, join_keys, "left")
        .withColumn("recipe", F.array_compact(F.flatten(marked_recipe)))
        .drop("marks")
    )


def _sha256_digests(contents: list[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
