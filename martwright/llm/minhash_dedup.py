"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Documents that share an LSH bucket are candidates, but a bucket's pairs are never materialized. Each document is first
verified against one central leader, which resolves large groups of near duplicates in linear time and forms star
clusters (the ``star`` column). Pairs from different clusters are then compared within tiles of their bucket, first by
signature and then exactly. Only edges that merge clusters are emitted.
"""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import flatten_to_bytes, to_list_array
from martwright.llm.batches import map_batches, select_texts
from martwright.llm.classes import min_reachable_ids, filter_by_ids, exclude_ids
from martwright.llm.shingles import (
    mix64,
    probability_jaccard,
    compute_shingle_bags,
    compute_minhash_signatures,
    similarity_upper_bounds,
)
from martwright.llm.tiles import compare_in_tiles
from martwright.operators.joins import null_safe_join
from martwright.sources.scratch import materialize, materialized, release_materialized

_FLOAT_TOLERANCE = 1e-12
_TEXT_KEY = ["id", "variant"]
# Exact duplicates and leaders are keyed by ID alone, so IDs with multiple texts are matched only in the tiled stage.
_SINGLE_VARIANT_FILTER = "variant = 0"
_MEMBERS_DDL = "bucket bigint, id bigint, variant bigint, star bigint"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH candidate generation settings.

    With the defaults, the false negative rate is about 1 in 15,000 for pairs exactly at the threshold, and far lower
    for more similar pairs. ``block_rows`` affects performance only.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    block_rows: int = 256

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers for a pair to be verified: five standard deviations below the threshold."""
        return self.registers * self.threshold - 5 * math.sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )

    def is_met(self, score: float | np.ndarray) -> bool | np.ndarray:
        """Return whether a similarity score meets the threshold."""
        return score >= self.threshold - _FLOAT_TOLERANCE


def find_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each input row.

    Two texts share an edge if the probability Jaccard similarity of their frequency-weighted shingles meets the
    threshold. ``class_id`` is the minimum ID in each connected component, and that document is kept. Case and
    whitespace are ignored. A text shorter than one shingle matches only texts with the same words, so null, empty and
    blank texts form one component. Rows with the same ID share a component, built from the edges of all their texts.
    Rows with a null ID get a null ``class_id`` and are kept. Other columns are ignored.
    """
    texts = _deduplicate_texts(documents)
    sketches = materialize(_compute_sketches(texts, similarity))
    exact_duplicates = _find_identical_bags(sketches.filter(_SINGLE_VARIANT_FILTER))
    unique_sketches = exclude_ids(sketches, exact_duplicates.select("id"))
    members = _find_shared_buckets(unique_sketches)
    bags = materialize(
        _build_shingle_bags(filter_by_ids(texts, members.select("id")), similarity)
    )

    leaders = materialize(_assign_leaders(members.filter(_SINGLE_VARIANT_FILTER)))
    leader_edges = _verify_leader_links(leaders, bags.drop("variant"), similarity)
    clustered = null_safe_join(
        members.drop("size"), leader_edges, ["id"], "left"
    ).withColumn("star", F.coalesce("leader", "id"))
    signatures = sketches.select(*_TEXT_KEY, "buckets", "signature")
    candidates = _compare_bucket_members(
        clustered, [signatures], _select_candidate_rows, _MEMBERS_DDL, similarity
    )
    edges = _compare_bucket_members(
        candidates.distinct(),
        [signatures, bags],
        _find_new_edges,
        "a bigint, b bigint",
        similarity,
    )
    components = min_reachable_ids(edges.union(leader_edges))
    release_materialized(
        sketches, members, bags, leaders, leader_edges, candidates, edges
    )

    ids = null_safe_join(
        documents.select(F.col("doc_id").cast("bigint").alias("id")),
        exact_duplicates,
        ["id"],
        "left",
    )
    ids = ids.select(
        F.col("id").alias("doc_id"), F.coalesce("original", "id").alias("id")
    )
    class_id = F.coalesce("least", "id")
    return null_safe_join(ids, components, ["id"], "left").select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return exclude_ids(
        documents,
        find_near_duplicates(documents, similarity).filter("NOT kept").select("doc_id"),
    )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``id`` and ``text``. If an ID has multiple texts, each gets its own nonzero ``variant``.

    This prevents duplicate keys from fanning out in later joins. Only the texts of duplicated IDs are shuffled.
    """
    texts = (
        select_texts(documents)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id AS id", "0L AS variant", "text")
    )
    duplicate_ids = texts.groupBy("id").count().filter("count > 1").select("id")
    if duplicate_ids.isEmpty():
        return texts
    distinct_texts = materialize(filter_by_ids(texts, duplicate_ids).distinct())
    variant = F.when(F.col("count") > 1, F.xxhash64("text").bitwiseOR(1)).otherwise(
        F.col("variant")
    )
    with_variants = null_safe_join(
        distinct_texts, distinct_texts.groupBy("id").count(), ["id"]
    ).withColumn("variant", variant)
    return exclude_ids(texts, duplicate_ids).unionByName(with_variants.drop("count"))


def _compute_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute each text's shingle bag ``digest``, LSH ``buckets`` and ``signature`` (truncated to 8-bit registers)."""

    def sketch_batch(ids: pa.Array, variants: pa.Array, batch: pa.Array) -> tuple:
        bags = compute_shingle_bags(batch, similarity.shingle_words)
        registers = mix64(
            compute_minhash_signatures(bags, similarity.registers)
            + np.arange(similarity.registers, dtype=np.uint64)
        )
        buckets = (
            registers.reshape(-1, similarity.band_registers).sum(axis=1).view(np.int64)
        )
        return (
            ids,
            variants,
            [hashlib.sha256(bag).digest() for bag in bags],
            to_list_array(np.arange(len(bags) + 1) * similarity.bands, buckets),
            [row.tobytes() for row in registers.astype(np.uint8)],
        )

    ddl = "id bigint, variant bigint, digest binary, buckets array<bigint>, signature binary"
    return map_batches(texts, sketch_batch, ddl)


def _find_identical_bags(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's ``id`` to its ``original``, the minimum ID with an identical shingle bag."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicates = null_safe_join(
        sketches, id_ranges.filter("original < last"), ["digest"]
    ).filter("id <> original")
    return materialize(duplicates.select("id", "original"))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members and ``size`` of each ``bucket`` that contains more than one text."""
    members = sketches.select(*_TEXT_KEY, F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(null_safe_join(members, bucket_sizes, ["bucket"]))


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Assign each ``id`` the most frequent ``leader`` across its buckets, omitting self-assignments.

    A bucket's leader is its most central member, measured by the total size of that member's shared buckets.
    """
    centrality = members.groupBy("id").agg(
        F.struct(F.sum("size"), F.bitwise_not("id")).alias("centrality")
    )
    leaders = (
        null_safe_join(members, centrality, ["id"])
        .groupBy("bucket")
        .agg(F.max_by("id", "centrality").alias("leader"))
    )
    leaders_by_id = null_safe_join(members, leaders, ["bucket"]).groupBy("id")
    return leaders_by_id.agg(
        F.mode("leader", deterministic=True).alias("leader")
    ).filter("id <> leader")


def _build_shingle_bags(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    def shingle_batch(ids: pa.Array, variants: pa.Array, batch: pa.Array) -> tuple:
        return (
            ids,
            variants,
            [
                bag.tobytes()
                for bag in compute_shingle_bags(batch, similarity.shingle_words)
            ],
        )

    return map_batches(texts, shingle_batch, "id bigint, variant bigint, bag binary")


def _deserialize_bags(bags: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(bag, np.uint64) for bag in bags.to_pylist()]


def _verify_leader_links(
    leaders: DataFrame, bags: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the ``(id, leader)`` pairs whose exact similarity meets the threshold."""

    def verify_batch(
        ids: pa.Array, leader_ids: pa.Array, left_bags: pa.Array, right_bags: pa.Array
    ) -> tuple:
        is_match = similarity.is_met(
            np.array(
                list(
                    map(
                        probability_jaccard,
                        _deserialize_bags(left_bags),
                        _deserialize_bags(right_bags),
                    )
                )
            )
        )
        return ids.filter(is_match), leader_ids.filter(is_match)

    follower_bags = filter_by_ids(bags, leaders.select("id"))
    leader_bags = filter_by_ids(
        bags.toDF("leader", "leader_bag"), leaders.select("leader")
    )
    # Join leader bags last to avoid shuffling a copy for every follower.
    bag_pairs = null_safe_join(
        null_safe_join(leaders, follower_bags, ["id"]), leader_bags, ["leader"]
    )
    return materialize(map_batches(bag_pairs, verify_batch, "id bigint, leader bigint"))


def _compare_bucket_members(
    members: DataFrame,
    feature_dfs: Sequence[DataFrame],
    compare_fn: Callable,
    ddl: str,
    similarity: MinHashConfig,
) -> DataFrame:
    """Join members to ``feature_dfs`` and compare them within each bucket that has multiple ``star`` clusters.

    Members of a bucket's largest cluster don't need to be compared with each other, so only the remaining members
    are queries. Feature rows are wide, so they are filtered to the compared members before the shuffle.
    """
    cluster_sizes = members.groupBy("bucket", "star").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("queries"),
        F.max(F.struct("count", "star"))["star"].alias("largest"),
    )
    unresolved = null_safe_join(
        members.select("bucket", *_TEXT_KEY, "star"),
        bucket_stats.filter("queries > 0"),
        ["bucket"],
    )
    with materialized(
        unresolved.withColumn("is_query", F.col("star") != F.col("largest"))
    ) as candidates:
        filtered_dfs = (
            filter_by_ids(feature_df, candidates.select("id"))
            for feature_df in feature_dfs
        )
        enriched = null_safe_join(
            candidates,
            reduce(lambda left, right: left.join(right, _TEXT_KEY), filtered_dfs),
            _TEXT_KEY,
        )
        return materialize(
            compare_in_tiles(
                enriched, partial(compare_fn, similarity), ddl, similarity.block_rows
            )
        )


def _candidate_mask(
    similarity: MinHashConfig,
    tile: pa.RecordBatch,
    queries: np.ndarray,
    members: np.ndarray,
) -> np.ndarray:
    """Return a query-by-member mask of candidate pairs.

    A candidate pair spans two clusters, shares no bucket in an earlier band, and has enough matching registers.
    """
    cluster_ids = tile["star"].to_numpy()
    buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    is_candidate = cluster_ids[queries, None] != cluster_ids[members]
    for earlier_band in buckets.T[
        : (buckets == tile["bucket"][0].as_py()).any(axis=0).argmax()
    ]:
        is_candidate &= earlier_band[queries, None] != earlier_band[members]
    registers = flatten_to_bytes(tile["signature"])[0].reshape(len(tile), -1)
    left, right = is_candidate.nonzero()
    match_counts = np.count_nonzero(
        registers[queries[left]] == registers[members[right]], axis=1
    )
    is_candidate[left, right] = match_counts >= similarity.least_agreement
    return is_candidate


def _select_candidate_rows(
    similarity: MinHashConfig,
    tile: pa.RecordBatch,
    queries: np.ndarray,
    members: np.ndarray,
) -> list:
    """Return the tile rows that belong to a candidate pair. Only their shingle bags need to be fetched."""
    is_candidate = _candidate_mask(similarity, tile, queries, members)
    row_indices = np.union1d(
        queries[is_candidate.any(axis=1)], members[is_candidate.any(axis=0)]
    )
    return [
        tile[name].to_numpy()[row_indices] for name in ("bucket", *_TEXT_KEY, "star")
    ]


def _find_new_edges(
    similarity: MinHashConfig,
    tile: pa.RecordBatch,
    queries: np.ndarray,
    members: np.ndarray,
) -> np.ndarray:
    """Merge the clusters connected by a tile's verified pairs and return edges to each component's minimum ID."""
    bags = _deserialize_bags(tile["bag"])
    cluster_ids = tile["star"].to_numpy()
    is_candidate = similarity.is_met(similarity_upper_bounds(bags, queries, members))
    is_candidate &= _candidate_mask(similarity, tile, queries, members)
    components = cluster_ids.copy()
    for query, member_mask in zip(queries, is_candidate):
        for member in members[member_mask & (components[members] != components[query])]:
            if components[member] != components[query] and similarity.is_met(
                probability_jaccard(bags[query], bags[member])
            ):
                min_id, max_id = sorted(components[[query, member]])
                components[components == max_id] = min_id
    is_merged = components != cluster_ids
    return np.unique([cluster_ids[is_merged], components[is_merged]], axis=1)
