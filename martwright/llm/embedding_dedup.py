"""Near-duplicate vector detection using query-aware LSH with collision counting (based on Huang et al., 2015).

Vectors are projected onto many random lines, and each projection is sorted. A vector collides with a query on a
projection if it falls in the window centered on the query. Pairs with enough collisions are verified by exact cosine.

A fixed fraction of all vectors collides on each projection, so counting over the whole table would be quadratic.
Vectors are therefore first bucketed into cells by sign projections in several hash tables, and counted within cells.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import to_list_array
from martwright.llm.batches import map_batches
from martwright.llm.classes import min_reachable_ids
from martwright.llm.tiles import compare_in_tiles
from martwright.operators.joins import null_safe_join
from martwright.sources.files import broadcast_if_small
from martwright.sources.scratch import materialize, materialized

# Radius of the query window, as a multiple of the maximum distance between linked vectors.
_WINDOW_RADIUS_FACTOR = 1.5
_PAIRS_PER_BATCH = 4096


def required_collisions(num_projections: int, miss_rate: float) -> int:
    """Return the highest collision count that a pair at the threshold misses with probability at most ``miss_rate``."""
    hit_rate = math.erf(_WINDOW_RADIUS_FACTOR / math.sqrt(2))
    pmf = [
        math.comb(num_projections, k)
        * hit_rate**k
        * (1 - hit_rate) ** (num_projections - k)
        for k in range(num_projections)
    ]
    return int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))


def required_hash_tables(threshold: float, num_bits: int, miss_rate: float) -> int:
    """Return the number of hash tables needed to miss a pair at the threshold with probability at most ``miss_rate``."""
    table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    return (
        math.ceil(math.log(miss_rate) / math.log(table_miss_rate))
        if table_miss_rate > miss_rate
        else 1
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    num_projections: int = 32,
    cell_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs with higher probability; there are no false
    positives. ``n_links`` counts the other ids linked directly. ``component_id`` is the minimum id in the connected
    component, and that row is kept.

    A vector is never linked if it is null or zero, has a null or non-finite element, or has a null id. Vectors of
    different lengths are never linked. Rows that share an id are treated as one, using their minimum valid vector.
    Other columns are ignored.
    """
    ids = vectors.select(F.col("vec_id").cast("bigint"))
    id_mapping, distinct_vectors = _deduplicate_vectors(vectors)
    num_bits = max(
        math.ceil(math.log2(max(distinct_vectors.count(), 1) / cell_rows)), 0
    )
    miss_rate = (1 - recall) / 2
    search = _Search(
        threshold,
        num_projections,
        required_collisions(num_projections, miss_rate),
        num_bits,
        required_hash_tables(threshold, num_bits, miss_rate),
        seed,
    )

    schema = "id bigint, links bigint, joined_to bigint"
    with materialized(_assign_cells(distinct_vectors, search)) as with_cells:
        matches = materialize(
            compare_in_tiles(
                _explode_cells(with_cells), search.link, schema, 2 * cell_rows
            )
        )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    components = min_reachable_ids(
        matches.filter("id <> joined_to").selectExpr("id AS a", "joined_to AS b")
    )

    linked = null_safe_join(
        null_safe_join(id_mapping, link_counts, ["id"], "left"),
        components,
        ["id"],
        "left",
    )
    component_id = F.coalesce("least", "id", "vec_id")
    return null_safe_join(ids, linked, ["vec_id"], "left").select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each valid ``vec_id``'s canonical ``id``, and the distinct vectors by ``id``. Both include ``copies``."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    distinct_vectors = materialize(
        valid.groupBy("embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    singletons = distinct_vectors.filter("copies = 1").select(
        F.col("id").alias("vec_id"), "id", "copies"
    )
    duplicates = null_safe_join(
        valid, distinct_vectors.filter("copies > 1"), ["embedding"]
    ).drop("embedding")
    return singletons.unionByName(duplicates), distinct_vectors


def _assign_cells(distinct_vectors: DataFrame, search: "_Search") -> DataFrame:
    """Add a ``cells`` column holding each vector's cell in every hash table."""
    schema = f"{distinct_vectors.schema.toDDL()}, cells array<bigint>"
    return map_batches(
        distinct_vectors,
        lambda vectors, *rest: (vectors, *rest, search.cells(vectors)),
        schema,
    )


def _explode_cells(with_cells: DataFrame) -> DataFrame:
    """Emit each vector once per hash table, as both query and member of its cell, with earlier tables' ``cells``."""
    exploded = with_cells.select("*", F.posexplode("cells").alias("deal", "cell"))
    exploded = exploded.withColumn("cells", F.slice("cells", 1, "deal"))
    cell_sizes = materialize(
        exploded.groupBy("deal", "cell")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    with_sizes = null_safe_join(
        exploded, broadcast_if_small(cell_sizes), ["deal", "cell"]
    )
    bucket = F.concat_ws(" ", "deal", "cell", F.size("embedding"))
    return with_sizes.withColumns(
        {"bucket": bucket, "queries": F.col("members"), "is_query": F.lit(True)}
    )


@dataclass(frozen=True)
class _Search:
    threshold: float
    lines: int
    collisions: int
    bits: int
    deals: int
    seed: int

    def cells(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's cell in every hash table."""
        lengths = vectors.value_lengths().to_numpy()
        cells = np.empty((len(vectors), self.deals), np.int64)
        for length in np.unique(lengths):
            unit_vectors = _normalize_vectors(vectors.filter(lengths == length))
            signs = (
                unit_vectors
                @ _random_projections(length, self.deals * self.bits, (self.seed, 0))
                > 0
            )
            cells[lengths == length] = signs.reshape(
                len(unit_vectors), self.deals, self.bits
            ) @ (1 << np.arange(self.bits))
        return to_list_array(np.arange(len(vectors) + 1) * self.deals, cells.ravel())

    def link(
        self, tile: pa.RecordBatch, queries: np.ndarray, members: np.ndarray
    ) -> tuple:
        """Return the ids of a tile's linked vectors, their linked row counts, and their tile-local component ids."""
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = _normalize_vectors(tile["embedding"])
        projections = unit_vectors @ _random_projections(
            unit_vectors.shape[1], self.lines, (self.seed, 1)
        )
        counts = self._count_collisions(projections[queries], projections[members])

        # Count each pair once: from its lower id, and in the first hash table where both vectors share a cell.
        left, right = np.nonzero(
            (counts >= self.collisions) & (ids[queries, None] < ids[members])
        )
        left, right = queries[left], members[right]
        for cells in (
            tile["cells"]
            .flatten()
            .to_numpy()
            .reshape(len(tile), tile["deal"][0].as_py())
            .T
        ):
            cells_differ = cells[left] != cells[right]
            left = left[cells_differ]
            right = right[cells_differ]

        cosines = np.empty(len(left))
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            cosines[batch] = np.einsum(
                "pd,pd->p", unit_vectors[left[batch]], unit_vectors[right[batch]]
            )
        left = left[cosines >= self.threshold]
        right = right[cosines >= self.threshold]

        distinct_ids, nodes = np.unique(ids, return_inverse=True)
        src = np.append(left, right)
        dst = np.append(right, left)
        link_counts = np.bincount(nodes[src], copies[dst], len(distinct_ids)).astype(
            np.int64
        )
        roots = _label_components(len(distinct_ids), nodes[left], nodes[right])
        return (
            distinct_ids[link_counts > 0],
            link_counts[link_counts > 0],
            distinct_ids[roots[link_counts > 0]],
        )

    def _count_collisions(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        """For each query-member pair, count the projections on which the member falls in the query's window."""
        radius = _WINDOW_RADIUS_FACTOR * math.sqrt(2 - 2 * self.threshold) + 1e-12
        rank_type = np.min_scalar_type(len(members))
        counts = np.zeros((len(queries), len(members)), np.min_scalar_type(self.lines))
        ranks = np.empty(len(members), rank_type)
        for centers, projection in zip(queries.T, members.T):
            order = projection.argsort()
            ranks[order] = np.arange(len(members))
            start, end = np.searchsorted(
                projection[order], [centers - radius, centers + radius]
            ).astype(rank_type)
            # Unsigned subtraction wraps ranks before the window around to large values.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts


@lru_cache(maxsize=8)
def _random_projections(length: int, count: int, seed: tuple[int, int]) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, count))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow and underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the minimum node in its connected component."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
