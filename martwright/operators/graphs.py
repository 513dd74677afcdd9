"""Graph algorithms whose iteration count is logarithmic in the longest path.

Each iteration is materialized to truncate lineage, so losing an executor recomputes at most one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import null_safe_join, union_all
from martwright.sources.scratch import materialize, release_materialized

# With a fixed seed, any star graph collapses in two iterations. Reseeding keeps other topologies contracting.
_PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Pass isolated nodes as self-loops. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node merges into the neighbour with the lowest hash, and the next iteration processes only the
    edges remaining between merged nodes. The graph shrinks geometrically, and no component is ever
    collected into a single task. The result is materialized and intermediate files are released.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").distinct())
    for iteration in count():
        mappings.append(
            materialize(
                _merge_into_neighbours(edges, seed=iteration // _PASSES_PER_SEED)
            )
        )
        edges, previous_edges = materialize(_contract_edges(edges, mappings[-1])), edges
        release_materialized(previous_edges)
        if edges.isEmpty():
            break

    # Later mappings are smaller, so compose them in reverse order.
    labels = mappings[-1]
    for mapping_df in reversed(mappings[:-1]):
        joined_df = null_safe_join(
            mapping_df, labels.toDF("component", "merged_later"), ["component"], "left"
        )
        labels = joined_df.select(
            "node", F.coalesce("merged_later", "component").alias("component")
        )
    labels = materialize(labels)
    release_materialized(*mappings)
    return labels


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    remapped_df = null_safe_join(edges, mapping_df.toDF("a", "new_a"), ["a"])
    remapped_df = null_safe_join(
        remapped_df, mapping_df.toDF("b", "new_b"), ["b"]
    ).filter(F.col("new_a") != F.col("new_b"))
    return remapped_df.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that reaches a root by following ``parent``.

    ``parent_links`` has one row per node. A root is a node whose parent is null or not in the input.
    Nodes in or leading into a cycle are omitted. Each iteration doubles the distance covered by
    unresolved nodes (pointer jumping). Depths are contiguous, so once an iteration resolves no nodes,
    all remaining nodes lead into cycles.
    """
    known_nodes = parent_links.select(
        F.col("node").alias("ancestor"), F.lit(True).alias("is_known")
    )
    # Nodes without a parent join to themselves to avoid skew on the null key.
    keyed_df = parent_links.withColumn("ancestor", F.coalesce("parent", "node"))
    is_root = F.col("parent").isNull() | F.col("is_known").isNull()
    current_df = materialize(
        null_safe_join(keyed_df, known_nodes, ["ancestor"], "left").select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
            (~is_root).cast("int").alias("depth"),
            is_root.alias("is_settled"),
        )
    )
    resolved_dfs = [current_df.filter("is_settled")]
    while not resolved_dfs[-1].isEmpty():
        unresolved_df = current_df.filter("NOT is_settled")
        ancestors_df = union_all(unresolved_df, *resolved_dfs).toDF(
            "ancestor", "next_ancestor", "next_depth", "is_settled"
        )
        next_df = null_safe_join(
            unresolved_df.drop("is_settled"), ancestors_df, ["ancestor"]
        ).select(
            "node",
            F.col("next_ancestor").alias("ancestor"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            "is_settled",
        )
        current_df = materialize(next_df)
        resolved_dfs.append(current_df.filter("is_settled"))
    return union_all(*resolved_dfs).select(
        "node", F.col("ancestor").alias("root"), "depth"
    )
