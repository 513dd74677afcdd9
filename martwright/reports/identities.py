"""Identity resolution and referral chain reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import empty_as_null
from martwright.operators.graphs import connected_components, find_roots
from martwright.operators.joins import null_safe_join, union_all
from martwright.plans.users import get_latest_snapshot
from martwright.sources.scratch import materialize

_WEB, _MEMBER, _EMAIL = "w:", "m:", "e:"


def _prefixed_identifier(prefix: str, column: str) -> Column:
    normalized = (
        F.lower(F.trim(column)) if prefix == _EMAIL else F.col(column).cast("string")
    )
    return F.concat(F.lit(prefix), empty_as_null(normalized))


def _build_edges(df: DataFrame, **prefixes: str) -> DataFrame:
    """Build edges from each row's first identifier to the others, or a self-loop if it has only one."""
    identifiers = F.array_compact(
        F.array(
            *(
                _prefixed_identifier(prefix, column)
                for column, prefix in prefixes.items()
            )
        )
    )
    other_identifiers = F.explode_outer(F.slice("held", 2, len(prefixes)))
    edges = df.select(identifiers.alias("held")).select(
        F.get("held", 0).alias("a"), other_identifiers.alias("b")
    )
    return edges.withColumn("b", F.coalesce("b", "a")).dropna(subset="b")


def identity_clusters(
    id_map: DataFrame, contacts: DataFrame, touch_events: DataFrame
) -> DataFrame:
    """Assign each web ID, member ID and email address to its connected component in the identity graph."""
    edges = union_all(
        _build_edges(id_map, id=_WEB, member_id=_MEMBER),
        _build_edges(contacts, user_id=_MEMBER, active_email=_EMAIL),
        _build_edges(
            touch_events.select("event_data.*"),
            user_id=_WEB,
            associated_id=_WEB,
            member_id=_MEMBER,
            email=_EMAIL,
        ),
    )
    component_labels = connected_components(edges).withColumnRenamed(
        "node", "identifier"
    )
    clusters = component_labels.groupBy("component").agg(
        F.min("identifier").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_if(F.col("identifier").startswith(_MEMBER)).alias("member_count"),
    )
    return null_safe_join(component_labels, clusters, ["component"]).drop("component")


def find_referral_roots(user_extracts: DataFrame) -> DataFrame:
    """Find the root of each user's referral chain and that root user's acquisition source."""
    users = materialize(
        get_latest_snapshot(user_extracts).select(
            F.col("id").alias("user_id"), "created_by_id", "media_source"
        )
    )
    user_roots = find_roots(
        users.select("user_id", "created_by_id").toDF("node", "parent")
    )
    user_roots = user_roots.toDF("user_id", "root_id", "depth")
    root_sources = users.select(
        F.col("user_id").alias("root_id"),
        F.col("media_source").alias("root_media_source"),
    )
    trees = root_sources.join(
        user_roots.groupBy("root_id").agg(F.count("*").alias("tree_size")), "root_id"
    )
    user_referrals = users.select("user_id").join(
        null_safe_join(user_roots, trees, ["root_id"]), "user_id", "left"
    )
    return user_referrals.withColumn("no_root", F.col("root_id").isNull())
