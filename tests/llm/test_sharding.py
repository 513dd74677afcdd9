import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.inputs import make_df
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_sorted_tuples


def _assert_contiguous_slots(shard_slots: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_shards_are_ordered_and_balanced_on_skewed_keys(spark, shards):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, (id - 9000) * id * id) AS key", "id % 9 AS size"
    )
    sharded_df = assign_shards(
        df, [F.col("key"), F.col("id")], F.col("size"), shards, tolerance=0.005
    )
    rows = collect_sorted_tuples(sharded_df, "key", "id", "shard", "slot", "size")
    shard_slots = [row[2:4] for row in rows]
    assert shard_slots == sorted(shard_slots)
    _assert_contiguous_slots(shard_slots)
    shard_sizes = [
        sum(row[4] for row in rows if row[2] == shard) for shard in range(shards)
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / shards] * shards, rel=0.005)


def test_sharding_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        shard_documents(
            spark.range(500).selectExpr("id AS doc_id", "string(id) AS text"), 4
        )
    )
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_only_oversized_duplicate_groups_span_shards(spark):
    documents_df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id < 3000, 1000, id DIV 2)) AS text"
    )
    shard_counts_df = (
        shard_documents(documents_df, 10, tolerance=0.02)
        .groupBy("text")
        .agg(F.count_distinct("shard").alias("in"))
    )
    assert collect_sorted_tuples(shard_counts_df.where("`in` > 1"), "text") == [
        ("1000",)
    ]


def test_assigns_slots_to_null_extreme_and_duplicate_keys(spark):
    keys = [None, None, -(2**63), 2**63 - 1, 5, 5, 5]
    df = make_df(
        spark,
        "key bigint, size int",
        [(key, None if key is None else 1) for key in keys],
    )
    rows = collect_sorted_tuples(
        assign_shards(df, [F.col("key")], F.col("size"), 4), "key", "shard", "slot"
    )
    assert len({row[:2] for row in rows}) == len(set(keys))
    _assert_contiguous_slots([row[1:] for row in rows])


def test_write_shards_preserves_all_documents(spark, tmp_path):
    write_shards(
        shard_documents(make_documents_df(spark, EDGE_CASE_TEXTS), 3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, "doc_id", "text", "key") == [
        (*row, "extra") for row in enumerate(EDGE_CASE_TEXTS)
    ]
    _assert_contiguous_slots(collect_sorted_tuples(written_df, "shard", "slot"))
