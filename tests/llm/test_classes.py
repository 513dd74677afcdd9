import pytest

from martwright.llm import classes
from martwright.llm.classes import filter_by_ids, exclude_ids
from tests.llm.support import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support.inputs import make_df
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_sorted_tuples


@pytest.fixture(params=[classes.BROADCAST_WORDS, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(classes, "BROADCAST_WORDS", request.param)


def test_id_filters_split_rows_consistently_across_join_strategies(spark, either_join):
    df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")],
        )
    )
    ids = make_df(spark, "doc_id bigint", [(1,), (1,), (3,), (4,), (None,)])
    matched = filter_by_ids(df, ids)
    unmatched = exclude_ids(df, ids)
    assert matched.columns == unmatched.columns == df.columns
    assert collect_sorted_tuples(matched, "doc_id") == [(1,), (1,), (3,)]
    assert collect_sorted_tuples(unmatched, "doc_id") == [(2,), (None,)]


def test_id_filters_distinguish_adjacent_ids_at_bitmap_word_boundaries(
    spark, either_join
):
    matched_ids = {-(2**63), -64, -1, 63, 128, 2**63 - 1}
    unmatched_ids = {1 - 2**63, -65, -63, 0, 31, 64, 127, 2**63 - 2}
    df = make_df(
        spark,
        "doc_id bigint, word string, bits string",
        [(doc_id, "a", "b") for doc_id in matched_ids | unmatched_ids],
    )
    ids = make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in matched_ids])
    assert {row.doc_id for row in filter_by_ids(df, ids).collect()} == matched_ids
    assert {row.doc_id for row in exclude_ids(df, ids).collect()} == unmatched_ids


def test_excludes_millions_of_ids_without_shuffling_rows(spark):
    filtered = exclude_ids(spark.range(15_000_000), spark.range(0, 15_000_000, 3))
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered)
    assert filtered.selectExpr("count(*)", "count_if(id % 3 = 0)").first() == (
        10_000_000,
        0,
    )
