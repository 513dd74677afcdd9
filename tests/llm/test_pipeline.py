import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from martwright.sources import files
from tests.llm.support import (
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.inputs import make_df
from tests.support.rows import collect_sorted_tuples

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
ROWS = [(1, "ka lo", "aa")] * 2 + [
    (2, "kalo", None),
    (3, "KA LO", "aa"),
    (4, None, "aa"),
    (None, "", None),
]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("language_id", {4, None}), ("exact_dedup", {2}), ("near_dedup", {3})],
)
def test_filter_stage_drops_only_rejected_rows_and_preserves_columns(
    spark, name, dropped
):
    docs = with_conflicting_columns(make_df(spark, LABELLED_DOCUMENTS_SCHEMA, ROWS))
    filtered = dict(STAGES)[name](spark, docs, "")
    assert filtered.schema == docs.schema
    assert collect_sorted_tuples(filtered) == [
        row for row in collect_sorted_tuples(docs) if row[0] not in dropped
    ]


def test_language_filter_retains_documents_when_corpus_is_unlabelled(spark):
    docs = make_df(spark, LABELLED_DOCUMENTS_SCHEMA, [(1, "ka lo", None)])
    assert dict(STAGES)["language_id"](spark, docs, "").count() == 1


def test_packing_assigns_every_row_to_a_sequence(spark):
    packed = dict(STAGES)["packing"](
        spark,
        with_conflicting_columns(make_df(spark, LABELLED_DOCUMENTS_SCHEMA, ROWS)),
        "",
    )
    assert collect_sorted_tuples(packed, "doc_id", "sequence_id") == [
        (doc_id, 0) for doc_id, *_ in ROWS
    ]


def test_deletes_intermediate_stage_outputs_and_preserves_input(
    spark, monkeypatch, tmp_path
):
    make_df(spark, LABELLED_DOCUMENTS_SCHEMA, ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    input_paths = []

    def passthrough_stage(spark, docs, sf_dir):
        input_paths.append(docs.inputFiles()[0])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", passthrough_stage)] * 3
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(ROWS)
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]


def test_result_is_independent_of_input_partitioning(spark, tmp_path):
    rng = random.Random(22)
    texts = [generate_random_text(rng, rng.randint(100, 900)) for _ in range(30)]
    texts += [*texts[:5], *(apply_random_edits(rng, text, 1) for text in texts[5:10])]
    docs = make_df(
        spark,
        LABELLED_DOCUMENTS_SCHEMA,
        [(doc_id, text, "aa") for doc_id, text in enumerate(texts)],
    )
    results = []
    for num_partitions in (1, 5):
        docs.repartition(num_partitions, "text").write.parquet(
            f"{tmp_path}/{num_partitions}/documents.parquet"
        )
        results.append(
            collect_sorted_tuples(
                corpus_pipeline.run(spark, f"{tmp_path}/{num_partitions}")
            )
        )
    assert results[0] == results[1]
    assert {doc_id for doc_id, *_ in results[0]} == set(range(30))
