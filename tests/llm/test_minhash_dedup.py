import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.minhash_dedup import MinHashConfig, find_near_duplicates
from martwright.llm.shingles import (
    probability_jaccard,
    compute_shingle_bags,
    compute_minhash_signatures,
    similarity_upper_bounds,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    reference_connected_components,
    reference_probability_jaccard,
    generate_random_text,
    shingle_counts,
)
from tests.support.inputs import make_df
from tests.support.plans import measure_shuffle_bytes
from tests.support.rows import collect_sorted_tuples


@pytest.mark.parametrize("repeats", [(1, 1), (1, 30), (12, 5)])
def test_signatures_approximate_probability_jaccard_of_weighted_shingles(repeats):
    rng = random.Random(10)
    line = generate_random_text(rng, 8) + " "
    text = generate_random_text(rng, 80)
    texts = [line * count + apply_random_edits(rng, text, 3) for count in repeats]
    expected = reference_probability_jaccard(*map(shingle_counts, texts))
    bags = compute_shingle_bags(pa.array(texts), 5)
    assert probability_jaccard(*bags) == pytest.approx(expected)
    left, right = compute_minhash_signatures(bags, 8192)
    assert (left == right).mean() == pytest.approx(expected, abs=0.02)


def test_similarity_upper_bounds_hold_and_are_exact_for_unweighted_bags():
    rng = np.random.default_rng(19)
    indices = np.arange(12)
    weighted = [
        np.sort(rng.zipf(1.5, size) % 20).astype(np.uint64)
        for size in rng.integers(1, 60, len(indices))
    ]
    unweighted = [
        np.unique(rng.integers(9000, size=5000, dtype=np.uint64)) for _ in indices
    ]
    for bags, tolerance in ((weighted, 1), (unweighted, 1e-12)):
        excess = similarity_upper_bounds(bags, indices, indices) - [
            [probability_jaccard(a, b) for b in bags] for a in bags
        ]
        assert -1e-12 <= excess.min() <= excess.max() <= tolerance


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", "one", "", generate_random_text(random.Random(11), 500)]
    individual_signatures = [
        compute_minhash_signatures(compute_shingle_bags(pa.array([text]), 5), 64)[
            0
        ].tolist()
        for text in texts
    ]
    assert (
        compute_minhash_signatures(
            compute_shingle_bags(pa.array(texts), 5), 64
        ).tolist()
        == individual_signatures
    )


@pytest.mark.parametrize(
    "similarity",
    [MinHashConfig(), MinHashConfig(block_rows=16)],
    ids=["default", "tiled"],
)
def test_components_match_brute_force_pairwise_comparison(spark, similarity):
    rng = random.Random(12)
    cluster_text = generate_random_text(rng, 200)
    borderline_text = generate_random_text(rng, 150)
    shared_prefix = generate_random_text(rng, 80)
    edit_chain = [generate_random_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(apply_random_edits(rng, cluster_text, rng.randint(0, 2)) for _ in range(60)),
        *(apply_random_edits(rng, borderline_text, 2) for _ in range(30)),
        *(
            f"{shared_prefix} {generate_random_text(rng, rng.randint(8, 40))}"
            for _ in range(30)
        ),
        cluster_text.upper().replace(" ", "\n "),
    ]
    rng.shuffle(texts)
    counts = list(map(shingle_counts, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-12
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    actual = collect_sorted_tuples(
        find_near_duplicates(make_documents_df(spark, texts), similarity)
    )
    assert actual == [
        (doc_id, component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id in range(len(texts))
    ]


def test_duplicate_rows_share_component_and_null_ids_are_retained(spark):
    documents = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a b"), (1, "a b"), (2, "A  b"), (2, "A  b"), (3, "a"), (None, "a b")],
    )
    expected = [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 3, True),
        (None, None, True),
    ]
    assert collect_sorted_tuples(find_near_duplicates(documents)) == expected


def test_id_with_multiple_texts_merges_their_components(spark):
    rng = random.Random(20)
    first, second, third, unrelated = (generate_random_text(rng, 200) for _ in range(4))
    rows = [
        (1, first),
        (5, first),
        (5, second),
        (5, third),
        (7, second),
        (8, apply_random_edits(rng, third, 1)),
        (9, unrelated),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert actual == [
        (1, 1, True),
        *[(5, 1, False)] * 3,
        (7, 1, False),
        (8, 1, False),
        (9, 9, True),
    ]


def test_duplicate_ids_do_not_cause_join_fanout(spark, tmp_path):
    rng = random.Random(21)
    repeated_text, *texts = (generate_random_text(rng, 100) for _ in range(201))
    rows = [
        (0, apply_random_edits(rng, repeated_text, 1)),
        *[(1, repeated_text)] * 1000,
        *((2, text) for text in texts),
    ]
    rows += enumerate((apply_random_edits(rng, text, 1) for text in texts), 3)
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            find_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows)).collect()
        ),
        tmp_path / "events",
    )
    assert sorted(actual) == [
        (doc_id, 0 if doc_id < 2 else 2, doc_id in (0, 2)) for doc_id, _ in rows
    ]
    assert shuffle_bytes < 10_000 * len(rows)
