import math

import numpy as np
import pytest

from martwright.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support.inputs import make_df
from tests.support.rows import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_neighbour_counts_and_components_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(150, 32))
    vectors = centroids[[0] * 200 + rng.integers(150, size=400).tolist()] + rng.normal(
        0, 0.21, (600, 32)
    )
    vectors = np.vstack([vectors, vectors[[0] * 20 + [300, 301]]])
    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(df, recall=1 - 1e-7, cell_rows=32)
    )
    assert actual == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(vectors))
    ]


@pytest.mark.parametrize(("recall", "at_least"), [(0.9, 0.88), (0.999, 0.995)])
def test_meets_target_recall_at_similarity_threshold(spark, recall, at_least):
    rng = np.random.default_rng(9)
    cosine = 0.95 + 1e-9
    base = _l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = _l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    vectors = np.vstack([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])
    df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    duplicates = collect_sorted_tuples(
        find_near_duplicate_vectors(df, recall=recall, cell_rows=128).filter("NOT kept")
    )
    assert all(row == (row[0], 1, row[0] - 2000, False) for row in duplicates)
    assert len(duplicates) >= at_least * 2000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0] * 3),
    ]
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])],
    )
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        *((vec_id, 2, 20, False) for vec_id in (21, 21, 22)),
        (23, 0, 23, True),
        (None, 0, None, True),
    ]
