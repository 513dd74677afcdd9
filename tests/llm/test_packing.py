import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from martwright.llm.packing_plan import (
    fit_patterns,
    non_negative_least_squares,
    plan_layouts,
)
from martwright.llm.queries import TOKENIZER_FILENAME
from martwright.llm.tokenization import CorpusTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.inputs import make_df
from tests.support.rows import collect_sorted_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 300), st.integers(1, 12), st.integers(1, 5))
def test_plan_assigns_each_piece_once_within_capacity(
    data, capacity, num_classes, depth
):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**12))
    )
    packed_counts = Counter()
    for layout in plan_layouts(histogram, capacity, num_classes, depth):
        assert 0 < layout.filled <= capacity and layout.repeats > 0
        for length, count in layout.runs:
            packed_counts[length] += count * layout.repeats
    assert packed_counts == histogram


def test_patterns_pack_most_of_typical_corpus_with_minimal_padding():
    lengths = (
        np.random.default_rng(16).lognormal(6.5, 0.9, 200_000).astype(int).clip(1, 4096)
    )
    histogram = Counter(lengths.tolist())
    assert sum(fit_patterns(histogram, 4096, 64, 6)[1].values()) < 0.15 * len(lengths)
    assert (
        sum(layout.repeats for layout in plan_layouts(histogram, 4096))
        < 1.001 * lengths.sum() / 4096
    )


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(17)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 2, 12)
    solution = non_negative_least_squares(matrix, target)
    gradient = (matrix @ solution - target) @ matrix
    assert solution.min() == 0 and gradient.min() > -1e-8
    assert gradient[solution > 0] == pytest.approx(0, abs=1e-8)


def test_packed_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(18)
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_random_text(rng, rng.randint(1, 40)) for _ in range(200)),
    ]
    pieces = tokenize_and_split(
        make_documents_df(spark, texts),
        CorpusTokenizer.load(spark, path),
        capacity=64,
        end_id=1,
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 64)
    sequences = [
        np.frombuffer(ids, "<u4")
        for _, ids in collect_sorted_tuples(
            assemble_sequences(packed), "sequence_id", "ids"
        )
    ]
    assert max(map(len, sequences)) == 64

    reconstructed = [[] for _ in texts]
    assignments = collect_sorted_tuples(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    )
    for doc_id, start, length, sequence_id, offset in assignments:
        assert start == len(reconstructed[doc_id]) and start % 64 == 0
        reconstructed[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    reference_tokenizer = Tokenizer.from_file(path)
    assert reconstructed == [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert sum(map(len, sequences)) == sum(map(len, reconstructed))


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    packed = pack_pieces(
        make_df(spark, PIECES_SCHEMA, [(1, 0, 5)] * 2 + [(None, None, 5)] * 2), 10
    )
    assert collect_sorted_tuples(packed, "sequence_id", "offset") == [
        (0, 0),
        (0, 5),
        (1, 0),
        (1, 5),
    ]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, PIECES_SCHEMA, [(1, 0, length) for length in (None, 0, 10, 11)]
            ),
            10,
        )
