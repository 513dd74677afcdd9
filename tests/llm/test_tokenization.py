import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.bpe.lexicon import Lexicon, compile_lexicon
from martwright.llm.bpe.vocabulary import Vocabulary
from martwright.llm.tokenization import CorpusTokenizer, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_random_text
from tests.support.inputs import make_df
from tests.support.rows import collect_sorted_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
# Contractions, special tokens, combining marks, unusual whitespace, and letters with special lowercase mappings.
EDGE_CASE_FRAGMENTS = [
    *"aAsS'’ \n1²éΣİẞǅ\u0301\xa0\x1c\x85\x00😀中\u1100\u1161!",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def _load_vocabulary_and_tokenizer(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenization_and_bpe_merges_match_reference(name, texts):
    vocabulary, reference_tokenizer = _load_vocabulary_and_tokenizer(name)
    for text, words in zip(
        texts, vocabulary.splitter.split(pa.array(texts)), strict=True
    ):
        assert (
            vocabulary.merge(words.values).flatten().to_pylist()
            == reference_tokenizer.encode(text).ids
        )


@pytest.mark.parametrize(
    ("name", "lexicon_words"), [(WORDS, 0), (WORDS, 300), (BYTES, 300)]
)
def test_round_trip_matches_reference_regardless_of_lexicon_size(
    spark, name, lexicon_words
):
    rng = random.Random(3)
    reference_tokenizer = _load_vocabulary_and_tokenizer(name)[1]
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        generate_random_text(rng, 2000),
        generate_random_text(rng, 2000).replace(" ", ""),
        "a" * 999,
    ]
    documents_df = make_documents_df(spark, texts)
    tokenizer = CorpusTokenizer.for_corpus(
        documents_df, resolve_tokenizer_path(name), lexicon_words
    )
    expected_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    expected = [
        (
            doc_id,
            token_ids,
            reference_tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        for doc_id, token_ids in enumerate(expected_ids)
    ]
    assert collect_sorted_tuples(tokenizer.round_trip(documents_df)) == expected


def test_lossless_vocabulary_decodes_to_original_text(spark):
    tokenizer = CorpusTokenizer.load(spark, resolve_tokenizer_path(BYTES))
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, EDGE_CASE_TEXTS))
    )
    assert collect_sorted_tuples(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    invalid_ids_df = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, None), (None, [0, None, -1, 10**6, 1])],
    )
    assert collect_sorted_tuples(tokenizer.decode(invalid_ids_df)) == [
        (1, ""),
        (None, '!"'),
    ]


def test_lexicon_shares_suffixes_and_matches_only_stored_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    # One start state, four stem states, three suffix states, and one each before and after the end of a word.
    assert lexicon.state_count == 10
    found_mask, token_ids = lexicon.look_up(
        pa.array([b"wal", b"walki", b"walkings", b"x", *entries])
    )
    assert found_mask.tolist() == [False] * 4 + [True] * len(entries)
    assert token_ids.to_pylist() == list(entries.values())


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(WORDS)).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        Vocabulary(str(tmp_path / "tokenizer.json"))
