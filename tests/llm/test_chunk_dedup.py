import hashlib
import random
import re

import pytest

from martwright.llm.chunk_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
)
from tests.support.inputs import make_df
from tests.support.rows import collect_sorted_tuples

COLLIDING_CHUNKER = Chunker(
    min_bytes=16, mean_gap_bytes=64, max_bytes=256, fingerprint_bits=1
)


@pytest.mark.parametrize(
    "chunker", [Chunker(), COLLIDING_CHUNKER], ids=["default", "colliding fingerprints"]
)
def test_duplicate_groups_match_full_text_comparison(spark, chunker):
    text = generate_random_text(random.Random(1), 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text.replace(" ", "\x0b\n"),
        text[:-1],
        text.upper(),
        "a b",
        "ab",
        "ba",
        "a\xa0b",
        "a b",
    ]
    normalised = [re.sub("[ \t-\r]", "", raw_text or "") for raw_text in texts]
    expected = []
    for doc_id, content in enumerate(normalised):
        group = [
            other_id
            for other_id in range(len(texts))
            if normalised[other_id] == content
        ]
        canonical_id = min(group, key=lambda other_id: -len(texts[other_id] or ""))
        expected.append(
            (
                doc_id,
                canonical_id,
                len(group),
                doc_id == canonical_id,
                hashlib.sha256(content.encode()).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(make_documents_df(spark, texts), chunker)
        )
        == expected
    )


def test_chunking_is_lossless_and_stable_under_insertion():
    chunker = Chunker()
    content = random.Random(2).randbytes(100_000)
    chunks = chunker.cut(content)
    assert b"".join(chunks) == content
    assert all(
        chunker.min_bytes <= len(chunk) <= chunker.max_bytes for chunk in chunks[:-1]
    )
    assert len(set(chunker.cut(b"inserted" + content)) - set(chunks)) <= 2


def test_duplicate_rows_get_same_result_and_null_ids_rank_last(spark):
    documents = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(2, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "b")],
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(documents).drop("text_sha256")
    ) == [
        (1, 1, 4, True),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (None, 1, 4, False),
        (None, None, 1, True),
    ]
    assert collect_sorted_tuples(drop_exact_duplicates(documents), "doc_id") == [
        (1,),
        (1,),
        (None,),
        (None,),
    ]
