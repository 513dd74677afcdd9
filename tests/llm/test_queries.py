"""Test the corpus queries against reference implementations on sample, edge-case and empty tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm import queries, sql
from martwright.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    reference_connected_components,
    reference_probability_jaccard,
    shingle_counts,
)
from tests.support.expected import read_input_rows
from tests.support.inputs import make_arrow_table
from tests.support.rows import Rows, assert_same_rows, collect_rows

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, kept string",
    "pages": PAGES_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
EXPECTED_SCHEMAS = {
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.near_vectors: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.near_copies: "doc_id:bigint,class_id:bigint,kept:boolean",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
    "refers_to:bigint",
    queries.document_licenses: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    **dict.fromkeys(
        (queries.packed_sequences, corpus_pipeline.run),
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    texts = (
        [*EDGE_CASE_TEXTS, "CC-BY-NC, cc by nc; Under the MIT license"]
        if request.param == "odd"
        else []
    )
    common_fields = {"lang": "en", "embedding": [1.0, 2.0]}
    id_columns = ("doc_id", "page_id", "vec_id")
    text_columns = ("text", "url", "html")
    rows = [
        {
            **common_fields,
            **dict.fromkeys(id_columns, row_id),
            **dict.fromkeys(text_columns, text),
        }
        for row_id, text in enumerate(texts, -2)
    ]
    path = tmp_path_factory.mktemp(request.param)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(ddl, rows), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def result(spark, folder):
    """Yield a function that returns a query's rows.

    Queries run concurrently because a single query leaves most cores idle on small inputs.
    """

    def run_query(query) -> Rows:
        df = query(spark, folder)
        assert df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        return collect_rows(df)

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in reversed(EXPECTED_SCHEMAS)
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_input_rows(folder, "documents")
    }


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))


def _to_sorted_tuples(rows: Rows) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows)


def _run_duckdb_query(statement: str, folder: str) -> Rows:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        relation = connection.sql(statement)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def _reference_near_duplicate_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Map each document to its near-duplicate cluster, skipping pairs with too little shingle overlap to match."""
    shingles_by_doc = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, shingles in shingles_by_doc.items():
        overlap_by_doc = Counter()
        for shingle, weight in shingles.items():
            overlap_by_doc.update(dict.fromkeys(inverted_index[shingle], weight))
            inverted_index[shingle].append(doc_id)
        min_overlap = 0.79 * shingles.total()
        for other_id, weight in overlap_by_doc.items():
            if (
                weight >= min_overlap
                and reference_probability_jaccard(shingles, shingles_by_doc[other_id])
                >= 0.8 - 1e-12
            ):
                edges.append((doc_id, other_id))
    return reference_connected_components(texts, edges)


def _check_packing(rows: Rows, texts: dict[int, str], tokenizer: Tokenizer) -> None:
    expected_chunks = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected_chunks.append(
                (doc_id, chunk_index, 4096 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    assert [row[:5] for row in _to_sorted_tuples(rows)] == sorted(expected_chunks)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sequence_lengths[row["sequence_id"]]
            <= 4096 - row["length"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 4096 + 1


def test_exact_duplicates_match_duckdb(result, folder):
    assert_same_rows(
        result(queries.exact_copies),
        _run_duckdb_query(sql.EXACT_DUPLICATES_SQL, folder),
    )


def test_url_verdicts_match_duckdb(result, folder):
    assert_same_rows(
        result(queries.url_verdicts), _run_duckdb_query(sql.URL_VERDICTS_SQL, folder)
    )


def test_document_shards(result, texts):
    rows = _to_sorted_tuples(result(queries.document_shards))
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == sorted(expected)
    mean_shard_size = sum(row[1] for row in rows) / 40
    max_doc_size = max((row[1] for row in rows), default=0)
    assert {row[4] for row in rows} <= set(range(40))
    for shard_rows in ([row for row in rows if row[4] == shard] for shard in range(40)):
        assert sorted(row[5] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[1] for row in shard_rows) - mean_shard_size) <= max_doc_size


def test_token_round_trip(result, texts, library):
    expected = []
    for doc_id, encoding in zip(
        texts, library.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        hash_inputs = " ".join(map(str, encoding.ids)), library.decode(
            encoding.ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(encoding),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert _to_sorted_tuples(result(queries.token_round_trip)) == sorted(expected)


def test_document_languages(result, folder, texts):
    rows = _to_sorted_tuples(result(queries.document_languages))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, held_out, language, score in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert (language != "und") == any(map(str.isalpha, texts[doc_id]))
        assert 0 <= score <= 1
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(folder, "documents")
    }
    correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in rows
        if held_out and language != "und"
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_near_duplicate_embeddings_match_reference(result, folder):
    rows = read_input_rows(folder, "embeddings")
    unit_vectors = {
        row["vec_id"]: row["embedding"] / np.linalg.norm(row["embedding"])
        for row in rows
    }
    edges = [
        (a, b)
        for a in unit_vectors
        for b in unit_vectors
        if a != b and unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    component_ids = reference_connected_components(unit_vectors, edges)
    degrees = Counter(a for a, _ in edges)
    assert _to_sorted_tuples(result(queries.near_vectors)) == [
        (a, degrees[a], component_ids[a], component_ids[a] == a)
        for a in sorted(unit_vectors)
    ]


def test_near_duplicate_documents_match_reference(result, texts):
    cluster_ids = _reference_near_duplicate_clusters(texts)
    assert _to_sorted_tuples(result(queries.near_copies)) == [
        (doc_id, cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def test_archived_pages(result, folder):
    payloads = sorted(
        (row["page_id"], (row["html"] or "").encode())
        for row in read_input_rows(folder, "pages")
    )
    response_ids = {payload: page_id for page_id, payload in payloads}
    assert _to_sorted_tuples(result(queries.archived_pages)) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads
    ]


def test_document_licenses(result, texts):
    labels = {
        b"under the mit license": "mit",
        b"apache license version 2": "apache-2",
        b"cc by nc": "cc-by-nc",
    }
    for row, (doc_id, text) in zip(
        _to_sorted_tuples(result(queries.document_licenses)),
        sorted(texts.items()),
        strict=True,
    ):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        normalized = b" ".join([b"", *words, b""])
        matches = re.finditer(b" (?=(" + b"|".join(labels) + b") )", normalized)
        labels_by_position = {
            normalized.count(b" ", 0, match.start()): labels[match[1]]
            for match in matches
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[:6] == (
            doc_id,
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(sorted(set(labels_by_position.values()))),
        )
        assert set(labels_by_position.values()) <= set(row[6].split(","))
        assert "gpl-3" in row[6] or "GNU General Public License, version 3" not in text


def test_packed_sequences(result, texts, library):
    _check_packing(result(queries.packed_sequences), texts, library)


def test_pipeline_packs_only_filtered_and_deduplicated_documents(
    result, texts, library
):
    confident_ids = {
        row["doc_id"]
        for row in result(queries.document_languages)
        if row["score"] >= 0.5
    }
    ids_by_priority_asc = sorted(
        confident_ids, key=lambda doc_id: (len(texts[doc_id]), -doc_id)
    )
    exact_deduped_ids = {
        re.sub("[ \t-\r]", "", texts[doc_id]): doc_id for doc_id in ids_by_priority_asc
    }.values()
    near_deduped_ids = set(
        _reference_near_duplicate_clusters(
            {doc_id: texts[doc_id] for doc_id in exact_deduped_ids}
        ).values()
    )
    _check_packing(
        result(corpus_pipeline.run),
        {doc_id: texts[doc_id] for doc_id in near_deduped_ids},
        library,
    )
