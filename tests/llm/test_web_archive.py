import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.llm import web_archive
from martwright.llm.warc import extract_header_field, read_warc_files, write_warc_files
from martwright.llm.web_archive import WebArchive, extract_page_id
from tests.llm.support import EDGE_CASE_TEXTS, PAGES_SCHEMA, with_conflicting_columns
from tests.support.inputs import make_df
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def archive(spark, tmp_path) -> WebArchive:
    return WebArchive(spark, str(tmp_path / "archive"))


def _make_warc_record(record_type: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_store_pages_writes_valid_records_and_deduplicates_payloads(spark, archive):
    # The last body and the URL intentionally mimic WARC headers.
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:a:1>\r\n\r\n",
    ]
    pages = [
        (page_id, "http://a.example/\r\nWARC-Type: x" if page_id else None, html)
        for page_id, html in enumerate(bodies)
    ]
    archive.store_pages(with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)))
    payloads = [(html or "").encode() for html in bodies]
    assert spark.read.parquet(f"{archive.folder}/payloads").count() == len(
        set(payloads)
    )
    assert "Bucketed: true" in get_physical_plan(archive.records())

    records_df = archive.records().select(
        extract_page_id(extract_header_field(F.col("record"), "warc-record-id")), "*"
    )
    for (page_id, record, payload), expected in zip(
        collect_sorted_tuples(records_df), payloads, strict=True
    ):
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        response_id = max(
            other_id
            for other_id, other_payload in enumerate(payloads)
            if other_payload == expected
        )
        assert payload == expected
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(expected).digest()).decode()
        )
        assert fields["WARC-Type"] == (
            "response" if page_id == response_id else "revisit"
        )
        assert fields.get("WARC-Refers-To", fields["WARC-Record-ID"]).endswith(
            f":{response_id}>"
        )
        assert block.partition(b"\r\n\r\n")[2] == (
            expected if page_id == response_id else b""
        )


def test_preserves_records_for_small_payloads_duplicate_rows_and_null_ids(
    spark, archive
):
    pages = [
        (1, None, "a"),
        (2, None, "a"),
        (3, None, "long"),
        (3, None, "long"),
        (None, None, "long"),
    ]
    archive.store_pages(make_df(spark, PAGES_SCHEMA, pages), min_revisit_bytes=2)
    record_id, record_type = (
        extract_header_field(F.col("record"), name)
        for name in ("WARC-Record-ID", "WARC-Type")
    )
    record_types_df = archive.records().select(extract_page_id(record_id), record_type)
    assert collect_sorted_tuples(record_types_df) == [
        *((page_id, "response") for page_id in (1, 2, 3, 3)),
        (None, "revisit"),
    ]


def test_warc_files_round_trip_through_archive_byte_for_byte(spark, archive, tmp_path):
    image = bytes(range(256)) * 40
    records = [
        _make_warc_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n"
        ),
        _make_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\nX-Odd: \xff\r\n\r\n" + image,
        ),
        _make_warc_record(
            "response", "application/http", b"HTTP/1.1 200 OK\n\n" + image
        ),
        _make_warc_record("resource", "text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive.store_records(read_warc_files(spark, str(tmp_path / "in")))
    assert spark.read.parquet(f"{archive.folder}/payloads").count() == 3

    write_warc_files(
        archive.records().coalesce(1).sortWithinPartitions("record"),
        str(tmp_path / "out"),
    )
    (output_file,) = Path(tmp_path / "out").glob("*.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(sorted(records))


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        _make_warc_record("resource", "text/plain", block)
        for block in (b"", b"\0" * 2**24, b"\xff\n")
    ]
    records_df = make_df(
        spark, "record binary", [(record,) for record in (*records, None)]
    )
    write_warc_files(records_df.coalesce(1), str(tmp_path / "out"))
    (output_file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining_bytes = output_file.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining_bytes))
        assert decompressor.eof
        remaining_bytes = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(records)


@pytest.mark.parametrize("count", [0, 300])
def test_streaming_read_preserves_payloads_containing_record_delimiters(
    spark, tmp_path, count
):
    # The payloads intentionally mimic WARC record boundaries.
    rng = random.Random(21)
    fragments = [b"WARC/", b"WARC/1.1\r\n", b"WAR", b"W", b"\r\n\r\n", b"\0", b"\xff"]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(600))) for _ in range(count)
    ]
    records_df = make_df(
        spark,
        "record binary",
        [
            (_make_warc_record("resource", "text/plain", payload),)
            for payload in payloads
        ],
    )
    write_warc_files(records_df.repartition(2), str(tmp_path / "out"))
    parsed_df = read_warc_files(spark, str(tmp_path / "out"))
    assert sorted(row.payload for row in parsed_df.collect()) == sorted(payloads)


@pytest.mark.parametrize(
    ("name", "pack"), [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_file_raises_error(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(
        pack(_make_warc_record("resource", "text/plain", b"cut off on purpose")[:-9])
    )
    with pytest.raises(Exception, match="doesn't end where its length says"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_content_hashes_are_verified_on_write_and_read(spark, archive, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, None, "one"), (2, None, "two")])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            web_archive, "_address", lambda payload: F.length(payload).cast("string")
        )
        archive.store_pages(pages_df.filter("page_id = 1"))
        with pytest.raises(Exception, match="Different payloads share the address"):
            WebArchive(spark, str(tmp_path / "colliding")).store_pages(pages_df)
    with pytest.raises(Exception, match="payload is damaged"):
        archive.records().collect()
