"""Utilities for building WARC headers, extracting header fields, and reading and writing standard WARC files.

A record consists of a header, a payload and two CRLFs. In this module, the header includes the HTTP message header.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.batches import MAX_BATCH_BYTES, ddl_to_arrow_schema, map_batches
from martwright.sources.code import ship_library
from martwright.sources.files import change_file_extensions

RECORD_TERMINATOR = b"\r\n\r\n"

_RECORD_START = b"WARC/"
_LINE_END = b"\0"
_GZIP_LEVEL = 6
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The Base32 alphabets of Spark's ``conv`` and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def sha1_base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the uppercase Base32 used by WARC."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _BASE32_DIGITS, _BASE32_ALPHABET)


def build_warc_header(
    record_id: Column,
    url: Column,
    captured_at: Column,
    payload_size: Column,
    sha1_hex: Column,
    refers_to: Column,
) -> Column:
    """Build the header for an HTML response record, or for a revisit record if ``refers_to`` is not null.

    Line breaks in the URL are percent-encoded, and a null URL becomes ``about:blank``.
    """
    http_header = F.format_string(_HTTP_HEADER, payload_size)
    escaped_url = F.regexp_replace(
        F.regexp_replace(F.coalesce(url, F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    is_revisit = refers_to.isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": escaped_url,
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(sha1_hex)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.octet_length(http_header) + F.when(is_revisit, 0).otherwise(payload_size)
        ).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, returning null if it is missing or empty."""
    header = F.substring_index(record.cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, as one ``.warc.gz`` file per partition. Nulls are skipped.

    Each record is a separate gzip member, so that indexes and replay tools can seek to it.
    """
    non_null = records.select("record").dropna()
    lines = map_batches(
        non_null,
        lambda batch: [list(map(_gzip_record_as_line, batch.to_pylist()))],
        "line binary",
    )
    lines.select(F.col("line").cast("string")).write.text(
        path, compression="none", lineSep=_LINE_END.decode()
    )
    change_file_extensions(records.sparkSession, path, ".txt", ".warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's raw ``header`` and ``payload`` from plain or gzipped WARC files, failing on corrupt input.

    Files named ``*.gz`` are streamed and can be any size. Others are loaded whole by a task and must be under 2 GB.
    """
    ship_library(spark)
    ddl = "header binary, payload binary"
    schema = ddl_to_arrow_schema(ddl)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"])
        )
        for _, file_rows in groupby(rows, itemgetter(0)):
            stream = io.BufferedReader(
                _ReassembledStream(chunk.as_buffer() for _, chunk in file_rows)
            )
            stream = (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(b"\x1f\x8b")
                else stream
            )
            while records := list(_read_record_batch(stream)):
                yield pa.record_batch(
                    [list(column) for column in zip(*records)], schema=schema
                )

    # Gzip files aren't splittable, so one task receives all of a file's chunks in order, wherever the delimiters fall.
    file_path = F.col("_metadata.file_path")
    gzip_df = spark.read.text(
        path, lineSep=_RECORD_START.decode(), pathGlobFilter="*.gz"
    )
    binary_df = (
        spark.read.format("binaryFile").load(path).filter(~file_path.endswith(".gz"))
    )
    chunks_df = gzip_df.select(file_path, F.col("value").cast("binary")).union(
        binary_df.select(file_path, "content")
    )
    return chunks_df.toDF("file", "piece").mapInArrow(parse_partition, ddl)


def _gzip_record_as_line(record: bytes) -> bytes:
    """Compress a record to a gzip member, omitting the last byte, which the text writer adds as the line separator.

    That byte is the most significant byte of the record's size. For records of 16 MiB or more it is nonzero, so an
    empty member must be appended.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (
        member if member.endswith(_LINE_END) else member + gzip.compress(b"", mtime=0)
    )[:-1]


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on the ``WARC/`` delimiter."""

    def __init__(self, chunks: Iterator[pa.Buffer]):
        self._part = pa.BufferReader(next(chunks))
        self._later = (part for chunk in chunks for part in (_RECORD_START, chunk))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._part.readinto(buffer))
            and (part := next(self._later, None)) is not None
        ):
            self._part = pa.BufferReader(part)
        return bytes_read


def _read_record_batch(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` records until the batch reaches ``MAX_BATCH_BYTES`` or the stream ends."""
    batch_bytes = 0
    while batch_bytes < MAX_BATCH_BYTES and (header := stream.readline()):
        while (
            header.startswith(b"WARC/")
            and not header.endswith(b"\r\n\r\n")
            and (line := stream.readline())
        ):
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError(f"Not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_TERMINATOR)) != RECORD_TERMINATOR:
            raise ValueError(
                f"A WARC record doesn't end where its length says: {header[:200]!r}"
            )
        batch_bytes += len(header) + len(block)
        payload_start = (
            _BLANK_LINE.search(block).end() if _HTTP_CONTENT_TYPE.search(header) else 0
        )
        yield header + block[:payload_start], block[payload_start:]
