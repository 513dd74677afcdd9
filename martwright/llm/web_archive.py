"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by their SHA-256. Record headers are stored verbatim in a separate dataset and
reference their payload by that address, so a join reconstructs the original records. Payloads are shuffled once, on
write: they are bucketed by address, so that reads shuffle the headers instead.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.ranges import get_shuffle_partitions
from martwright.llm.warc import RECORD_TERMINATOR, build_warc_header
from martwright.operators.joins import null_safe_join
from martwright.sources import files
from martwright.sources.scratch import materialize

_HEADERS_DDL = "header binary, address string, holds_payload boolean"
_PAYLOADS_DDL = "address string, payload binary"


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``store_pages``; return null for other records."""
    return F.regexp_extract(record_id, r"^<urn:page:\w+:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


@dataclass(frozen=True)
class WebArchive:
    """A write-once archive in a folder accessible to all executors. An existing archive is never overwritten."""

    spark: SparkSession
    folder: str

    def store_pages(
        self,
        pages: DataFrame,
        captured_at: datetime = datetime(1970, 1, 1),
        min_revisit_bytes: int = 0,
    ) -> None:
        """Write one record per row, with UTF-8 encoded ``html`` as its payload and ``captured_at`` as its UTC timestamp.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the highest ``page_id`` becomes a
        response record and the rest become revisit records. Null ``html`` is treated as empty, and a null ID sorts
        lowest. Duplicate rows produce duplicate records. Other columns are ignored.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        page_metadata = materialize(
            pages.select(
                F.col("page_id").cast("bigint"),
                "url",
                _address(payload).alias("address"),
                F.sha1(payload).alias("sha1"),
                F.octet_length(payload).alias("size"),
            )
        )
        responses = page_metadata.groupBy("address").agg(
            F.max("page_id").alias("response_id")
        )

        def build_record_id(id_column: str) -> Column:
            return F.format_string("<urn:page:%s:%s>", "address", id_column)

        is_response = F.col("page_id").eqNullSafe(F.col("response_id")) | (
            F.col("size") < min_revisit_bytes
        )
        header = build_warc_header(
            build_record_id("page_id"),
            F.col("url"),
            F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
            F.col("size"),
            F.col("sha1"),
            refers_to=F.when(~is_response, build_record_id("response_id")),
        )
        headers = null_safe_join(page_metadata, responses, ["address"]).select(
            header, "address", is_response
        )
        self._store(headers, pages.select(payload.alias("payload")))

    def store_records(self, records: DataFrame) -> None:
        """Write existing records' ``header`` and ``payload`` byte for byte, treating nulls as empty."""
        header, payload = (
            F.coalesce(column, F.lit(b"")) for column in ("header", "payload")
        )
        self._store(
            records.select(header, _address(payload), F.lit(True)),
            records.select(payload.alias("payload")),
        )

    def records(self) -> DataFrame:
        """Return each stored ``record`` with its ``payload``, resolving page revisits to the referenced payload.

        Reading fails if a payload's digest no longer matches its address.
        """
        headers = self.spark.read.schema(_HEADERS_DDL).parquet(f"{self.folder}/headers")
        unshared = _verify_payloads(self._single_payloads()).join(
            headers.hint("shuffle_hash"), "address"
        )
        # A third of all records may reference one payload, and only a shuffle join can split skewed partitions.
        shared = null_safe_join(
            headers,
            _verify_payloads(
                self.spark.read.schema(_PAYLOADS_DDL).parquet(self._part(True))
            ),
            ["address"],
        )
        content_block = F.when(F.col("holds_payload"), F.col("payload")).otherwise(
            F.lit(b"")
        )
        record = F.concat("header", content_block, F.lit(RECORD_TERMINATOR))
        return unshared.unionByName(shared).select(record.alias("record"), "payload")

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        # collect_set deduplicates map-side, before the shuffle. It compares bytes, so hash collisions are detected.
        by_address = payloads.groupBy(_address(F.col("payload")).alias("address"))
        deduplicated = by_address.agg(
            F.collect_set("payload").alias("variants"),
            (F.count("*") > 1).alias("is_shared"),
        )
        collision_error = F.raise_error(
            F.concat(F.lit("Different payloads share the address "), "address")
        )
        payload = F.when(F.size("variants") == 1, F.col("variants")[0]).otherwise(
            collision_error
        )

        num_buckets = get_shuffle_partitions(self.spark)
        writer = deduplicated.select(
            "address", payload.alias("payload"), "is_shared"
        ).write.format("parquet")
        with self._passing_table() as table:
            writer = writer.partitionBy("is_shared").bucketBy(num_buckets, "address")
            writer.saveAsTable(
                table, path=f"{self.folder}/payloads", compression="zstd"
            )
        for is_shared in (False, True):
            files.make_folder(self.spark, self._part(is_shared))
        files.write_text_file(self.spark, f"{self.folder}/buckets", str(num_buckets))
        # Write headers last, so their presence marks the archive as complete.
        headers.toDF("header", "address", "holds_payload").write.parquet(
            f"{self.folder}/headers", compression="zstd"
        )

    def _single_payloads(self) -> DataFrame:
        num_buckets = int(files.read_text_file(self.spark, f"{self.folder}/buckets"))
        location = self._part(False).replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table() as table:
            storage_clause = f"USING parquet CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            self.spark.sql(f"CREATE TABLE {table} ({_PAYLOADS_DDL}) {storage_clause}")
            return self.spark.table(table)

    def _part(self, is_shared: bool) -> str:
        return f"{self.folder}/payloads/is_shared={str(is_shared).lower()}"

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary external table name, as bucketing requires the catalog. Dropping it on exit keeps the files."""
        table = f"web_archive_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _address(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _verify_payloads(payloads: DataFrame) -> DataFrame:
    corruption_error = F.raise_error(
        F.concat(F.lit("The stored payload is damaged: "), "address")
    )
    digest_matches = _address(F.col("payload")) == F.col("address")
    return payloads.select(
        "address",
        F.when(digest_matches, F.col("payload"))
        .otherwise(corruption_error)
        .alias("payload"),
    )
