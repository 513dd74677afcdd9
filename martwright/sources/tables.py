"""File-based tables: plain, optionally partitioned Parquet or JSON directories that need no special reader."""

import json
import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import accumulate
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.columns import ColumnOrName, as_column
from martwright.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    split_duplicate_candidates,
    union_all,
)
from martwright.operators.merges import merge_latest_records, filter_new_records
from martwright.operators.picks import has_hot_key
from martwright.sources import files
from martwright.sources.landing import GZIP_OPTIONS, JSON_OPTIONS
from martwright.sources.scratch import materialized

ACTIVE_BUCKET_PREFIX = "active-"

_PARQUET_OPTIONS = {"compression": "zstd"}
_FILES_PER_TASK_AND_PARTITION = 3


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives it, which must never be null.

    Rows are shuffled by this column before writing, unless each write targets a single partition.
    """

    name: str
    expression: str
    one_per_write: bool = False

    @property
    def text(self) -> Column:
        """The partition value as a string column."""
        return F.expr(self.expression).cast("string")


def partition_by_day(column: str, name: str) -> Partitioning:
    """Partition by the date of a non-null column."""
    return Partitioning(name, f"CAST({column} AS date)")


def partition_by_month(column: str, name: str) -> Partitioning:
    """Partition by the month of a column, with nulls in an ``unknown`` partition."""
    return Partitioning(
        name, f"coalesce(left(CAST(CAST({column} AS date) AS string), 7), 'unknown')"
    )


def partition_by_validity(keys: Sequence[str], num_buckets: int) -> Partitioning:
    """Partition an SCD Type 2 dimension: active versions by key hash bucket, expired versions by end date."""
    bucket_expr = f"concat('{ACTIVE_BUCKET_PREFIX}', pmod(xxhash64({', '.join(keys)}), {num_buckets}))"
    return Partitioning(
        "validity",
        f"if(is_active, {bucket_expr}, CAST(CAST(valid_to AS date) AS string))",
    )


@dataclass(frozen=True)
class Table:
    """A single-writer table with a declared schema. A missing directory is treated as an empty table.

    Partitions are identified by their string value, such as ``'2025-03-01'``. Pass ``grouped=True`` to a write
    method to skip the shuffle by partition column when each task already holds rows for only a few partitions.
    """

    spark: SparkSession
    path: str
    ddl: str
    partitioning: Partitioning | None = None
    sort_by: Sequence[str] = ()

    _format: ClassVar[str] = "parquet"
    _options: ClassVar[Mapping[str, str]] = _PARQUET_OPTIONS

    @cached_property
    def columns(self) -> list[str]:
        """The declared column names, excluding the partition column."""
        return StructType.fromDDL(self.ddl).names

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def partitions(self) -> set[str]:
        """Return the partition values that have a directory."""
        prefix = f"{self.partitioning.name}="
        return {
            name.removeprefix(prefix)
            for name in files.list_folder(self.spark, self.path)
            if name.startswith(prefix)
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if partitions is None:
            return self._scan([self.path] if self.exists() else [])
        return self._scan(
            [
                self._folder(name)
                for name in sorted(self.partitions().intersection(partitions))
            ]
        )

    def read_days(
        self, start_date: date | None, end_date: date | None = None
    ) -> DataFrame:
        """Read the daily partitions in an inclusive date range. None leaves that end unbounded."""
        start = str(start_date or date.min)
        end = str(end_date or date.max)
        return self._scan(
            [
                self._folder(day)
                for day in sorted(self.partitions())
                if start <= day <= end
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``; there is at most one per calendar day."""
        return {
            value for (value,) in df.select(self.partitioning.text).distinct().collect()
        }

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column so that each task writes to only a few partitions."""
        partition_column = self.partitioning.name
        return (
            df.withColumn(partition_column, F.expr(self.partitioning.expression))
            .hint("rebalance", partition_column)
            .drop(partition_column)
        )

    def file_counts(self) -> DataFrame:
        """Return the number of data ``files`` and total ``bytes`` per ``partition``, using only file metadata."""
        files_df = self.spark.read.format("binaryFile").load(
            [self._folder(name) for name in self.partitions()]
        )
        partition = F.regexp_extract("path", "=([^/]*)/[^/]*$", 1).alias("partition")
        return files_df.groupBy(partition).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        return self.read()

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append ``df`` to the table."""
        # Use a random attempt ID: Hadoop commits every finished task under that ID, even those of a killed writer.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df, grouped=grouped).options(**attempt_options).mode(
            "append"
        ).save(self.path)

    def append_unseen(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        staged: DataFrame | None = None,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append batch rows whose key is not already in the table. A rerun after a failure adds only what is missing.

        Existing keys are prefiltered so that only possible matches are shuffled. If equal keys always share
        a partition, pass the batch's cheaper source rows as ``staged``. Keys are then taken from those
        rows, and only their partitions are scanned. See ``append_sightings`` for ``deduplicate``.
        """
        if not self.exists():
            self._fill(batch_df, keys, deduplicate)
            return
        batch_df = deduplicate(batch_df) if deduplicate else batch_df
        existing_df = self.read(
            self.partitions_of(staged)
            if self.partitioning and staged is not None
            else None
        )
        self.append(
            filter_new_records(
                prefilter_by_keys(
                    existing_df, batch_df if staged is None else staged, keys
                ),
                batch_df,
                keys,
            )
        )

    def append_sightings(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        seen_at: ColumnOrName,
        secondary_keys: Sequence[str],
        staged: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append to a table that keeps all distinct rows at each key's first-seen timestamp.

        For an existing key, only rows with that timestamp and new ``secondary_keys`` values are added. This
        completes data that was split across loads or partially written before a failure. The table is
        scanned once, for the keys in ``staged``, the batch's source rows. If given, ``deduplicate`` first
        reduces the batch rows of each key; it must leave a key with a single row unchanged.
        """
        if not self.exists():
            self._fill(batch_df, keys, deduplicate)
            return
        batch_df = deduplicate(batch_df) if deduplicate else batch_df
        dedup_keys = [*keys, *secondary_keys]
        prefiltered_df = prefilter_by_keys(self.read(), staged, keys).select(
            *dedup_keys, as_column(seen_at).alias("_seen_at")
        )
        with materialized(prefiltered_df) as existing_df:
            first_seen_df = existing_df.groupBy(*keys).agg(
                F.min("_seen_at").alias("_seen_at")
            )
            eligible_df = null_safe_join(
                batch_df,
                first_seen_df,
                keys,
                "left_anti",
                where=as_column(seen_at) != F.col("_seen_at"),
            )
            self.append(filter_new_records(existing_df, eligible_df, dedup_keys))

    def upsert(
        self, batch_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[str]:
        """Overwrite the batch's partitions with ``merge(existing_df, batch_df)`` and return their partition values.

        ``merge`` must leave at least one row in each partition. Other partitions are neither read nor written.
        """
        partitions = self.partitions_of(batch_df)
        self.rewrite(partitions, lambda existing_df: merge(existing_df, batch_df))
        return partitions

    def keep_latest(
        self,
        partitions: Collection[str],
        batch_df: DataFrame,
        keys: Sequence[str],
        time_column: str,
        distinct: bool = False,
    ) -> None:
        """Merge a batch into its partitions, keeping each key's latest rows by ``time_column`` within each partition.

        Unless there is a hot key, a single shuffle colocates rows by both key and table partition.
        """

        def with_partition(df: DataFrame) -> DataFrame:
            return df.select(
                *self.columns, F.expr(self.partitioning.expression).alias("_folder")
            )

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            return union_all(
                *merge_latest_records(
                    with_partition(existing_df),
                    with_partition(batch_df),
                    keys,
                    time_column,
                    distinct,
                    use_range_partitioning,
                )
            )

        self.recover()
        keys = ["_folder", *keys]
        use_range_partitioning = not has_hot_key(
            with_partition(self.read(partitions)).unionByName(with_partition(batch_df)),
            keys,
        )
        self.rewrite(partitions, merge_batch, grouped=use_range_partitioning)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        may_empty: bool = False,
        grouped: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows, with crash recovery.

        Overwriting a partition deletes its files before adding the new ones, so the new rows are first written
        to a journal, with a pending marker that is cleared once they are in the table. The next writer
        replays a pending journal before reading. Set ``may_empty`` if the transform can leave a
        partition empty, since Spark's dynamic overwrite only replaces partitions that receive rows.
        """
        self.recover()
        if not partitions:
            return
        df = transform(self.read(partitions))
        if not self.exists():
            self.append(df, grouped)
            return
        self._write_journal(df)
        emptied_partitions = (
            set(partitions) - self.partitions_of(self._read_journal())
            if may_empty
            else ()
        )
        self._apply_journal(emptied=sorted(emptied_partitions), grouped=grouped)

    def compact(self, target_bytes: int) -> set[str]:
        """Compact partitions with more files than needed at ``target_bytes`` per file and return their values.

        Rows are unchanged, and crash recovery works as in ``rewrite``. Other partitions are not touched.
        """
        self.recover()
        compacted_partitions = set()
        required_files = F.ceil(F.col("bytes") / target_bytes)
        # Repeat because compacted data compresses better, so a partition may then need even fewer files.
        while target_file_counts := dict(
            self.file_counts()
            .filter(required_files < F.col("files"))
            .select("partition", required_files)
            .collect()
        ):
            self._write_journal(self.read(target_file_counts))
            emptied_partitions = target_file_counts.keys() - self.partitions_of(
                self._read_journal()
            )
            self._apply_journal(
                emptied=sorted(emptied_partitions), file_counts=target_file_counts
            )
            compacted_partitions |= target_file_counts.keys()
        self.clear_journal()
        return compacted_partitions

    def recover(self) -> None:
        """Complete any pending rewrite by replaying the journal."""
        pending = json.loads(
            files.read_text_file(self.spark, self._pending_path) or "{}"
        )
        if not pending:
            return
        self.overwrite_partitions(
            self._read_journal(),
            pending.get("file_counts"),
            pending.get("grouped", False),
        )
        for partition in pending["emptied"]:
            self._scan([]).write.format(self._format).mode("overwrite").save(
                self._folder(partition)
            )
        files.write_text_file(self.spark, self._pending_path)

    def clear_journal(self) -> None:
        """Complete any pending rewrite, then truncate the journal."""
        self.recover()
        if (
            files.exists(self.spark, self._journal_path)
            and not self._read_journal().isEmpty()
        ):
            self._write_journal(self._scan([]))

    def overwrite_partitions(
        self,
        df: DataFrame,
        file_counts: Mapping[str, int] | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``. Use only for data that can be recomputed after a failure.

        ``file_counts`` optionally sets the maximum number of files for each partition.
        """
        writer = self._writer(df, file_counts, grouped)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def _fill(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame] | None,
    ) -> None:
        """Write the initial full-history load. Only rows with possibly duplicate keys are shuffled for deduplication."""
        if deduplicate is None:
            self.append(batch_df)
            return
        duplicate_candidates_df, unique_df = split_duplicate_candidates(batch_df, keys)
        deduplicated_df = deduplicate(duplicate_candidates_df)
        grouped = self._is_grouped(batch_df)
        self.append(
            union_all(
                unique_df, self.grouped(deduplicated_df) if grouped else deduplicated_df
            ),
            grouped,
        )

    def _is_grouped(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce only a few files per task and partition."""
        if self.partitioning is None:
            return False
        task_partitions_df = df.select(
            F.spark_partition_id().alias("task"), self.partitioning.text.alias("folder")
        ).distinct()
        baseline_file_count = F.count_distinct("task") + F.count_distinct("folder")
        return task_partitions_df.agg(
            F.count("*") <= _FILES_PER_TASK_AND_PARTITION * baseline_file_count
        ).first()[0]

    def _write_journal(self, df: DataFrame) -> None:
        df.select(*self.columns).write.options(**_PARQUET_OPTIONS).mode(
            "overwrite"
        ).parquet(self._journal_path)

    def _read_journal(self) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(self._journal_path)

    def _apply_journal(self, **pending: object) -> None:
        files.write_text_file(self.spark, self._pending_path, json.dumps(pending))
        self.recover()

    @property
    def _journal_path(self) -> str:
        return f"{self.path}/_journal/rows"

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_journal/pending"

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = (
            self.spark.read.schema(self.ddl)
            .format(self._format)
            .options(**self._options)
            .load(list(paths))
        )
        if not paths:
            # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins against it.
            return df.limit(0)
        return df.drop(self.partitioning.name) if self.partitioning else df

    def _writer(
        self,
        df: DataFrame,
        file_counts: Mapping[str, int] | None = None,
        grouped: bool = False,
    ) -> DataFrameWriter:
        df = df.select(*self.columns)
        partition_columns = []
        if self.partitioning is not None:
            partition_columns = [self.partitioning.name]
            df = df.withColumn(
                self.partitioning.name, F.expr(self.partitioning.expression)
            )
            if file_counts:
                df = df.repartitionById(
                    sum(file_counts.values()), self._file_number(file_counts)
                )
            elif not (grouped or self.partitioning.one_per_write):
                # Rebalancing coalesces small partitions into a few files and splits large ones across tasks.
                df = df.hint("rebalance", *partition_columns)
        if sort_columns := [*partition_columns, *self.sort_by]:
            df = df.sortWithinPartitions(*sort_columns)
        return (
            df.write.format(self._format)
            .options(**self._options)
            .partitionBy(*partition_columns)
        )

    def _file_number(self, file_counts: Mapping[str, int]) -> Column:
        """Return each row's output file index. Each partition gets a contiguous range of indexes."""
        index_ranges = dict(
            zip(
                file_counts,
                zip(accumulate(file_counts.values(), initial=0), file_counts.values()),
            )
        )
        index_range = F.from_json(
            F.lit(json.dumps(index_ranges)), "map<string, array<int>>"
        )[self.partitioning.text]
        return index_range[0] + F.pmod(F.hash(*self.columns), index_range[1])


class JsonTable(Table):
    """A landing table of gzipped JSON records. Malformed records fail the read instead of becoming nulls."""

    _format = "json"
    _options = {**JSON_OPTIONS, **GZIP_OPTIONS, "mode": "FAILFAST"}
