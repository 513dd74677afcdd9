"""Merge-on-read tables for streaming upserts by key.

Keys are not correlated with time, so every batch would touch every partition, and rewriting partitions would
rewrite the whole table. Instead, each batch writes only its own rows, and revisions are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.picks import get_latest_records
from martwright.sources.tables import Partitioning, Table


class KeyedTable:
    """A table with a base partition and a fixed number of delta partitions; reads return each key's latest rows.

    Once all delta partitions are used, they are compacted into the base and reused. A batch's rows get
    revision ``2 * batch_id``, and the base gets ``2 * batch_id - 1`` from the batch that triggered
    compaction, so stale rows left in a delta partition are always superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: str,
        recent_batches: int = 24,
    ):
        partition_expr = f"if(revision % 2 = 1, 'base', CAST(revision DIV 2 % {recent_batches} AS string))"
        partitioning = Partitioning("part", partition_expr, one_per_write=True)
        self._revisions = Table(
            spark, path, f"{ddl}, revision bigint", partitioning, [key]
        )
        self._key = key
        self._recent_batches = recent_batches

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._newest(self._revisions.read()).drop("revision")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, replacing all existing rows for its keys. Call for every batch, in order; retries are safe."""
        if batch_id > 0 and batch_id % self._recent_batches == 0:
            self._revisions.recover()
            self._revisions.rewrite(
                self._revisions.partitions(),
                lambda existing_df: _with_revision(
                    self._newest(existing_df), 2 * batch_id - 1
                ),
            )
        self._revisions.overwrite_partitions(_with_revision(df, 2 * batch_id))

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        return get_latest_records(revisions_df, [self._key], "revision")


def _with_revision(df: DataFrame, revision: int) -> DataFrame:
    return df.withColumn("revision", F.lit(revision).cast("bigint"))
