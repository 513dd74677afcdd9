"""Streaming file sources for the raw inputs, with helpers to run streams and replay historical data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.times import within
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import union_all
from martwright.session import session_settings
from martwright.sources import files
from martwright.sources.inputs import Inputs, arrival_time
from martwright.sources.schemas import INPUT_SCHEMAS

# Keep state on executor disk instead of the heap, and checkpoint only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": True,
}


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming Parquet files, with one subdirectory per raw input.

    If ``files_per_batch`` is set, a backlog is processed in multiple micro-batches, oldest files first.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def stream(self, name: str) -> DataFrame:
        """Read an input as a stream with its declared schema."""
        files.make_folder(self.spark, f"{self.folder}/{name}")
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            self.spark.readStream.schema(INPUT_SCHEMAS[name])
            .options(**options)
            .parquet(f"{self.folder}/{name}")
        )

    def deliver(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an input's directory."""
        df.write.mode("append").parquet(f"{self.folder}/{name}")


def foreach_batch_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an update-mode sink that calls ``process_batch`` for each micro-batch and checkpoints to the warehouse."""
    checkpoint_path = warehouse.path(f"progress/{name}")
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
    )


def run_streams(
    spark: SparkSession,
    streams: Sequence[DataStreamWriter],
    partitions: int | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Resume the streams from their checkpoints, process all available data, and stop them.

    With a ``trigger_interval``, such as ``'1 minute'``, they keep running until one fails or is stopped.

    Each state partition writes files in every micro-batch, and the partition count is fixed on the first
    run. It is therefore set to ``partitions`` (default: one per core) instead of the session value, which
    is tuned for large batch jobs. No-data micro-batches are disabled because no stream needs them to emit output.
    """
    settings = {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": partitions
        or spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
    }
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        with session_settings(spark, settings):
            for stream in streams:
                queries.append(stream.trigger(**trigger).start())
        should_stop = any if trigger_interval else all
        while not should_stop(query.awaitTermination(timeout=1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def replay_history(
    history: Inputs,
    input_names: Sequence[str],
    warehouse: Warehouse,
    build_streams: Callable[[Inbox, Warehouse], list[DataStreamWriter]],
    num_batches: int = 3,
) -> None:
    """Backfill streams from the historical data of the given inputs, in arrival order.

    History is split into equal time intervals; rows with an unparseable arrival time go into the last one.
    The streams stop after each interval and resume from their checkpoints for the next.
    """
    inbox = Inbox(history.spark, warehouse.path("inbox"))

    def write_interval(name: str, start: datetime | None, end: datetime | None) -> None:
        arrived_at = arrival_time(name)
        inbox.deliver(
            name,
            history.before(end)
            .read(name)
            .filter(within(arrived_at, start) | arrived_at.isNull()),
        )

    streams = build_streams(inbox, warehouse)
    for interval in pairwise(
        [None, *_compute_batch_boundaries(history, input_names, num_batches), None]
    ):
        run_concurrently(
            history.spark,
            *(partial(write_interval, name, *interval) for name in input_names),
        )
        run_streams(history.spark, streams)


def _compute_batch_boundaries(
    history: Inputs, input_names: Sequence[str], num_batches: int
) -> list[datetime]:
    arrivals_df = union_all(
        *(
            history.read(name).select(arrival_time(name).alias("arrival"))
            for name in input_names
        )
    )
    start, end = arrivals_df.agg(F.min("arrival"), F.max("arrival")).first()
    return (
        [start + (end - start) * index / num_batches for index in range(1, num_batches)]
        if start
        else []
    )
