"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.files import drop_session_folder, make_session_folder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory shared by all executors and return its path. It is deleted on application exit."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/martwright-{label}-{uuid.uuid4().hex}"
    make_session_folder(spark, path)
    return path


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives downstream steps size statistics and
    column pruning. ``read_as`` optionally overrides the schema used to read the files back.
    """
    spark = rows.sparkSession
    path = make_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(read_as or rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        drop_session_folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, then delete its files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)
