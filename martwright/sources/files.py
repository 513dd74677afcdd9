"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum total size of a lookup table's source Parquet files for it to be broadcast.
BROADCAST_THRESHOLD_BYTES = 4 * 1024 * 1024


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def change_file_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Rename Spark output files in a directory so that their extension matches their actual format."""
    for name in list_folder(spark, folder):
        if name.endswith(old_ext):
            file_system, source = _resolve_hadoop_path(spark, f"{folder}/{name}")
            if not file_system.rename(
                source,
                _resolve_hadoop_path(
                    spark, f"{folder}/{name.removesuffix(old_ext)}{new_ext}"
                )[1],
            ):
                raise OSError(f"Could not rename {name} in {folder}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a progress marker."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new temporary directory that is deleted when the Spark application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def drop_session_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory that ``make_session_folder`` created in this application. No-op for any other path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def fits_broadcast(
    lookup_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether a DataFrame's input files total at most ``limit`` bytes.

    Assumes it only filters or aggregates those files. Returns False if there are none, as the size is unknown.
    """
    paths = lookup_df.inputFiles()
    total_bytes = 0
    for path in paths:
        file_system, hadoop_path = _resolve_hadoop_path(
            lookup_df.sparkSession, lookup_df.sparkSession._jvm.java.net.URI(path)
        )
        total_bytes += file_system.getFileStatus(hadoop_path).getLen()
        if total_bytes > limit:
            return False
    return bool(paths)


def broadcast_if_small(
    lookup_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table is small enough; otherwise fall back to a shuffle join."""
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df, limit) else lookup_df
