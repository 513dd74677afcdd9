"""Run vectorized transforms on executors over size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.code import ship_library

# Vectorized transforms need a few dozen bytes of working memory per input byte.
MAX_BATCH_BYTES = 2 * 1024 * 1024


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )


def map_batches(
    df: DataFrame, transform: Callable[..., Sequence], ddl: str
) -> DataFrame:
    """Apply ``transform(*input columns) -> output columns`` to batches of at most ``MAX_BATCH_BYTES`` or a single row."""
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_oversized_batch(batch):
                yield pa.record_batch(list(transform(*chunk.columns)), schema=schema)
        # Python workers are reused across tasks and would otherwise retain memory that the JVM needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_batches, ddl)


def make_batch_udf(
    spark: SparkSession, transform: Callable[..., Sequence], ddl: str
) -> Callable[..., Column]:
    """Like ``map_batches``, but build a scalar Arrow UDF (one result per row) so that other columns stay in the JVM."""
    ship_library(spark)
    schema = ddl_to_arrow_schema(ddl)

    def transform_columns(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        output_batches = [
            pa.record_batch(list(transform(*chunk.columns)), schema=schema)
            for chunk in _split_oversized_batch(batch)
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    return F.arrow_udf(transform_columns, StructType.fromDDL(ddl))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes > MAX_BATCH_BYTES and len(batch) > 1:
        yield from _split_oversized_batch(batch[: len(batch) // 2])
        yield from _split_oversized_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
