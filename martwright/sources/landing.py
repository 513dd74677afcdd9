"""Landing zone I/O for JSON records and CSV extracts. Reads always use a declared schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

CSV_ROWS_PER_FILE = 50_000

# Records are separated by a blank line, so they can be pretty-printed across multiple lines.
JSON_OPTIONS = {"lineSep": "\n\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

# Compress because JSON repeats field names in every record. Gzip is not splittable, so cap the records per file.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}

# Quotes are escaped by doubling. An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

_DATE_PARTITION_COLUMNS = ("year", "month", "day")


def _json_writer(rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    return (
        rows.write.format("json")
        .mode("overwrite")
        .options(partitionOverwriteMode=overwrite_mode, **JSON_OPTIONS)
    )


def write_json_records(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite a directory with JSON records, optionally partitioned by the given columns."""
    _json_writer(rows, "static").partitionBy(*partition_columns).save(path)


def read_json_records(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read JSON records, matching fields by name. Malformed records fail the read instead of becoming nulls."""
    return spark.read.schema(ddl).options(mode="FAILFAST", **JSON_OPTIONS).json(path)


def write_json_days(
    rows: DataFrame, path: str, day: str, gzipped: bool = False
) -> None:
    """Write JSON records partitioned by year/month/day, overwriting only the partitions present in ``rows``."""
    date_parts = F.split(F.col(day).cast("string"), "-")
    dated_df = rows.withColumns(
        {name: date_parts[index] for index, name in enumerate(_DATE_PARTITION_COLUMNS)}
    )
    writer = _json_writer(
        dated_df.hint("rebalance", *_DATE_PARTITION_COLUMNS), "dynamic"
    ).partitionBy(*_DATE_PARTITION_COLUMNS)
    writer.options(**(GZIP_OPTIONS if gzipped else {})).save(path)


def read_json_day_partitions(
    spark: SparkSession, path: str, ddl: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read JSON records partitioned by year/month/day. If ``days`` is given, all other partitions are pruned."""
    rows = read_json_records(spark, path, f"{ddl}, year int, month int, day int")
    if days is not None:
        rows = rows.filter(
            F.make_date(*_DATE_PARTITION_COLUMNS).cast("string").isin(*days)
        )
    return rows.drop(*_DATE_PARTITION_COLUMNS)


def write_csv(
    rows: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE
) -> None:
    """Overwrite a directory with quoted, headerless CSV files, preserving whitespace."""
    rows.write.mode("overwrite").options(
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
        **_CSV_OPTIONS,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read quoted, multiline CSV, treating empty values as null.

    Multiline CSV is not splittable, so read parallelism depends on the rows-per-file limit used when writing.
    """
    return (
        spark.read.schema(ddl)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )
