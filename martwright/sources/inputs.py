"""Readers for the raw input datasets."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_epoch_timestamp
from martwright.functions.times import within
from martwright.sources.schemas import INPUT_SCHEMAS

# Arrival timestamp column for each input. Inputs not listed here have none.
_ARRIVAL_COLUMNS = {
    "feed_ad_reports": "pulled_at",
    "video_ad_reports": "pulled_at",
    "payment_reports": "pulled_at",
    "touch_events": "event_created_at",
    "gateway_events": "event_created_at",
    "subscription_events": "event_created_at",
    "store_events": "event_created_at",
    "user_extracts": "extracted_at",
    "contact_extracts": "extracted_at",
    "fx_quotes": "fetched_at",
}


def arrival_time(name: str) -> Column:
    """Return an input's arrival timestamp column. App stores send an epoch value, which may be unparseable."""
    column = F.col(_ARRIVAL_COLUMNS[name])
    return parse_epoch_timestamp(column) if name == "store_events" else column


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one Parquet file or subdirectory ``<name>.parquet`` per raw input.

    If ``cutoff`` is set, only rows that arrived before it are read, so past runs can be reproduced.
    """

    spark: SparkSession
    folder: str
    cutoff: date | None = None

    def before(self, cutoff: date | None) -> "Inputs":
        """Return a copy that reads the inputs as of ``cutoff``. None disables the cutoff."""
        return replace(self, cutoff=cutoff)

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """Read an input with its declared schema, optionally only rows that arrived on or after ``since``."""
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        if name not in _ARRIVAL_COLUMNS or (since is None and self.cutoff is None):
            return df
        return df.filter(within(arrival_time(name), since, self.cutoff))

    def read_other(self, name: str, change_column: str | None = None) -> DataFrame:
        """Read a table that has no declared schema, applying the cutoff to ``change_column`` if given."""
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return (
            df.filter(within(change_column, before=self.cutoff))
            if change_column
            else df
        )
