"""Maintain landed reports incrementally when each run re-pulls only a subset of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.sources.tables import Table


def land_pulls(
    landing_table: Table, records: DataFrame, partition_columns: Sequence[str]
) -> None:
    """Overwrite the logical partitions for which a pull has records, leaving all others unchanged.

    A logical partition is the scope of one request: the records in a directory with equal ``partition_columns``.
    An older pull never overwrites a newer one, so runs can safely repeat, overlap or execute out of order.
    """
    landing_table.keep_latest(
        landing_table.partitions_of(records), records, partition_columns, "pulled_at"
    )
