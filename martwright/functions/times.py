"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``unix_timestamp`` and ``date_format`` convert through the session time zone
and shift timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1)


def instant(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_calendar_date(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).try_cast("timestamp_ntz")


def week_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return F.trunc(to_calendar_date(time), "week")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_add("second", F.lit(seconds), time)


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(instant(_EPOCH), time)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return add_seconds(instant(_EPOCH), seconds)


def period_index(time: ColumnOrName, length: Column | int) -> Column:
    """Return the index of the ``length``-second period containing a timestamp, counted from the Unix epoch."""
    return F.floor(epoch_seconds(time) / length)


def period_start(time: ColumnOrName, length: Column | int) -> Column:
    """Round a timestamp down to a multiple of ``length`` seconds."""
    return from_epoch_seconds(period_index(time, length) * length)


def within(
    time: ColumnOrName, since: date | None = None, before: date | None = None
) -> Column:
    """Build the predicate ``since <= time < before``. Both bounds are optional; with neither, nulls also match.

    The column is compared directly to allow predicate pushdown to Parquet and source databases.
    """
    predicate = F.lit(True)
    if since is not None:
        predicate &= as_column(time) >= instant(since)
    if before is not None:
        predicate &= as_column(time) < instant(before)
    return predicate
