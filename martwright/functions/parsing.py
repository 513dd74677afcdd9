"""Strict parsers for numbers, dates and timestamps in string columns.

Spark's casts also accept padding, exponents, ``NaN`` and partial dates. Each parser here accepts only
its stated format, and returns null for malformed input and for values that don't fit the target type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.times import from_epoch_seconds

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_DOTTED_DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\." + _YEAR_PATTERN
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH_MILLIS_PATTERN = r"[0-9]{1,13}"


def _match_or_null(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def read_whole(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional minus sign."""
    return _match_or_null(text, _INTEGER_PATTERN).try_cast(data_type)


def read_decimal(text: ColumnOrName, data_type: str = "decimal(18,10)") -> Column:
    """Parse a number with an optional fractional part, rounding half away from zero to the target scale."""
    return _match_or_null(text, _DECIMAL_PATTERN).try_cast(data_type)


def read_double(text: ColumnOrName) -> Column:
    """Parse a number with an optional fractional part as a finite double."""
    value = read_decimal(text, "double")
    return F.when(F.abs(value) < float("inf"), value)


def read_truncated(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a number with an optional fractional part and truncate it toward zero."""
    return F.substring_index(_match_or_null(text, _DECIMAL_PATTERN), ".", 1).try_cast(
        data_type
    )


def read_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return _match_or_null(text, _DATE_PATTERN).try_cast("date")


def read_dotted_day(text: ColumnOrName) -> Column:
    """Parse a ``dd.MM.yyyy`` date."""
    parts = F.split(_match_or_null(text, _DOTTED_DATE_PATTERN), r"\.")
    return F.array_join(F.reverse(parts), "-").try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return _match_or_null(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_epoch_millis(text: ColumnOrName) -> Column:
    """Parse epoch milliseconds of up to 13 digits as a bigint."""
    return _match_or_null(text, _EPOCH_MILLIS_PATTERN).try_cast("bigint")


def parse_epoch_timestamp(text: ColumnOrName) -> Column:
    """Parse epoch milliseconds as a timestamp, truncated to seconds."""
    return from_epoch_seconds(F.floor(parse_epoch_millis(text) / 1000))


def read_epoch_or_time(text: ColumnOrName) -> Column:
    """Parse a timestamp given as either epoch milliseconds or ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(parse_epoch_timestamp(text), parse_timestamp(text))
