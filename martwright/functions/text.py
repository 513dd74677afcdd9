"""String cleaning, classification and formatting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column

# Placeholders that ad platforms use for a missing ID or name, in lowercase.
NULL_TOKENS = ("none", "unknown", "nan")

# Maximum length of string columns in bronze tables, in characters.
MAX_STRING_LENGTH = 512

# No double has more decimal places than this, so the pattern never rounds.
_PLAIN_NUMBER_PATTERN = "0." + "#" * 340


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def token_as_null(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace case-insensitive matches of ``tokens`` with null. Empty strings are preserved."""
    text = as_column(text)
    is_longer_than_tokens = F.length(text) > max(map(len, tokens))
    return F.when(is_longer_than_tokens | ~F.lower(text).isin(*tokens), text)


def bounded_text(value: ColumnOrName, width: int = MAX_STRING_LENGTH) -> Column:
    """Cast a scalar to a string and truncate it to ``width`` characters. Empty strings become null."""
    return empty_as_null(as_column(value).cast("string")).substr(1, width)


def pack_strings(*cols: ColumnOrName) -> Column:
    """Encode nullable string columns as a single string that ``unpack_strings`` decodes losslessly.

    Each string column takes at least 16 bytes in Spark's row format, so packing short ones reduces shuffle size.
    """
    escaped = (
        F.replace(F.replace(col, F.lit("%"), F.lit("%25")), F.lit(","), F.lit("%2C"))
        for col in cols
    )
    return F.concat_ws(",", *(F.coalesce(col, F.lit("%")) for col in escaped))


def unpack_strings(packed: ColumnOrName) -> Column:
    """Decode the output of ``pack_strings`` into an array of the original values."""

    def unescape(part: Column) -> Column:
        return F.when(
            part != "%",
            F.replace(
                F.replace(part, F.lit("%2C"), F.lit(",")), F.lit("%25"), F.lit("%")
            ),
        )

    return F.transform(F.split(packed, ","), unescape)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a literal substring."""
    text = as_column(text)
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def label_by_keywords(
    text: ColumnOrName, keywords_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label with a keyword that occurs in the text, or null if none matches."""
    return F.coalesce(
        *(
            F.when(contains_any(text, keywords), label)
            for label, keywords in keywords_by_label.items()
        )
    )


def label_by_value(
    text: ColumnOrName, values_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label with a value equal to the text, or null if none matches."""
    text = as_column(text)
    return F.coalesce(
        *(
            F.when(text.isin(*values), label)
            for label, values in values_by_label.items()
        )
    )


def plain_digits(number: ColumnOrName) -> Column:
    """Format a double without scientific notation or trailing zeros, such as ``12.5`` or ``3``."""
    without_negative_zero = as_column(number) + 0.0
    return F.call_function(
        "format_number", without_negative_zero, F.lit(_PLAIN_NUMBER_PATTERN)
    )


def utc_offset_label(seconds: ColumnOrName) -> Column:
    """Format an offset in seconds as ``UTC+HH:MM``, truncated to minutes."""
    seconds = as_column(seconds)
    minutes = F.abs(F.call_function("div", seconds, F.lit(60)))
    hours = F.call_function("div", minutes, F.lit(60))
    sign = F.when(seconds < 0, "-").otherwise("+")
    return F.when(
        seconds.isNotNull(),
        F.format_string("UTC%s%02d:%02d", sign, hours, minutes % 60),
    )
