"""Decimal types and exact sums for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,10)"
AMOUNT_TOTAL_TYPE = "decimal(28,10)"
CENTS_TYPE = "decimal(18,2)"


def from_minor_units(amount: ColumnOrName) -> Column:
    """Convert an integer amount from minor to major currency units. Return null if it exceeds eight digits."""
    return (as_column(amount).try_cast(AMOUNT_TYPE) / 100).cast(AMOUNT_TYPE)


def cents(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with two places, rounding half away from zero."""
    return as_column(amount).try_cast(CENTS_TYPE)


def sum_or_zero(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Sum a column and cast it to ``data_type``, returning 0 for an empty or all-null group."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles without rounding. Return null unless the divisor is positive."""
    divisor = as_column(divisor)
    return F.when(
        divisor > 0, as_column(dividend).cast("double") / divisor.cast("double")
    )
