"""Prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection.
    Catalyst never inlines generator output, so the columns are emitted by a single-row generator.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(columns_struct))
    )
