"""Helpers for comparing results as lists of dicts, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

Rows = list[dict]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=nulls_last)


def nulls_last(values: Iterable) -> list[tuple]:
    return [(value is None, 0 if value is None else value) for value in values]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding errors."""
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    columns = sorted((actual or expected or [{}])[0])
    float_columns = [
        name
        for name in columns
        if any(isinstance(row[name], float) for row in expected)
    ]
    columns = [name for name in columns if name not in float_columns] + float_columns
    actual_counts, expected_counts = (
        Counter(tuple(row[name] for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=nulls_last)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{columns}\nsurplus {extra[:3]}\nmissing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert (
            not differences
        ), f"{len(extra)} rows differ, first {dict(zip(columns, actual_row))}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
