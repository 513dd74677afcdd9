"""Type 2 slowly changing dimensions.

A dimension has one row per version of a key, with the columns ``version`` (starting at 1),
``valid_from``, ``valid_to`` (both inclusive) and ``is_active``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import instant
from martwright.operators.joins import null_safe_join

# Sentinel valid_to for versions that have not been superseded.
OPEN_VALID_TO = datetime(9999, 1, 1)


def get_expiry_time(run_time: datetime) -> datetime:
    """Return the ``valid_to`` for versions superseded at ``run_time``."""
    return run_time - timedelta(seconds=1)


def compute_scd2_changes(
    active_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Return the new versions a run inserts and the active versions it expires.

    ``batch_df`` has one row per key. A version is inserted when the key is new or a tracked column has
    changed; keys missing from the batch are unaffected. Versions that started at or after ``run_time``
    are never superseded, so replaying a run, even an old one, is idempotent.
    """
    joined_df = null_safe_join(
        batch_df.select(*keys, F.struct(*batch_df.columns).alias("new")),
        active_df.select(*keys, F.struct(*active_df.columns).alias("old")),
        keys,
        "left",
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = F.expr(
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in tracked_cols)
    )
    needs_new_version = old.isNull() | (
        ~is_unchanged & (old["valid_from"] < instant(run_time))
    )

    scd_cols = {
        "version": F.coalesce(old["version"], F.lit(0)) + 1,
        "valid_from": instant(run_time),
        "valid_to": instant(OPEN_VALID_TO),
        "is_active": F.lit(True),
    }
    new_version = F.struct(
        *(scd_cols.get(name, new[name]).alias(name) for name in active_df.columns)
    )
    expired_version = old.withField(
        "valid_to", instant(get_expiry_time(run_time))
    ).withField("is_active", F.lit(False))
    versions = F.when(old.isNull(), F.array(new_version)).otherwise(
        F.array(expired_version, new_version)
    )
    return joined_df.filter(needs_new_version).select(F.inline(versions))


def join_dimension_as_of(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the dimension version valid at ``time_col``, or to nulls if there is none.

    A key's first version also covers all earlier times, because facts can predate the run that first
    loaded the key. A key has at most one version per run, which bounds the comparisons per row.
    """
    as_of = F.col(time_col)
    is_valid = (as_of <= F.col("valid_to")) & (
        (F.col("version") == 1) | (as_of >= F.col("valid_from"))
    )
    return null_safe_join(df, dimension_df, keys, "left", where=is_valid)
