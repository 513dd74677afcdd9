"""Gap-based sessionization of activity by key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.times import MINUTE, seconds_between

SESSION_GAP_SECONDS = 30 * MINUTE


def sessionize(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add a 1-based ``session_number`` per key, grouping intervals that overlap or are at most ``gap_seconds`` apart.

    Events in the same time bucket of ``gap_seconds`` always share a session. Pre-aggregate them into one
    interval per bucket, so even a hot key contributes at most 48 half-hour intervals per day.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        seconds_between(max_previous_end, start_col) <= gap_seconds
    ).eqNullSafe(True)
    flagged_df = intervals.withColumn("session_number", (~is_same_session).cast("int"))
    return flagged_df.withColumn(
        "session_number", F.sum("session_number").over(window).cast("int")
    )
