"""Range partitioning of binary keys using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_partition_id(key: Column, boundaries: Sequence[bytes]) -> Column:
    """Return the number of sorted boundaries less than or equal to ``key``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(
        "array(" + ", ".join(f"X'{boundary.hex()}'" for boundary in boundaries) + ")"
    )
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(boundary_array, idx + stride - 1) <= key, idx + stride
        ).otherwise(idx),
    )
