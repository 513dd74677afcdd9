"""Data quality checks for the warehouse: key uniqueness, SCD Type 2 continuity and referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.functions.times import add_seconds, instant
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import null_safe_join, union_all
from martwright.operators.versions import OPEN_VALID_TO
from martwright.plans.ads import AD_KEY, SPEND_KEY
from martwright.plans.orders import ORDER_KEY
from martwright.plans.touches import VISIT_KEY

_FACT_KEYS = {
    "fact_ad_spend": SPEND_KEY,
    "fact_subscription_order": ORDER_KEY,
    "fact_marketing_order": ("channel", *ORDER_KEY),
    "fact_user_log": VISIT_KEY,
}
_DIMENSION_KEYS = {"dim_ad": AD_KEY, "dim_user": ("user_id",)}
# Each entry is (child table, parent table, join key).
_FOREIGN_KEYS = (
    ("fact_ad_spend", "dim_ad", ("ad_sk",)),
    ("fact_subscription_order", "fact_marketing_order", ("order_sk",)),
)


def run_quality_checks(warehouse: Warehouse) -> DataFrame:
    """Return the number of checked rows and violations for each gold table and rule."""

    def read_table(table: str) -> DataFrame:
        return getattr(warehouse, table).read()

    check_results = {
        **{
            (table, "one row per key"): _count_duplicates(read_table(table), key)
            for table, key in _FACT_KEYS.items()
        },
        **{
            (table, "seamless versions"): _count_scd2_violations(read_table(table), key)
            for table, key in _DIMENSION_KEYS.items()
        },
        **{
            (table, f"known to {parent}"): _count_orphans(
                read_table(table), read_table(parent), key
            )
            for table, parent, key in _FOREIGN_KEYS
        },
        ("dim_ad", "one ad per ad_sk"): _count_duplicates(
            read_table("dim_ad").filter("is_active"), ["ad_sk"]
        ),
    }
    totals = (
        sum_or_zero("rows").alias("checked_rows"),
        sum_or_zero("faults").alias("violations"),
    )
    return union_all(
        *(
            result_df.select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), *totals
            )
            for (table, rule), result_df in check_results.items()
        )
    )


def _count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(
        F.count("*").alias("rows"), (F.count("*") - 1).alias("faults")
    )


def _count_scd2_violations(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check that each version ends one second before the next starts, and that only the latest is open and active."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*key).orderBy("valid_from")
    )
    has_expected_end = F.col("valid_to") == F.coalesce(
        add_seconds(next_valid_from, -1), instant(OPEN_VALID_TO)
    )
    is_valid = has_expected_end & (F.col("is_active") == next_valid_from.isNull())
    return versions_df.select(
        F.lit(1).alias("rows"), (~is_valid).cast("int").alias("faults")
    )


def _count_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    parent_keys_df = parent_df.select(*key, F.lit(True).alias("is_known")).distinct()
    joined_df = null_safe_join(
        child_df.groupBy(*key).agg(F.count("*").alias("rows")),
        parent_keys_df,
        key,
        "left",
    )
    return joined_df.withColumn(
        "faults", F.when(F.col("is_known").isNull(), F.col("rows"))
    )
