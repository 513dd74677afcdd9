"""Erase users who were deleted in the product from the bronze and gold tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import empty_as_null
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.warehouse import Warehouse
from martwright.operators.documents import parse_json_columns
from martwright.operators.joins import null_safe_join, split_by_keys, union_all
from martwright.plans.users import get_latest_snapshot
from martwright.settings import Settings
from martwright.sources.files import broadcast_if_small
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table

_COUNT_COLUMNS = ("rows_before", "erased_rows", "rows_after")


@dataclass(frozen=True)
class _ErasureTarget:
    """A table with user identifiers in ``columns``, which ``expose`` derives first if needed.

    Rows in booking tables are retained for accounting, with their user identifiers set to null.
    """

    name: str
    table: Table
    columns: Sequence[str]
    is_booking: bool = False
    expose: Callable[[DataFrame], DataFrame] = lambda df: df


def deleted_identifiers(user_extracts_df: DataFrame, id_map_df: DataFrame) -> DataFrame:
    """Return the member IDs and web IDs of users marked deleted in their latest extract, as ``identifier``."""
    latest_df = get_latest_snapshot(
        user_extracts_df.select("id", "extracted_at", "deleted_at")
    )
    deleted_members_df = latest_df.filter(F.col("deleted_at").isNotNull()).select(
        F.col("id").alias("member_id")
    )
    id_owners_df = id_map_df.groupBy("id").agg(F.min("member_id").alias("member_id"))
    web_ids_df = null_safe_join(
        id_owners_df, deleted_members_df, ["member_id"], "left_semi"
    ).select("id")
    return (
        web_ids_df.union(deleted_members_df.select(F.col("member_id").cast("string")))
        .distinct()
        .toDF("identifier")
    )


def erase_deleted_users(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Remove deleted users' rows, including history, and null the user ID on their orders. Return per-table row counts.

    Only affected partitions are rewritten. Deleted users are identified from the inputs, never from the
    target tables, so an interrupted run is safe to retry. Staging, landing, silver and quarantine are not
    modified. A refresh reloads any data still present in the inputs, so run this after every refresh.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir, settings)
    with materialized(
        deleted_identifiers(inputs.read("user_extracts"), inputs.read("user_id_map"))
    ) as identifiers:
        erase = partial(_erase_from_table, identifiers=identifiers)
        row_counts = run_concurrently(
            spark,
            *(partial(erase, target) for target in _get_erasure_targets(warehouse)),
        )
    by_table = spark.createDataFrame(pa.Table.from_pylist(row_counts)).groupBy(
        "table_name"
    )
    return by_table.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _get_erasure_targets(warehouse: Warehouse) -> list[_ErasureTarget]:
    settings = warehouse.settings
    bronze_extract = warehouse.bronze_extract
    bronze_reports = warehouse.bronze_reports
    customer_cols = ["customer_account_id"]
    return [
        _ErasureTarget(
            "bronze_users", bronze_extract(settings.users), [settings.users.id_column]
        ),
        *(
            _ErasureTarget("bronze_user_contacts", bronze_extract(layout), ["user_id"])
            for layout in settings.contacts.values()
        ),
        _ErasureTarget(
            "bronze_touch_log", warehouse.bronze_touch_log, ["user_id", "member_id"]
        ),
        _ErasureTarget(
            "bronze_card_report", bronze_reports(settings.card_report), customer_cols
        ),
        _ErasureTarget(
            "bronze_apm_report", bronze_reports(settings.apm_report), customer_cols
        ),
        _ErasureTarget(
            "bronze_subscription_report",
            bronze_reports(settings.subscription_report),
            customer_cols,
            expose=_with_customer_account_id,
        ),
        _ErasureTarget("dim_user", warehouse.dim_user, ["user_id"]),
        _ErasureTarget("fact_user_log", warehouse.fact_user_log, ["user_id"]),
        _ErasureTarget(
            "fact_subscription_order",
            warehouse.fact_subscription_order,
            ["user_id"],
            is_booking=True,
        ),
        _ErasureTarget(
            "fact_marketing_order",
            warehouse.fact_marketing_order,
            ["user_id"],
            is_booking=True,
        ),
    ]


def _with_customer_account_id(reports: DataFrame) -> DataFrame:
    with_account_df = reports.withColumn("account", F.col("customer"))
    parsed_df = parse_json_columns(
        with_account_df, account="struct<customer_account_id string>"
    )
    return parsed_df.withColumn(
        "customer_account_id", empty_as_null("account.customer_account_id")
    )


def _split_erasure_candidates(
    df: DataFrame, id_cols: Sequence[str], identifiers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match an identifier and the rest, which can be written back without a shuffle."""
    candidate_dfs = []
    for name in id_cols:
        keyed_df = df.withColumn("identifier", F.col(name).cast("string"))
        candidate_df, df = split_by_keys(keyed_df, identifiers, ["identifier"])
        candidate_dfs.append(candidate_df)
    return union_all(*candidate_dfs), df


def _erase_from_table(holding: _ErasureTarget, identifiers: DataFrame) -> dict:
    table = holding.table
    deleted_ids_df = broadcast_if_small(identifiers)

    def join_deleted_ids(df: DataFrame) -> tuple[DataFrame, Column]:
        for name in holding.columns:
            join_condition = F.col(name).cast("string") == F.col(f"_listed_{name}")
            df = df.join(deleted_ids_df.toDF(f"_listed_{name}"), join_condition, "left")
        return df, reduce(
            or_, (F.col(f"_listed_{name}").isNotNull() for name in holding.columns)
        )

    def apply_erasure(existing_df: DataFrame) -> DataFrame:
        candidate_df, unaffected_df = _split_erasure_candidates(
            holding.expose(existing_df), holding.columns, identifiers
        )
        df, should_erase = join_deleted_ids(candidate_df)
        if holding.is_booking:
            df = df.withColumns(
                {name: F.when(~should_erase, F.col(name)) for name in holding.columns}
            )
        else:
            df = df.filter(~should_erase)
        return unaffected_df.select(*table.columns).union(
            table.grouped(df.select(*table.columns))
        )

    table.recover()
    df, should_erase = join_deleted_ids(holding.expose(table.read()))
    counts = (
        df.groupBy(table.partitioning.text)
        .agg(F.count("*"), F.count_if(should_erase))
        .collect()
    )
    affected_partitions = [
        partition for partition, _, num_erased in counts if num_erased
    ]
    table.rewrite(
        affected_partitions,
        apply_erasure,
        may_empty=not holding.is_booking,
        grouped=True,
    )
    table.clear_journal()
    totals = (
        sum(num_rows for _, num_rows, _ in counts),
        sum(num_erased for *_, num_erased in counts),
        table.read().count(),
    )
    return {"table_name": holding.name, **dict(zip(_COUNT_COLUMNS, totals))}
