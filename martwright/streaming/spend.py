"""Stream campaign spend from ad feed reports, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.money import AMOUNT_TOTAL_TYPE, sum_or_zero
from martwright.functions.parsing import read_day, read_decimal, read_whole
from martwright.jobs.warehouse import Warehouse
from martwright.operators.picks import descending, first_per_key
from martwright.sources.tables import Table, partition_by_day
from martwright.streaming.inbox import Inbox, foreach_batch_sink

_METRICS_SCHEMA = """
    ad_id string, campaign_id string, spend_date date, country string, pulled_at timestamp_ntz,
    spend decimal(18,10), impressions int, clicks int, account_currency string
"""
_TOTALS_SCHEMA = """
    campaign_id string, spend_date date, account_currency string, live_rows bigint, spend decimal(28,10),
    impressions bigint, clicks bigint, last_pulled_at timestamp_ntz
"""
_SPEND_DAY_PARTITIONING = partition_by_day("spend_date", "spend_day")


def campaign_spend(warehouse: Warehouse) -> Table:
    """Return the table of the latest ad metrics aggregated by campaign, day and currency."""
    return warehouse.table(
        "live/campaign_spend", _TOTALS_SCHEMA, _SPEND_DAY_PARTITIONING
    )


def _parse_metrics(reports: DataFrame) -> DataFrame:
    return reports.select(
        "ad_id",
        "campaign_id",
        read_day("date_stop").alias("spend_date"),
        "country",
        "pulled_at",
        read_decimal("spend").alias("spend"),
        read_whole("impressions", "int").alias("impressions"),
        read_whole("clicks", "int").alias("clicks"),
        "account_currency",
    ).dropna(subset="spend_date")


def _merge_latest_metrics(stored: DataFrame, batch: DataFrame) -> DataFrame:
    order_by = [
        descending(name)
        for name in ("pulled_at", "spend", "impressions", "clicks", "account_currency")
    ]
    return first_per_key(
        stored.unionByName(batch),
        ["ad_id", "campaign_id", "spend_date", "country"],
        order_by,
    )


def _aggregate_campaign_totals(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("campaign_id", "spend_date", "account_currency").agg(
        F.count("*").alias("live_rows"),
        sum_or_zero("spend", AMOUNT_TOTAL_TYPE).alias("spend"),
        sum_or_zero("impressions").alias("impressions"),
        sum_or_zero("clicks").alias("clicks"),
        F.max("pulled_at").alias("last_pulled_at"),
    )


def stream_campaign_spend(inbox: Inbox, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Upsert each ad's latest metrics and recompute campaign totals for the affected day partitions."""
    metrics_table = warehouse.table(
        "live/ad_figures", _METRICS_SCHEMA, _SPEND_DAY_PARTITIONING
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        affected_days = metrics_table.upsert(batch, _merge_latest_metrics)
        campaign_spend(warehouse).overwrite_partitions(
            _aggregate_campaign_totals(metrics_table.read(affected_days))
        )

    return [
        foreach_batch_sink(
            _parse_metrics(inbox.stream("feed_ad_reports")),
            warehouse,
            "campaign_spend",
            process_batch,
        )
    ]
