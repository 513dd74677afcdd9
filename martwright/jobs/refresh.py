"""Orchestrate an end-to-end warehouse refresh, from raw inputs to gold tables."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.jobs import ads, orders, payment_reports, rates, touches, users
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.stored_marts import StoredMarts
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import union_all
from martwright.plans.ads import ad_spend, unique_ads
from martwright.plans.orders import usd_or_zero
from martwright.plans.touches import classify_touches
from martwright.settings import ExtractLayout, Lookback, ReportLayout, Settings
from martwright.sources import files
from martwright.sources.inputs import Inputs
from martwright.sources.schemas import names

logger = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = names(
    "dim_ad fact_ad_spend dim_user fact_subscription_order fact_marketing_order fact_user_log"
)

_LAST_COMPLETE_RUN = "runs/last_complete"


class JobFailed(RuntimeError):
    """Raised when a refresh job fails. Restarting the same run resumes from the failed job."""

    def __init__(self, job: str):
        super().__init__(f"Job {job} failed")
        self.job = job


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    settings: Settings = Settings(),
    last_layer: str = "gold",
    cutoff: datetime | None = None,
    load_rates: bool = True,
) -> Warehouse:
    """Run all pending jobs for this run, layer by layer, through ``last_layer``.

    A run is identified by ``run_time``. Each job writes a success marker, so restarting an interrupted
    or failed run skips completed jobs. Jobs within a layer are independent of each other and run
    concurrently.

    The first run loads the full history, and bronze loads always cover the period since the last complete
    run. If ``cutoff`` is set, only data that arrived before it is read. If ``load_rates`` is false, no quotes
    are read and orders are converted at the stored exchange rates.
    """
    run = _RefreshRun(
        Inputs(spark, input_dir, cutoff),
        Warehouse(spark, warehouse_dir, settings),
        run_time,
    )
    jobs = run.jobs()
    if not load_rates:
        del jobs["bronze"]["exchange_rates"]
    for layer in LAYERS[: LAYERS.index(last_layer) + 1]:
        run_concurrently(
            spark,
            *(partial(run.run_once, name, job) for name, job in jobs[layer].items()),
        )
    if last_layer == LAYERS[-1]:
        run.mark_complete()
    return run.warehouse


def get_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table that a refresh maintains for downstream consumers."""
    settings = warehouse.settings
    tables = [
        ("exchange_rates", "reference", warehouse.exchange_rates),
        ("bronze_feed_ad_spend", "bronze", warehouse.bronze_feed_ad_spend),
        ("bronze_video_ad_spend", "bronze", warehouse.bronze_video_ad_spend),
        *(
            (
                f"bronze_{layout.report_type}_report",
                "bronze",
                warehouse.bronze_reports(layout),
            )
            for layout in settings.reports
        ),
        ("bronze_users", "bronze", warehouse.bronze_extract(settings.users)),
        *(
            ("bronze_user_contacts", "bronze", warehouse.bronze_extract(layout))
            for layout in settings.contacts.values()
        ),
        ("bronze_touch_log", "bronze", warehouse.bronze_touch_log),
        *((name, "gold", getattr(warehouse, name)) for name in GOLD_TABLES),
    ]
    count_dfs = (
        table.read().select(
            F.lit(name).alias("table_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("rows"),
        )
        for name, layer, table in tables
    )
    return (
        union_all(*count_dfs)
        .groupBy("table_name", "layer")
        .agg(F.sum("rows").alias("row_count"))
    )


def get_gold_totals(warehouse: Warehouse) -> DataFrame:
    """Return each gold table's row count and, where applicable, its total spend or USD order value as ``amount``."""
    amount_columns = {"fact_ad_spend": F.col("spend_amt")}
    amount_columns |= dict.fromkeys(
        ("fact_subscription_order", "fact_marketing_order"), usd_or_zero()
    )

    def compute_totals(name: str) -> DataFrame:
        amount_aggs = (
            [sum_or_zero(amount_columns[name], "decimal(38,10)").alias("amount")]
            if name in amount_columns
            else []
        )
        df = getattr(warehouse, name).read()
        return df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *amount_aggs,
        )

    return union_all(*map(compute_totals, GOLD_TABLES))


class _RefreshRun:
    """Job definitions and state for a single refresh run."""

    def __init__(self, inputs: Inputs, warehouse: Warehouse, run_time: datetime):
        self.inputs = inputs
        self.warehouse = warehouse
        self.run_time = run_time
        self.marts = StoredMarts(inputs, warehouse)
        self.lookbacks = warehouse.settings.lookbacks
        watermark = files.read_text_file(
            warehouse.spark, warehouse.path(_LAST_COMPLETE_RUN)
        )
        self.previous_time = datetime.fromisoformat(watermark) if watermark else None
        self.is_strict = warehouse.settings.strict_windows
        self.counted_from = (
            run_time if self.is_strict and self.previous_time else self.previous_time
        )

    def jobs(self) -> dict[str, dict[str, Callable[[], object]]]:
        warehouse = self.warehouse
        report_layouts = warehouse.settings.reports
        extract_layouts = warehouse.settings.further_tables
        return {
            "bronze": {
                "exchange_rates": lambda: rates.load_exchange_rates(
                    warehouse, self.inputs.read("fx_quotes")
                ),
                "bronze_feed_ad_spend": partial(
                    self._load_ad_reports, ads.feed_platform(warehouse)
                ),
                "bronze_video_ad_spend": partial(
                    self._load_ad_reports, ads.video_platform(warehouse)
                ),
                **{
                    f"bronze_{layout.report_type}_report": partial(
                        self._load_payment_reports, layout
                    )
                    for layout in report_layouts
                },
                "bronze_users": self._load_users,
                "bronze_user_contacts": self._load_contacts,
                "bronze_touch_log": self._load_touch_log,
                **{
                    f"bronze_{layout.table}": partial(self._load_further_table, layout)
                    for layout in extract_layouts
                },
            },
            "silver": {
                "cost_log": self._rebuild_cost_log,
                "current_users": lambda: users.rebuild_current_users(
                    warehouse, self._since(self.lookbacks.users)
                ),
            },
            "gold": {
                "order_facts": self._load_order_facts,
                "dim_ad": self._load_ad_dimension,
                "fact_ad_spend": self._load_spend_fact,
                "dim_user": self._load_user_dimension,
                "fact_user_log": self._load_visit_fact,
            },
        }

    def run_once(self, name: str, job: Callable[[], object]) -> None:
        marker_path = self.warehouse.path(
            f"runs/{self.run_time:%Y-%m-%dT%H%M%S}/{name}.done"
        )
        if files.exists(self.warehouse.spark, marker_path):
            logger.info("Job %s was finished before", name)
            return
        try:
            job()
        except Exception as error:
            logger.error("Job %s failed: %s", name, error)
            raise JobFailed(name) from error
        files.write_text_file(self.warehouse.spark, marker_path)
        logger.info("Job %s finished", name)

    def mark_complete(self) -> None:
        watermark = max(self.run_time, self.previous_time or self.run_time)
        files.write_text_file(
            self.warehouse.spark,
            self.warehouse.path(_LAST_COMPLETE_RUN),
            watermark.isoformat(),
        )

    def _since(self, lookback: Lookback) -> date | None:
        return lookback.first_day(self.counted_from)

    def _arrivals_since(self, lookback: Lookback) -> date | None:
        """Like ``_since``, but extend a relative lookback to cover all data since the last complete run."""
        since = self._since(lookback)
        return (
            since
            if since is None or lookback.start
            else min(since, self.previous_time.date())
        )

    def _arrivals(self, input_name: str, lookback: Lookback) -> DataFrame:
        return self.inputs.read(input_name, self._arrivals_since(lookback))

    def _load_ad_reports(self, platform: ads.AdPlatform) -> None:
        platform.ingest(
            self._arrivals(platform.input_name, self.lookbacks.ad_reports),
            self.marts.mappings,
        )

    def _load_payment_reports(self, layout: ReportLayout) -> None:
        reports_df = self._arrivals("payment_reports", self.lookbacks.payment_reports)
        payment_reports.ingest_reports(self.warehouse, reports_df, layout)

    def _load_users(self) -> None:
        extracts_df = self._arrivals("user_extracts", self.lookbacks.users)
        users.load_versions(self.warehouse, extracts_df, self.warehouse.settings.users)

    def _load_contacts(self) -> None:
        users.load_contact_versions(
            self.warehouse, self._arrivals("contact_extracts", self.lookbacks.users)
        )

    def _load_touch_log(self) -> None:
        touches.load_touch_log(
            self.warehouse, self._arrivals("touch_events", self.lookbacks.touch_log)
        )

    def _load_further_table(self, layout: ExtractLayout) -> None:
        since = self._arrivals_since(self.warehouse.settings.lookback_of(layout))
        source_df = self.inputs.read_other(layout.table, layout.change_column)
        users.ingest_table(self.warehouse, source_df, layout, since, self.run_time)

    def _rebuild_cost_log(self) -> None:
        since = self._since(self.lookbacks.ads)
        self.warehouse.cost_log.rebuild(
            self.marts.cost_log(feed_since=since, video_since=since)
        )

    def _load_ad_dimension(self) -> None:
        unique_ads_df = self.warehouse.unique_ads.rebuild(
            unique_ads(self.warehouse.cost_log.read(), self.marts.mappings)
        )
        ads.load_ad_dimension(self.warehouse, unique_ads_df, self.run_time)

    def _load_spend_fact(self) -> None:
        ads.load_spend_fact(
            self.warehouse, ad_spend(self.warehouse.cost_log.read()), self.run_time
        )

    def _load_user_dimension(self) -> None:
        users.load_user_dimension(
            self.warehouse, self.warehouse.current_users.read(), self.run_time
        )

    def _load_visit_fact(self) -> None:
        touch_log_df = self.warehouse.bronze_touch_log.read_days(
            self._arrivals_since(self.lookbacks.user_log)
        )
        visits_since = self._since(self.lookbacks.user_log) if self.is_strict else None
        classified_df = classify_touches(
            touch_log_df, self.marts.mappings, self.marts.id_map, visits_since
        )
        touches.load_visit_fact(
            self.warehouse,
            self.warehouse.classified_touches.rebuild(classified_df),
            self.run_time,
        )

    def _load_order_facts(self) -> None:
        # The run time in epoch minutes increases across runs and stays the same when a run is resumed.
        load_number = (self.run_time - datetime(1970, 1, 1)) // timedelta(minutes=1)
        start_dates = orders.get_start_dates(self.lookbacks, self.counted_from)
        orders.load_order_facts(
            self.warehouse,
            self.inputs.folder,
            load_number,
            self.inputs.cutoff,
            start_dates,
        )
