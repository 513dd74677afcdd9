"""Serve reports from materialized warehouse tables instead of recomputing them."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import within
from martwright.jobs.warehouse import Warehouse
from martwright.operators.joins import null_safe_join
from martwright.plans import ads, touches
from martwright.plans.marts import Marts
from martwright.plans.order_events import CHANNELS
from martwright.plans.rates import ExchangeRates
from martwright.settings import Settings
from martwright.sources.inputs import Inputs


class StoredMarts(Marts):
    """``Marts`` views backed by warehouse tables. Lookups and raw events are still read from the inputs.

    Orders appear as originally booked and spend as of the last load, so either may be stale after later events.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        super().__init__(inputs, warehouse.settings)
        self.warehouse = warehouse

    @cached_property
    def rates(self) -> ExchangeRates:
        """The stored USD exchange rates fetched before the input cutoff."""
        return ExchangeRates(
            self.warehouse.exchange_rates.read().filter(
                within("first_fetched_at", before=self.inputs.cutoff)
            )
        )

    def cost_log(
        self, *, feed_since: date | None = None, video_since: date | None = None
    ) -> DataFrame:
        """Return bronze ad spend for both platforms, each filtered by its own report start date."""
        feed_table = self.warehouse.bronze_feed_ad_spend
        video_table = self.warehouse.bronze_video_ad_spend
        return ads.cost_log(
            feed_table.read_days(feed_since), video_table.read_days(video_since)
        )

    def unique_ads(self, since: date | None = None) -> DataFrame:
        """Return the latest attributes of each ad in bronze."""
        return ads.unique_ads(
            self.cost_log(feed_since=since, video_since=since), self.mappings
        )

    def ad_spend(self, since: date | None = None) -> DataFrame:
        """Return the ad spend fact table joined with each ad's current media source."""
        media_sources_df = (
            self.warehouse.dim_ad.read()
            .filter("is_active")
            .select(*ads.AD_KEY, "media_source")
        )
        return null_safe_join(
            self.warehouse.fact_ad_spend.read_days(since),
            media_sources_df,
            ads.AD_KEY,
            "left",
        )

    def marketing_orders(self, channels: Sequence[str] = CHANNELS) -> DataFrame:
        """Return the marketing order fact table, filtered to the given channels."""
        return self.warehouse.fact_marketing_order.read().filter(
            F.col("channel").isin(*channels)
        )

    def classified_touches(
        self, since: date | None = None, countable: bool = True
    ) -> DataFrame:
        """Classify bronze touches from ``since`` onward. The result is safe to count regardless of ``countable``."""
        return touches.classify_touches(
            self.warehouse.bronze_touch_log.read(), self.mappings, self.id_map, since
        )

    def visits(self) -> DataFrame:
        """Return the visit fact table."""
        return self.warehouse.fact_user_log.read()


def open_marts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> Marts:
    """Return warehouse-backed marts if ``warehouse_dir`` is given, otherwise views over the raw inputs."""
    inputs = Inputs(spark, input_dir)
    if warehouse_dir:
        return StoredMarts(inputs, Warehouse(spark, warehouse_dir, settings))
    return Marts(inputs, settings)
