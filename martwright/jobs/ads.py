"""Load ad reports into bronze, and from bronze into the ad dimension and the spend fact table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame

from martwright.functions.times import instant, within
from martwright.jobs.dimensions import update_scd2_dimension
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.pulls import land_pulls
from martwright.jobs.warehouse import Warehouse
from martwright.operators.merges import upsert_by_key
from martwright.plans import ad_reports
from martwright.plans.ads import AD_COLUMNS, AD_KEY, SPEND_KEY
from martwright.plans.lookups import Mappings
from martwright.sources.landing import read_json_day_partitions, write_json_days
from martwright.sources.tables import Table


@dataclass(frozen=True)
class AdPlatform:
    """Ingestion pipeline that moves one ad platform's reports through landing and staging into bronze."""

    warehouse: Warehouse
    input_name: str
    is_valid: Callable[[], Column]
    conform: Callable[[DataFrame, Mappings], DataFrame]
    to_bronze: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    day_column: str
    # Columns that define the scope of a single report request for a day.
    pull_unit: tuple[str, ...]
    staging: Table
    bronze: Table

    @property
    def landing_path(self) -> str:
        """Root directory of the year/month/day partitions that hold full days of reports."""
        return self.warehouse.path(f"landing/{self.input_name}")

    @property
    def latest_pulls(self) -> Table:
        """Table of the most recently pulled records for each pull unit, partitioned by report date."""
        return self.warehouse.latest_pulls(
            self.input_name, self.staging.ddl, self.day_column
        )

    def land(self, reports_df: DataFrame, mappings: Mappings) -> None:
        """Land all pulls for full days, overwriting those partitions, and quarantine invalid reports."""
        conformed_df = self.conform(reports_df, mappings)
        # Put pulled_at first so readers that filter on it can skip parsing the rest of a non-matching record.
        landing_df = conformed_df.select(
            "pulled_at", *conformed_df.drop("pulled_at").columns
        )
        write_landing = partial(
            write_json_days,
            landing_df,
            self.landing_path,
            self.day_column,
            gzipped=True,
        )
        run_concurrently(
            self.warehouse.spark, write_landing, partial(self._quarantine, reports_df)
        )

    def landed(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the full-day landing partitions, optionally restricted to ``days``."""
        return read_json_day_partitions(
            self.warehouse.spark, self.landing_path, self.staging.ddl, days
        )

    def days_reported(self, reports_df: DataFrame, mappings: Mappings) -> set[str]:
        """Return the date partitions covered by the raw reports."""
        return self.bronze.partitions_of(self.conform(reports_df, mappings))

    def load(
        self,
        days: Collection[str],
        pulled_from: datetime | None,
        pulled_before: datetime | None,
    ) -> None:
        """Stage the landed reports for ``days`` that were pulled in the given range, and load them into bronze."""
        pulls_df = self.landed(days).filter(
            within("pulled_at", pulled_from, pulled_before)
        )
        self._load_staged(self.staging.rebuild(pulls_df), days)

    def land_pulls(self, conformed_df: DataFrame) -> None:
        """Land conformed reports, replacing only the units that were pulled again."""
        land_pulls(self.latest_pulls, conformed_df, self.pull_unit)

    def ingest(self, reports_df: DataFrame, mappings: Mappings) -> None:
        """Stage one run's raw reports, land them incrementally and load them into bronze."""
        staged_df = self.staging.rebuild(self.conform(reports_df, mappings))
        run_concurrently(
            self.warehouse.spark,
            lambda: self._load_staged(staged_df, self.bronze.partitions_of(staged_df)),
            partial(self.land_pulls, staged_df),
            partial(self._quarantine, reports_df),
        )

    def _load_staged(self, staged_df: DataFrame, days: Collection[str]) -> None:
        """Upsert metrics into bronze by ad, day and country, keeping existing rows that come from a newer pull."""
        self.bronze.keep_latest(
            days, self.to_bronze(staged_df), self.key, "pulled_at", distinct=True
        )

    def _quarantine(self, reports_df: DataFrame) -> None:
        self.warehouse.quarantine(
            self.input_name, reports_df.filter(~self.is_valid()), "unreadable"
        )


def feed_platform(warehouse: Warehouse) -> AdPlatform:
    """Build the pipeline for the feed ad platform, whose metrics are stored as strings in bronze."""
    return AdPlatform(
        warehouse,
        input_name="feed_ad_reports",
        is_valid=ad_reports.is_valid_feed_report,
        conform=ad_reports.conform_feed_reports,
        to_bronze=ad_reports.feed_spend,
        key=ad_reports.FEED_KEY,
        day_column="date_stop",
        pull_unit=("account_id", "campaign_id"),
        staging=warehouse.staged_feed_ad_spend,
        bronze=warehouse.bronze_feed_ad_spend,
    )


def video_platform(warehouse: Warehouse) -> AdPlatform:
    """Build the pipeline for the video ad platform, whose metrics are cast to their types on landing."""
    return AdPlatform(
        warehouse,
        input_name="video_ad_reports",
        is_valid=ad_reports.is_valid_video_report,
        conform=ad_reports.conform_video_reports,
        to_bronze=ad_reports.video_spend,
        key=ad_reports.VIDEO_KEY,
        day_column="ad_spend_time",
        pull_unit=("advertiser_id", "campaign_id"),
        staging=warehouse.staged_video_ad_spend,
        bronze=warehouse.bronze_video_ad_spend,
    )


def load_ad_dimension(warehouse: Warehouse, ads: DataFrame, run_time: datetime) -> None:
    """Add an SCD Type 2 version, effective from ``run_time``, for each new or changed ad."""
    update_scd2_dimension(warehouse.dim_ad, ads, AD_KEY, AD_COLUMNS, run_time)


def load_spend_fact(warehouse: Warehouse, spend: DataFrame, run_time: datetime) -> None:
    """Rebuild the silver spend table from a batch and upsert it into the fact table's affected date partitions."""
    batch_df = warehouse.ad_spend.rebuild(spend).withColumn(
        "insertion_time", instant(run_time)
    )
    warehouse.fact_ad_spend.upsert(
        batch_df,
        lambda target_df, source_df: upsert_by_key(target_df, source_df, SPEND_KEY),
    )
