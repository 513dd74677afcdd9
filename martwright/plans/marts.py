"""Warehouse tables defined as lazy views over the raw inputs."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import union_all
from martwright.operators.picks import has_hot_key
from martwright.plans import ad_reports, ads, order_events, orders, touches, users
from martwright.plans.lookups import Mappings
from martwright.plans.order_events import CHANNELS
from martwright.plans.rates import ExchangeRates, compute_cross_rates
from martwright.settings import ExtractLayout, Settings
from martwright.sources.inputs import Inputs

# Earliest arrival date to read for each order channel; None reads the full history.
StartDays = Mapping[str, date | None] | None


class Marts:
    """Views equivalent to a full load of each table, without persisting intermediate results."""

    def __init__(self, inputs: Inputs, settings: Settings = Settings()):
        self.inputs = inputs
        self.settings = settings

    @classmethod
    def of(
        cls, spark: SparkSession, input_dir: str, settings: Settings = Settings()
    ) -> "Marts":
        """Create the views from an input directory."""
        return cls(Inputs(spark, input_dir), settings)

    @cached_property
    def mappings(self) -> Mappings:
        """The reference mappings."""
        return Mappings(self.inputs.read("ref_mappings"))

    @cached_property
    def id_map(self) -> DataFrame:
        """The mapping from web ids to member ids."""
        return self.inputs.read("user_id_map")

    @cached_property
    def rates(self) -> ExchangeRates:
        """The USD exchange rates."""
        return ExchangeRates(compute_cross_rates(self.inputs.read("fx_quotes")))

    def cost_log(
        self, *, feed_since: date | None = None, video_since: date | None = None
    ) -> DataFrame:
        """Return the latest metrics for both ad platforms, each from its own starting report date.

        Eagerly scans the ad ids to check for skew.
        """
        pulls = self._all_pulls(feed_since, video_since)
        return ads.deduplicate_cost_log(
            pulls, gather_by=() if has_hot_key(pulls, ads.AD_KEY) else ads.AD_KEY
        )

    def unique_ads(self, since: date | None = None) -> DataFrame:
        """Return the latest attributes of each ad reported on or after ``since``."""
        return ads.unique_ads(self._all_pulls(since, since), self.mappings)

    def ad_spend(self, since: date | None = None) -> DataFrame:
        """Return one spend row per ad, day and country, on or after ``since``."""
        return ads.ad_spend(self._all_pulls(since, since))

    def _all_pulls(
        self, feed_since: date | None, video_since: date | None
    ) -> DataFrame:
        feed = ad_reports.conform_feed_reports(
            self.inputs.read("feed_ad_reports"), self.mappings, feed_since
        )
        video = ad_reports.conform_video_reports(
            self.inputs.read("video_ad_reports"), self.mappings, video_since
        )
        return ads.build_pull_log(
            ad_reports.feed_spend(feed), ad_reports.video_spend(video)
        )

    def order_states(
        self, channels: Sequence[str] = CHANNELS, since: StartDays = None
    ) -> DataFrame:
        """Return order states built from events that arrived on or after each channel's start date."""
        candidates = (
            self._order_candidates(channel, (since or {}).get(channel))
            for channel in channels
        )
        return orders.order_states(union_all(*candidates), self.mappings)

    def channel_orders(
        self, channels: Sequence[str] = CHANNELS, since: StartDays = None
    ) -> DataFrame:
        """Return orders as reported by each channel, before cross-channel deduplication."""
        return orders.resolve_orders(
            self.order_states(channels, since), self.mappings, self.id_map, self.rates
        )

    def marketing_orders(self, channels: Sequence[str] = CHANNELS) -> DataFrame:
        """Return payments and refunds, deduplicated across channels."""
        return orders.deduplicate_by_channel_precedence(
            orders.fill_from_subscriptions(self.channel_orders(channels))
        )

    def _order_candidates(self, channel: str, since: date | None) -> DataFrame:
        match channel:
            case "card":
                return order_events.card_candidates(
                    self.inputs.read("gateway_events", since)
                )
            case "apm":
                return order_events.apm_candidates(
                    self.inputs.read("gateway_events", since)
                )
            case "subscription":
                return order_events.subscription_candidates(
                    self.inputs.read("subscription_events", since)
                )
            case "store":
                return order_events.store_candidates(
                    self.inputs.read("store_events", since), self.mappings
                )
        raise ValueError(f"Unknown order channel {channel!r}")

    def assembled_users(self) -> DataFrame:
        """Return each user's latest profile, phone and email. Unused columns are pruned after fingerprinting."""

        def build_versions(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
            records = users.with_fingerprint(
                users.to_staging_records(extracts, layout), layout
            )
            return users.deduplicate_row_versions(
                records.drop(*set(layout.columns) - set(users.PROFILE_SOURCE_COLUMNS))
            )

        contacts = self.inputs.read("contact_extracts")
        return users.assemble_users(
            build_versions(self.inputs.read("user_extracts"), self.settings.users),
            build_versions(
                contacts.filter(F.col("kind") == "phone"), self.settings.phones
            ),
            build_versions(
                contacts.filter(F.col("kind") == "email"), self.settings.emails
            ),
        )

    def classified_touches(
        self, since: date | None = None, countable: bool = True
    ) -> DataFrame:
        """Return classified touches on or after ``since``.

        Callers unaffected by duplicates (picking one row per key, building sketches) can pass
        ``countable=False``. This keeps duplicate deliveries, which avoids a full shuffle, and skips
        reading fields that classification does not use.
        """
        columns = (
            ("fingerprint", *touches.CLASSIFICATION_INPUT_COLUMNS)
            if countable
            else touches.CLASSIFICATION_INPUT_COLUMNS
        )
        flattened = touches.flatten_touches(self.inputs.read("touch_events")).select(
            *columns
        )
        deliveries = touches.first_day_deliveries(flattened, distinct=countable)
        return touches.classify_touches(deliveries, self.mappings, self.id_map, since)

    def visits(self) -> DataFrame:
        """Return one row per visit, matching the visit fact table."""
        return touches.visits(self.classified_touches(countable=False))
