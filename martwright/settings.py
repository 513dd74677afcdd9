"""Deployment configuration: lookback windows, column lists and the staff domain."""

import json
from dataclasses import dataclass, is_dataclass, replace
from datetime import date
from pathlib import Path

from martwright.sources.schemas import CONTACT_COLUMNS, USER_COLUMNS, names


@dataclass(frozen=True)
class Lookback:
    """Lookback window for an incremental run: a fixed ``start`` date if set, else ``days``, else unbounded."""

    days: int | None = None
    start: date | None = None

    def first_day(self, as_of: date | None) -> date | None:
        """Return ``start`` if set, else ``as_of`` minus ``days``, or None (full history) if either is None."""
        if self.start is not None or self.days is None or as_of is None:
            return self.start
        return date.fromordinal(as_of.toordinal() - self.days)


@dataclass(frozen=True)
class Lookbacks:
    """Lookback window for each load. ``ads`` uses the report date; the others use the arrival date."""

    ad_reports: Lookback = Lookback(1)
    ads: Lookback = Lookback(15)
    users: Lookback = Lookback(15)
    touch_log: Lookback = Lookback(3)
    user_log: Lookback = Lookback(15)
    payment_reports: Lookback = Lookback(3)
    subscription_orders: Lookback = Lookback(3)
    card_orders: Lookback = Lookback(7)
    apm_orders: Lookback = Lookback(7)
    store_orders: Lookback = Lookback(7)

    @classmethod
    def unlimited(cls) -> "Lookbacks":
        """Return unbounded lookbacks for a full backfill."""
        return cls(**dict.fromkeys(cls.__dataclass_fields__, Lookback()))


@dataclass(frozen=True)
class ExtractLayout:
    """Extract configuration for a product database table. Tables without a change column are extracted in full.

    ``lookback`` is the incremental extract window and defaults to the ``users`` lookback.
    """

    table: str
    columns: tuple[str, ...]
    change_column: str | None = "updated_at"
    id_column: str = "id"
    lookback: Lookback | None = None

    @property
    def extracted(self) -> tuple[str, ...]:
        """The configured columns, followed by the ID and change columns if not already included."""
        return tuple(
            dict.fromkeys(
                filter(None, (*self.columns, self.id_column, self.change_column))
            )
        )


@dataclass(frozen=True)
class ReportLayout:
    """Layout of a payment report type. Changes to ``unversioned`` fields alone do not create a new version."""

    report_type: str
    fields: tuple[str, ...]
    id_field: str
    sort_field: str
    slice_minutes: int
    unversioned: tuple[str, ...] = ()

    @property
    def versioned(self) -> tuple[str, ...]:
        """The fields that define a version and its fingerprint."""
        return tuple(name for name in self.fields if name not in self.unversioned)


@dataclass(frozen=True)
class Settings:
    """Warehouse settings, with defaults for an incremental run."""

    lookbacks: Lookbacks = Lookbacks()
    # By default, lookbacks are relative to the last complete run and users and visits are filtered by arrival time, so
    # no data is missed. Strict windows are relative to the run time and filter by user update time or visit event time.
    strict_windows: bool = False
    staff_domain: str = "staff.example"
    # Bucket count for a dimension's active versions; a change rewrites one bucket. Keep it fixed for a warehouse.
    dimension_buckets: int = 16

    users: ExtractLayout = ExtractLayout("users", USER_COLUMNS)
    phones: ExtractLayout = ExtractLayout("phones", CONTACT_COLUMNS)
    emails: ExtractLayout = ExtractLayout("emails", CONTACT_COLUMNS)
    # Additional tables to extract and load into bronze.
    further_tables: tuple[ExtractLayout, ...] = ()

    card_report: ReportLayout = ReportLayout(
        "card",
        names("""
            order_id order_description psp_order_id provider_payment_id created_at updated_at amount
            currency processing_amount processing_currency status payment_type type is_secured routing
            customer_account_id customer_email customer_first_name customer_last_name ip_address mid
            traffic_source platform geo_country error_code transactions order_metadata
        """),
        id_field="order_id",
        sort_field="updated_at",
        slice_minutes=24 * 60,
        unversioned=("is_secured",),
    )
    apm_report: ReportLayout = ReportLayout(
        "apm",
        names("""
            order_id order_description created_at updated_at method amount currency processing_amount
            processing_currency status customer_account_id customer_email ip_address geo_country
            error_code transactions
        """),
        id_field="order_id",
        sort_field="updated_at",
        slice_minutes=24 * 60,
    )
    subscription_report: ReportLayout = ReportLayout(
        "subscription",
        names("""
            id status created_at processed_at amount operation retry_attempt payment_details
            subscription customer product invoice pause
        """),
        id_field="id",
        sort_field="processed_at",
        slice_minutes=30,
        unversioned=names("""
            created_at processed_at amount operation retry_attempt payment_details subscription
            customer product invoice pause
        """),
    )

    @property
    def reports(self) -> tuple[ReportLayout, ...]:
        """The layouts of all payment reports."""
        return self.card_report, self.apm_report, self.subscription_report

    @property
    def extracts(self) -> tuple[ExtractLayout, ...]:
        """The layouts of the user, phone and email tables."""
        return self.users, self.phones, self.emails

    @property
    def contacts(self) -> dict[str, ExtractLayout]:
        """The contact table layouts, keyed by contact type."""
        return {"phone": self.phones, "email": self.emails}

    def lookback_of(self, layout: ExtractLayout) -> Lookback:
        """Return the lookback window for a table's incremental extract."""
        return layout.lookback or self.lookbacks.users

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Override the defaults from a JSON file that mirrors these dataclasses. Unknown keys raise ``ValueError``."""
        return _apply_overrides(
            cls(), json.loads(Path(path).read_text(encoding="utf-8"))
        )


def _apply_overrides(defaults, overrides: dict):
    changes = {}
    for name, value in overrides.items():
        if name not in defaults.__dataclass_fields__:
            raise ValueError(f"{type(defaults).__name__} has no setting {name!r}")
        if is_dataclass(getattr(defaults, name)):
            value = _apply_overrides(getattr(defaults, name), value)
        elif name == "further_tables":
            value = tuple(
                _apply_overrides(ExtractLayout(entry["table"], (), None), entry)
                for entry in value
            )
        elif name == "lookback" and value is not None:
            value = _apply_overrides(Lookback(), value)
        elif isinstance(value, list):
            value = tuple(value)
        elif name == "start" and value is not None:
            value = date.fromisoformat(value)
        changes[name] = value
    return replace(defaults, **changes)
