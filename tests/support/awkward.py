"""Generate random edge-case inputs. All values are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import datetime, timedelta

from martwright.sources.schemas import FEED_VIDEO_COLUMNS
from tests.support.inputs import at, to_epoch_millis
from tests.support.rows import Rows

_TEXTS = (
    None,
    "",
    " ",
    "NULL",
    "none",
    "Unknown",
    "NaN",
    " nan",
    'a,"b"\\',
    "x\r\n\ny",
    "ÉTÉ 🌙",
    "🌙" * 600,
)
_OVERFLOW_NUMBERS = ("2147483648", "99999999.99999999995")
_NUMBERS = (
    None,
    "",
    "-",
    " 1",
    "1\n",
    "+1",
    "1e3",
    "1.",
    ".5",
    "007",
    "-3",
    "1.5",
    *_OVERFLOW_NUMBERS,
)
_TIMESTAMPS = (
    None,
    "",
    "2025-03-09",
    "2025-03-09T02:30:00",
    "2025-02-30 00:00:00",
    "2025-03-09 02:30:00\n",
)
_JSON_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "{}",
    "7",
    "timeout",
    "{'status':'approved'}",
)
_DAYS = "03-01 03-05 03-06 03-09 03-20 03-21 03-27 03-31 04-01 04-08 04-11 04-15 04-23 04-27 04-30 05-02".split()
_SECONDS = (-1, 0, 0, 1, 1800, 1801, 3600, 9000)
_WEB_IDS = ("w1", "w2", "w3", "w4", "w5", "w6", "1", "2", "3", "10")
_SOURCES = ("feed", "video", "google", "organic", "blog", "Feed")
_PRODUCTS = ("weekly", "single", "untyped", "topup")
_STATUSES = (
    "auth_ok",
    "approved",
    "settle_ok",
    "partial_settled",
    "refunded",
    "void_ok",
    "auth_failed",
    "Approved",
)
_CAMPAIGNS = (
    "it_l@tide_f@",
    "_m@@x_m@ ab_m@ cd_m@",
    "Spain DLO @🌙é_pg@ cbo_bo@ late_f",
    "a_DE_b dream-map-deep",
    "x_f@y_l@ ÉTOILE",
    "a.c polish",
    "unnamed rule\nfrench_m@",
)
_MAPPINGS = {
    "country": [("USA", "US"), ("deu", "DE"), ("DEU", "XX"), ("ATA", None)],
    "product_type": [
        ("weekly", "subscription"),
        ("single", "upsell"),
        ("single", "other"),
        ("untyped", None),
    ],
    "paid_source": [
        ("feed", "true"),
        ("video", "true"),
        ("google", "true"),
        ("blog", None),
        ("blog", "true"),
    ],
    "quiz_funnel": [("runes", "rune-casting"), ("retired", None)],
    "feed_account": [("1", "Brand"), ("1", "Agency"), ("2", None)],
    "funnel_rule": [
        ("dream-map", "dream"),
        ("dream-map-deep", "deep"),
        ("étoile", "star"),
        ("unnamed", None),
    ],
    "funnel_unit": [("dream", "web_ask"), ("ide", None)],
    "advertiser_unit": [("Phone", "mobile"), ("Community", None)],
    "video_special": [("1", None)],
    "excluded_product": [("topup", None)],
}


class EdgeCaseInputGenerator:
    """Generate small random input tables.

    Keys have low cardinality and many values are invalid, so that ties, nulls and boundary cases all occur.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, Rows]:
        entries = [
            (kind, *entry) for kind, pairs in _MAPPINGS.items() for entry in pairs
        ]
        return {
            "feed_ad_reports": self._rows(self._feed_report, 900),
            "video_ad_reports": self._rows(self._video_report, 400),
            "touch_events": self._rows(self._touch_event, 700),
            "user_id_map": self._rows(
                lambda: {
                    "id": self._one(*_WEB_IDS[:4]),
                    "member_id": self._one(None, 2, 10),
                },
                5,
            ),
            "user_extracts": self._rows(self._user, 120, "id", "extracted_at"),
            "contact_extracts": self._rows(
                self._contact, 120, "id", "kind", "extracted_at"
            ),
            "gateway_events": self._rows(self._gateway_event, 400, "event_id"),
            "subscription_events": self._rows(
                self._subscription_event, 120, "event_id"
            ),
            "store_events": self._rows(self._store_event, 200, "event_id"),
            "payment_reports": self._rows(self._payment_report, 400),
            "fx_quotes": self._rows(
                self._quote, 700, "currency", "exchangedate", "fetched_at"
            ),
            "ref_mappings": [
                dict(zip(("entry_id", "kind", "term", "meaning"), (entry_id, *entry)))
                for entry_id, entry in reversed(list(enumerate(entries)))
            ],
            "market_spend": self._rows(
                self._market_spend, 150, "market_id", "media_source", "spend_date"
            ),
            "market_revenue": self._rows(
                self._market_revenue, 80, "market_id", "revenue_date"
            ),
            "events": self._rows(self._product_event, 100),
        }

    def _rows(self, row_factory, count: int, *key_columns: str) -> Rows:
        rows = [row_factory() for _ in range(count)]
        if key_columns:
            rows = list(
                {tuple(row[name] for name in key_columns): row for row in rows}.values()
            )
        return rows + self.random.sample(rows, len(rows) // 5)

    def _one(self, *values):
        return self.random.choice(values)

    def _mostly(self, value, edge_cases=_TEXTS, rate: float = 0.12):
        return self._one(*edge_cases) if self.random.random() < rate else value

    def _word(self, *values):
        return self._mostly(self._one(*values))

    def _id(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.random.randrange(cardinality)}"

    def _time(self) -> datetime:
        return at(self._one(*_DAYS)) + timedelta(seconds=self._one(*_SECONDS))

    def _time_text(self):
        return self._mostly(str(self._time()), _TIMESTAMPS)

    def _epoch(self, timestamp: datetime | None = None):
        millis = to_epoch_millis(
            (timestamp or self._time()) + timedelta(milliseconds=self._one(0, 999))
        )
        return self._mostly(
            millis, (None, "", "undefined", "-5", f"{millis}0", f"{millis}\n"), 0.08
        )

    def _number(self, *values: str, rate: float = 0.12):
        return self._mostly(self._one(*values), _NUMBERS, rate)

    def _amount(self):
        return self._mostly(
            self._one(0, 999, "999", 2500, -50),
            (None, "", "n/a", 9.99, 10**8, -(10**8), 10**8 - 1),
        )

    def _object(self, **fields):
        """Return a dict with shuffled and randomly dropped keys, or occasionally a value of the wrong type."""
        sampled_items = [item for item in fields.items() if self.random.random() > 0.03]
        value = dict(self.random.sample(sampled_items, len(sampled_items)))
        return self._mostly(
            value,
            (
                None,
                5,
                [value],
                json.dumps(value, sort_keys=True, separators=(",", ":")),
            ),
            0.04,
        )

    def _document(self, **fields):
        text = json.dumps(
            self._object(**fields),
            indent=self._one(None, 2),
            ensure_ascii=self._one(True, False),
        )
        return self._mostly(
            text,
            (*_JSON_PAYLOADS, text[:-1], f"{text} x", f"{text},{text}", f"{text}]"),
            0.08,
        )

    def _ad(self) -> dict:
        return {
            "ad_id": self._word("1", "12", "3", None),
            "campaign_id": self._word("23", "3"),
            "campaign_name": self._word(*_CAMPAIGNS),
            "ad_name": self._word("a.MP4", "amp4", "Video", "still"),
            "spend": self._number("0", "1.005", "12.50", "3", "0.00001", "10000000.25"),
        }

    def _feed_report(self) -> dict:
        video_values = (
            None,
            [],
            [None],
            [{"value": "8"}, {"value": "1"}],
            [{"value": self._number("0", "3")}],
        )
        return {
            **self._ad(),
            **{name: self._one(*video_values) for name in FEED_VIDEO_COLUMNS},
            **{name: self._word("a", "b") for name in ("adset_id", "adset_name")},
            **{
                name: self._number("0", "5", "40", "2147483647")
                for name in ("impressions", "clicks")
            },
            "account_id": self._id("", 4),
            "account_name": self._word("Phone", "Community", "My LANDING"),
            "date_stop": self._mostly(
                str(
                    (
                        at(self._one("03-01", "03-24"))
                        + timedelta(self.random.randrange(8))
                    ).date()
                ),
                (
                    None,
                    "",
                    "2025-3-5",
                    "2025-02-30",
                    "2025-03-05 00:00:00",
                    "2025-03-05\n",
                ),
            ),
            "country": self._word("US", "DE"),
            "account_currency": self._word("USD", "USD", "EUR", "usd"),
            "pulled_at": at(
                self._one("03-04 10:00", "03-21", "04-02 23:59", "04-12", "05-02")
            ),
        }

    def _video_report(self) -> dict:
        ad = self._ad()
        count_fields = (
            "impressions",
            "clicks",
            *(f"video_views_p{percent}" for percent in (25, 50, 75, 100)),
        )
        dimensions = {
            "ad_id": ad.pop("ad_id"),
            "country_code": self._word("US"),
            "stat_time_day": self._time_text(),
        }
        metrics = {
            **ad,
            **{name: self._number("0", "7", rate=0.02) for name in count_fields},
            **{
                name: self._number("-0.9", "2.99", rate=0.02)
                for name in ("video_watched_2s", "average_video_play")
            },
            "adgroup_id": self._word("a"),
        }
        return {
            "advertiser_id": self._id("", 3),
            "advertiser_name": self._one("Phone", "none", "Other"),
            "dimensions": self._mostly(dimensions, [None], 0.02),
            "metrics": self._mostly(metrics, [None], 0.02),
            "pulled_at": self._time(),
        }

    def _touch_event(self) -> dict:
        event_time = self._time()
        fields = {
            "app_name": self._word("shop", "quiz", None),
            "user_id": self._word(*_WEB_IDS, self._id("u", 40)),
            "member_id": self._one(None, None, None, "", "3"),
            "associated_id": self._mostly(None, ("", "far", self._id("u", 80)), 0.05),
            "email": self._mostly(
                None, (" ", " Ann@Mail.example ", "\tann@mail.example"), 0.05
            ),
            "action": self._word("create", "update"),
            "media_source": self._word(*_SOURCES),
            "campaign_id": self._word("23", "3", "99"),
            "ad_id": self._word("1", "12", "99"),
            "quiz": self._word("runes", "retired", "other"),
            "locale": self._word("ja", "en"),
            "user_agent": self._word(
                "iPad Android", "Android", "iphone", "x" * 510 + "iOS"
            ),
            **{
                name: self._word("a", None)
                for name in ("placement", "seo_channel", "token", "ip")
            },
        }
        return {
            "event_id": self._mostly(self._id("e", 500), (None, "")),
            "event_time": self._epoch(event_time),
            "event_created_at": event_time
            + timedelta(seconds=self._one(-1, 0, 0, 5, 5, 259200, 259201, 2_000_000)),
            "event_data": self._mostly(fields, (None, {}), 0.03),
        }

    def _extract(self) -> dict:
        timestamps = {
            "updated_at": self._mostly(self._time(), [None]),
            "extracted_at": self._time(),
        }
        return {
            "id": self.random.randrange(1, 16),
            "name": self._word("Ann", "Bo"),
            **timestamps,
        }

    def _user(self) -> dict:
        return {
            **self._extract(),
            "created_by_id": self._one(None, *range(1, 18)),
            "deleted_at": self._one(None, at("04-01")),
            "birth_day": self._word("1990-02-28", "1990-02-30", "1990-2-3"),
            "utc": self._number("0", "-19800", "-30", "7259", "360000"),
            "short_info": self._one(*_TEXTS, '"', '""', "\\", "#", "\r", " padded\t"),
        }

    def _contact(self) -> dict:
        return {
            **self._extract(),
            "kind": self._one("phone", "email", "email", "fax"),
            "user_id": self._one(None, 1, 2, 3, 10, 99),
            "phone_number": self._word("555-0100", "555-0101"),
            "active_email": self._word(
                "ann@mail.example",
                "a@staff.example",
                "a@qa.staff.example",
                "A@STAFF.EXAMPLE",
            ),
        }

    def _order_fields(self) -> dict:
        timestamps = {name: self._time_text() for name in ("created_at", "updated_at")}
        return {
            "status": self._word(*_STATUSES),
            "amount": self._amount(),
            **timestamps,
        }

    def _order_id(self):
        return self._mostly(self._id("o", 60), (None, "", 7, "7"))

    def _currency(self):
        return self._word("USD", "EUR", "GBP", "MXN", "eur")

    def _gateway_event(self) -> dict:
        def generate_country():
            return self._word("USA", "usa", "DEU", "ATA")

        def generate_transaction():
            return self._object(
                operation="pay",
                card=self._object(country=generate_country()),
                **self._order_fields(),
            )

        transactions = {
            self._id("t", 4): generate_transaction()
            for _ in range(self.random.randrange(4))
        }
        return {
            "event_id": self._id("g", 10**4),
            "event_created_at": self._time(),
            "channel": self._one("card", "card", "apm", "apm", "Card"),
            "order_json": self._document(
                order_id=self._order_id(),
                currency=self._currency(),
                subscription_id=self._word("s1"),
                provider_data=self._object(
                    billing_address=self._object(country=generate_country())
                ),
                **self._order_fields(),
            ),
            "transaction_json": self._document(
                **{
                    **self._order_fields(),
                    "status": self._word("success"),
                    "operation": self._word("void", "refund"),
                }
            ),
            "metadata_json": self._document(
                product=self._word(*_PRODUCTS),
                user_id=self._word(*_WEB_IDS, 2),
                project=self._word("web"),
            ),
            "transactions_json": self._document(**transactions),
        }

    def _invoices(self) -> dict:
        def generate_order():
            details = self._one(None, {"b": [1, "é"], "a": None})
            extra_fields = {
                "processed_at": None,
                "retry_attempt": self._one(0, "1", 2**31),
                "payment_details": details,
            }
            return self._object(
                id=self._order_id(), **self._order_fields(), **extra_fields
            )

        def generate_invoice():
            orders = {
                self._id("k", 5): generate_order()
                for _ in range(self.random.randrange(4))
            }
            return self._object(status="open", orders=self._object(**orders))

        return {
            self._id("i", 4): generate_invoice()
            for _ in range(self.random.randrange(3))
        }

    def _subscription_event(self) -> dict:
        return {
            "event_id": self._id("s", 10**4),
            "event_created_at": self._time(),
            "event_time": self._epoch(),
            "subscription_json": self._document(
                id=self._mostly(self._id("s", 9)),
                status=self._word("active", "paused"),
                payment_type="card",
            ),
            "product_json": self._document(
                name=self._word(*_PRODUCTS),
                currency=self._currency(),
                period_days=self._mostly(
                    self._one(1, 7, "7", 30), (None, 0, -7, 7.5, 2**31 - 1, 2**31)
                ),
            ),
            "customer_json": self._document(customer_account_id=self._word(*_WEB_IDS)),
            "invoices_json": self._document(**self._invoices()),
        }

    def _store_event(self) -> dict:
        return {
            "event_id": self._id("a", 10**4),
            "event_created_at": self._epoch(),
            "event_time": self._epoch(at(self._one("03-09", "04-11"))),
            "transaction_id": self._mostly(self._id("o", 90)),
            "transaction_type": self._word("income", "outcome"),
            "purchase_date": self._one(self._epoch(), self._time_text()),
            "trial": self._one(None, 0, 0, 1),
            "renewal_number": self._number("1", "2", "-0"),
            "usd_gross": self._number("2.135", "-2.135", "9.99"),
            **{name: self._word("ios", "android") for name in ("platform", "source")},
            "country": self._word("US"),
            "product_id": self._word(*_PRODUCTS),
            "user_id": self._word(*_WEB_IDS, self._id("u", 40)),
        }

    def _payment_report(self) -> dict:
        report_type = self._one("card", "card", "apm", "subscription", "payout")
        fields = {
            "order_id": self._mostly(self._id("o", 4), (None, "", "unheard of")),
            "status": self._one("approved", "void_ok", "auth_failed"),
            "amount": self._one(999, "999", self._amount()),
            "updated_at": self._mostly(
                "2025-03-09 02:45:00", (*_TIMESTAMPS, self._time_text())
            ),
            "is_secured": self._one(True, False),
            "customer_account_id": self._one("w1", 2, "10"),
            "routing": self._object(a=1, b="é"),
        }
        if report_type == "subscription":
            customer = self._object(customer_account_id=fields["customer_account_id"])
            fields.update(
                tags=[{"a": 1}], note=None, customer=customer, invoices=self._invoices()
            )
        return {
            "pulled_at": at(
                self._one("04-01 10:00", "04-09 00:29", "04-11", "04-12 23:59")
            ),
            "merchant": self._one("north", "south"),
            "report_type": report_type,
            "payload": self._document(**fields),
        }

    def _quote(self) -> dict:
        exchange_date = self._one(
            "05.03.2025", "06.03.2025", "27.03.2025", "11.04.2025", "23.04.2025"
        )
        return {
            "currency": self._one("USD", "EUR", "GBP", "MXN", "PLN"),
            "exchangedate": self._mostly(
                exchange_date, (None, "5.3.2025", "30.02.2025", "2025-03-05")
            ),
            "rate": self._mostly(
                self._one(26.37, 31.19, 31.19),
                (None, 0.0, -1.0, float("nan"), float("inf")),
            ),
            "fetched_at": at(self._one("03-06", "03-21", "04-01", "04-20")),
        }

    def _day_text(self) -> str:
        return self._mostly(
            str(self._time().date()),
            ("", "2025-02-30", "0001-01-01", "9999-12-31"),
            0.05,
        )

    def _market_spend(self) -> dict:
        return {
            "market_id": self._one(1, 2, 3),
            "spend_date": self._day_text(),
            "media_source": self._one(*_SOURCES),
            "spend_usd": self._number("0", "12.5", "80"),
        }

    def _market_revenue(self) -> dict:
        revenue = self._number("0", "90")
        return {
            "market_id": self._one(2, 3, 4),
            "revenue_date": self._day_text(),
            "revenue_usd": revenue,
        }

    def _product_event(self) -> dict:
        event_time = datetime(2024, 1, self._one(1, 16, 21)) + timedelta(
            milliseconds=self._one(-1, 0, 500)
        )
        return {
            "event_id": self.random.randrange(9),
            "ts": self._mostly(event_time, (None,)),
            "user_id": self._one(None, 1),
            "event_type": self._word("view"),
            "props": self._word("{}"),
        }
