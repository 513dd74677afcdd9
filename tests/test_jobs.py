"""Tests for load job output, idempotency and recovery from interruptions, using small handwritten inputs."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from martwright.jobs import ads, orders, payment_reports, rates, touches
from martwright.jobs.audit import run_quality_checks
from martwright.operators.versions import OPEN_VALID_TO
from martwright.plans.lookups import Mappings
from martwright.plans.marts import Marts
from martwright.plans.rates import mark_current
from tests.support.faults import stop_after, stop_while_overwriting
from tests.support.inputs import (
    at,
    make_card_event,
    make_df,
    make_fx_quotes,
    make_store_event,
    make_subscription_event,
    make_touch_event,
    write_inputs,
)
from tests.support.rows import collect_sorted_tuples


def _make_ad_report_rows(
    pulled_at: str, day: str = "2025-03-01", **spend_by_ad: str
) -> list[dict]:
    common_fields = {
        "account_id": "1",
        "campaign_id": "c",
        "date_stop": day,
        "pulled_at": at(pulled_at),
    }
    return [
        {**common_fields, "ad_id": ad_id, "spend": spend}
        for ad_id, spend in spend_by_ad.items()
    ]


def test_ad_ingestion_keeps_latest_metrics_after_interrupted_and_out_of_order_loads(
    spark, warehouse
):
    platform = ads.feed_platform(warehouse)
    mappings = Mappings(make_df(spark, "ref_mappings", []))

    def load(reports: list[dict]) -> None:
        platform.ingest(make_df(spark, "feed_ad_reports", reports), mappings)

    first_batch = (
        _make_ad_report_rows("03-01", a="1", b="1")
        + _make_ad_report_rows("03-01", day="01/03/2025", a="9") * 2
    )
    second_batch = _make_ad_report_rows("03-02", a="2") * 2 + _make_ad_report_rows(
        "03-02", a="3"
    )
    load(first_batch)
    with stop_while_overwriting(platform.bronze):
        load(second_batch)
    load(second_batch)
    load(first_batch)
    assert collect_sorted_tuples(platform.bronze.read(), "ad_id", "spend") == [
        ("a", "2"),
        ("a", "3"),
        ("b", "1"),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantined("feed_ad_reports").read(), "problem", "copies"
    ) == [("unreadable", 2)]


def test_spend_fact_preserves_rows_absent_from_interrupted_batch(
    spark, tmp_path, warehouse
):
    def load(run_date: str, **spend_by_ad: str) -> None:
        marts = Marts.of(
            spark,
            write_inputs(
                tmp_path / run_date,
                feed_ad_reports=_make_ad_report_rows(run_date, **spend_by_ad),
            ),
        )
        ads.load_spend_fact(warehouse, marts.ad_spend(), at(run_date))

    load("03-02", a="1", b="1")
    with stop_while_overwriting(warehouse.fact_ad_spend):
        load("03-03", a="2")
    load("03-03", a="2")
    actual = collect_sorted_tuples(
        warehouse.fact_ad_spend.read(), "ad_id", "spend_amt", "insertion_time"
    )
    assert actual == [("a", 2, at("03-03")), ("b", 1, at("03-02"))]


def test_exchange_rate_load_adds_a_row_only_when_rate_changes(spark, warehouse):
    for quotes in (
        make_fx_quotes("03-01", 40.0),
        make_fx_quotes("03-02", 40.0),
        make_fx_quotes("03-03", 25.0),
        make_fx_quotes("03-04", 10.0)[1:],
    ):
        rates.load_exchange_rates(warehouse, make_df(spark, "fx_quotes", quotes))
    actual = collect_sorted_tuples(
        mark_current(warehouse.exchange_rates.read()),
        "first_fetched_at",
        "usd_to_eur",
        "is_current",
    )
    assert actual == [(at("03-01"), 0.5, False), (at("03-03"), 0.8, True)]


def test_loaded_orders_are_immutable_and_survive_interruption_between_fact_writes(
    spark, tmp_path, warehouse
):
    rates.load_exchange_rates(
        warehouse,
        make_df(
            spark,
            "fx_quotes",
            make_fx_quotes("03-01", 40.0) + make_fx_quotes("03-05", 25.0),
        ),
    )
    input_dir = write_inputs(
        tmp_path / "inputs",
        subscription_events=[
            make_subscription_event("s1", "03-02", "first"),
            make_subscription_event("s2", "03-06", "second"),
        ],
        gateway_events=[
            make_card_event("g1", "03-06", "first"),
            make_card_event("g2", "03-06", "second"),
        ],
        store_events=[make_store_event("a1", "03-06", "second", "income")],
    )
    orders.load_order_facts(warehouse, input_dir, 1, cutoff=at("03-03"))
    with stop_after("append", warehouse.fact_subscription_order):
        orders.load_order_facts(warehouse, input_dir, 2)
    for _ in range(2):
        orders.load_order_facts(warehouse, input_dir, 2)

    assert collect_sorted_tuples(
        warehouse.fact_subscription_order.read(), "order_id"
    ) == [("first",), ("second",)]
    columns = (
        "order_id",
        "channel",
        "load_number",
        "order_original_amt",
        "order_converted_amt",
        "product_name",
    )
    assert collect_sorted_tuples(warehouse.fact_marketing_order.read(), *columns) == [
        ("first", "subscription", 1, 10, 20.0, "weekly"),
        ("second", "card", 2, 10, 12.5, "weekly"),
        ("second", "store", 2, Decimal("2.135"), 2.14, "stickers"),
    ]


@pytest.mark.parametrize(("unversioned", "stored"), [(("is_secured",), 2), ((), 3)])
def test_report_versions_depend_on_content_and_settings_not_json_formatting(
    spark, warehouse, unversioned, stored
):
    layout = replace(warehouse.settings.card_report, unversioned=unversioned)
    # Synthetic payloads; the last is deliberately truncated.
    payloads = [
        (
            "03-01",
            '{"order_id": "o", "amount": 5, "routing": {"a": 1, "b": 2}, "is_secured": true}',
        ),
        ("03-01", '{"order_id": "o", "amount": 5, "routing": {"a": 1, "b": 2}}'),
        (
            "03-02",
            '{"routing": {"b": 2, "a": 1}, "amount": "5", "order_id": "o", "is_secured": true, "new": 1}',
        ),
        (
            "03-02",
            '{"order_id": "o", "amount": 5, "routing": {"a": 1, "b": 2}, "is_secured": false}',
        ),
        ("03-02", '{"order_id": "o", "amou'),
    ]
    for batch in (payloads[:2], payloads[2:], payloads):
        reports_df = make_df(
            spark,
            "payment_reports",
            [("shop", "card", payload, at(pulled_at)) for pulled_at, payload in batch],
        )
        payment_reports.load_reports(
            warehouse,
            payment_reports.land_reports(warehouse, reports_df, layout),
            layout,
        )
    assert warehouse.bronze_reports(layout).read().count() == stored
    (quarantined_row,) = warehouse.quarantined("card_report").read().collect()
    assert json.loads(quarantined_row.record)["broken_text"] == payloads[-1][1]


@pytest.mark.parametrize(
    "loads", [[(0, 6)], [(0, 1), (1, 3), (3, 6)], [(0, 3), (0, 6), (2, 6)]]
)
def test_touch_log_is_independent_of_batch_boundaries(spark, warehouse, loads):
    events = [
        make_touch_event("e1", "03-01 08:00", quiz="first"),
        make_touch_event("e1", "03-01 08:00", "03-01 23:00", quiz="same day"),
        make_touch_event(None, "03-01 09:00", "03-01 23:30"),
        make_touch_event("e1", "03-01 08:00", "03-02", quiz="next day"),
        make_touch_event("e2", "03-01 07:00", "03-20", quiz="late"),
        make_touch_event("e2", "03-01 07:00", "03-20", quiz="late"),
    ]
    for start, end in loads:
        touches.load_touch_log(
            warehouse, make_df(spark, "touch_events", events[start:end])
        )
    assert collect_sorted_tuples(warehouse.bronze_touch_log.read(), "quiz") == [
        ("first",),
        ("late",),
        ("same day",),
    ]
    assert warehouse.quarantined("touch_events").read().count() == 1


def test_quality_checks_detect_duplicate_keys_orphans_and_overlapping_versions(
    spark, warehouse
):
    spend_row = {"ad_sk": 7, "campaign_id": "c", "ad_spend_time": at("03-01")}
    warehouse.fact_ad_spend.append(
        make_df(spark, warehouse.fact_ad_spend.ddl, [spend_row, spend_row])
    )
    active_version = {"user_id": 1, "valid_to": OPEN_VALID_TO, "is_active": True}
    versions = [
        {**active_version, "valid_from": at(start)} for start in ("03-01", "03-02")
    ]
    warehouse.dim_user.append(make_df(spark, warehouse.dim_user.ddl, versions))
    assert collect_sorted_tuples(
        run_quality_checks(warehouse).filter("violations > 0")
    ) == [
        ("dim_user", "seamless versions", 2, 1),
        ("fact_ad_spend", "known to dim_ad", 2, 2),
        ("fact_ad_spend", "one row per key", 2, 1),
    ]
