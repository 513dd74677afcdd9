"""Tests for business rules, using synthetic data and hand-calculated expected results."""

from decimal import Decimal

import pytest

from martwright.plans.marts import Marts
from martwright.reports import attribution, journeys, spend
from tests.support.inputs import (
    at,
    make_df,
    make_fx_quotes,
    make_touch_event,
    write_inputs,
)
from tests.support.rows import collect_sorted_tuples

ORDERS_SCHEMA = """
    channel string, order_id string, order_status string, order_created_at timestamp_ntz, user_id string,
    order_converted_amt double
"""
VISITS_SCHEMA = """
    user_id string, event_time timestamp_ntz, media_source string, event_name string, app_name string,
    event_id string, campaign_id string, ad_id string
"""


def _make_mapping_rows(*entries: tuple) -> list[dict]:
    return [
        dict(zip(("entry_id", "kind", "term", "meaning"), (entry_id, *entry)))
        for entry_id, entry in enumerate(entries)
    ]


def test_ad_spend_sums_campaign_rows_and_excludes_ads_without_campaign(spark, tmp_path):
    base_row = {
        "account_id": "1",
        "date_stop": "2025-03-01",
        "pulled_at": at("03-02"),
        "account_currency": "USD",
    }
    reports = [
        {
            **base_row,
            "campaign_id": "c",
            "ad_id": "None",
            "adset_id": "s",
            "spend": "2",
        },
        {
            **base_row,
            "campaign_id": "c",
            "ad_id": "None",
            "adset_id": "s",
            "spend": "2",
        },
        {**base_row, "campaign_id": "c", "spend": "3"},
        {**base_row, "campaign_id": "c", "spend": "50", "pulled_at": at("03-01")},
        {**base_row, "campaign_id": "c", "spend": "4", "account_currency": "EUR"},
        {
            **base_row,
            "campaign_id": "nan",
            "ad_id": "a",
            "adset_id": "s",
            "ad_name": "Clip.MP4",
            "spend": "9",
        },
    ]
    marts = Marts.of(spark, write_inputs(tmp_path, feed_ad_reports=reports))
    assert collect_sorted_tuples(
        marts.ad_spend(), "ad_id", "currency_iso_code", "spend_amt"
    ) == [(None, "USD", 5)]
    ad_rows = collect_sorted_tuples(
        marts.unique_ads(), "ad_id", "campaign_id", "adset_id", "ad_media_type"
    )
    assert ad_rows == [("a", None, "s", "Video"), (None, "c", None, "Static")]


def test_classified_touches_keep_paid_traffic_ids_and_map_browsers_to_members(
    spark, tmp_path
):
    tracking_ids = {"campaign_id": "c", "ad_id": "a"}
    input_dir = write_inputs(
        tmp_path,
        ref_mappings=_make_mapping_rows(
            ("paid_source", "feed", "true"), ("paid_source", "google", "true")
        ),
        user_id_map=[
            {"id": "known", "member_id": 10},
            {"id": "known", "member_id": 9},
            {"id": "pending"},
        ],
        touch_events=[
            make_touch_event(
                "1",
                "03-01",
                media_source="feed",
                user_id="known",
                member_id="7",
                **tracking_ids,
            ),
            make_touch_event(
                "2",
                "03-01",
                media_source="google",
                user_id="pending",
                member_id="7",
                **tracking_ids,
            ),
            make_touch_event(
                "3",
                "03-01",
                media_source="organic",
                seo_channel="search",
                user_id="new",
                member_id="7",
                **tracking_ids,
            ),
            make_touch_event(
                "4", "03-01", media_source="", user_id="new", **tracking_ids
            ),
        ],
    )
    classified_df = Marts.of(spark, input_dir).classified_touches()
    assert collect_sorted_tuples(
        classified_df, "event_id", "user_id", "media_source", "campaign_id", "ad_id"
    ) == [
        ("1", "9", "feed", "c", "a"),
        ("2", None, "google", "c", None),
        ("3", "7", "SEO", None, None),
        ("4", "new", "organic", None, "a"),
    ]


def test_daily_fx_rate_is_booked_only_at_midnight_but_remains_effective(
    spark, tmp_path
):
    later_quotes = [
        {**quote, "exchangedate": "05.03.2025"}
        for quote in make_fx_quotes("03-05", 25.0)
    ]
    rates = Marts.of(
        spark,
        write_inputs(tmp_path, fx_quotes=make_fx_quotes("03-01", 40.0) + later_quotes),
    ).rates
    timestamps = [
        at("02-28"),
        at("03-01"),
        at("03-01 00:00:01"),
        at("03-04"),
        at("04-01"),
        None,
    ]
    payments_df = make_df(
        spark,
        "time timestamp_ntz, currency string, amount int",
        [(ts, "EUR", 10) for ts in timestamps],
    )
    booked_df = rates.with_dollars(payments_df, "amount", "currency", "time", "usd")
    rows = collect_sorted_tuples(
        rates.with_rate_in_force(booked_df, "currency", "time"), "time", "usd", "rate"
    )
    assert [usd for _, usd, _ in rows] == [12.5, 20.0, 12.5, 12.5, 12.5, 12.5]
    assert [rate for _, _, rate in rows] == [None, 0.5, 0.5, 0.5, 0.8, None]


def test_order_is_attributed_to_visits_in_inclusive_30_day_window(spark):
    time_by_source = {
        "too early": "02-28 23:59:59",
        "first": "03-01",
        "middle": "03-24",
        "last": "03-31",
        "late": "04-01",
    }
    visits_df = make_df(
        spark,
        VISITS_SCHEMA,
        [("u", at(time), source) for source, time in time_by_source.items()],
    )
    orders_df = make_df(
        spark, ORDERS_SCHEMA, [("card", "o", "approved", at("03-31"), "u", 90.0)]
    )
    assert collect_sorted_tuples(
        attribution.attribute_last_touch(orders_df, visits_df), "media_source"
    ) == [("last",)]

    attributed_df = attribution.attribute_multi_touch(orders_df, visits_df)
    revenue_by_source = {source: usd for source, _, _, *usd in attributed_df.collect()}
    usd_per_weight = 90 / (0.5 ** (30 / 7) + 0.5 + 1)
    assert revenue_by_source == {
        "first": pytest.approx([30, usd_per_weight * 0.5 ** (30 / 7), 36]),
        "middle": pytest.approx([30, usd_per_weight * 0.5, 18]),
        "last": pytest.approx([30, usd_per_weight, 36]),
    }


def test_multi_touch_fully_attributes_user_with_billions_of_order_visit_pairs(spark):
    time_expr = "timestampadd(SECOND, id * 20, TIMESTAMP_NTZ '2025-03-01')"
    label_cols = ("event_name", "app_name", "event_id", "campaign_id", "ad_id")
    visits_df = spark.range(150_000).selectExpr(
        "'u' AS user_id",
        f"{time_expr} AS event_time",
        "string(id % 3) AS media_source",
        *(f"'' AS {name}" for name in label_cols),
    )
    orders_df = spark.range(0, 150_000, 3).selectExpr(
        "'card' AS channel",
        "string(id) AS order_id",
        "'approved' AS order_status",
        f"{time_expr} AS order_created_at",
        "'u' AS user_id",
        "2d AS order_converted_amt",
    )
    totals = (
        attribution.attribute_multi_touch(orders_df, visits_df).groupBy().sum().first()
    )
    assert list(totals) == pytest.approx([50_000, 100_000, 100_000, 100_000], rel=1e-9)


def test_gap_of_exactly_30_minutes_continues_session(spark):
    source_by_time = {
        "03-01 23:45": "a",
        "03-02 00:15": "b",
        "03-02 00:16": "a",
        "03-02 00:46:01": "b",
    }
    visits_df = make_df(
        spark,
        VISITS_SCHEMA,
        [("u", at(time), source) for time, source in source_by_time.items()],
    )
    columns = ("session_number", "touches", "entry_source", "distinct_sources")
    assert collect_sorted_tuples(journeys.build_sessions(visits_df), *columns) == [
        (1, 3, "a", 2),
        (2, 1, "b", 1),
    ]


def test_spend_exactly_at_anomaly_threshold_is_not_flagged(spark):
    last_day_spend = {
        "on top": "9",
        "spike": "9.0000000001",
        "on bottom": "1",
        "drop": "0.9999999999",
    }
    rows = [
        (campaign, "USD", at(f"03-0{day}"), Decimal(amount if day == 5 else 3))
        for campaign, amount in last_day_spend.items()
        for day in range(1, 6)
    ]
    schema = "campaign_id string, currency_iso_code string, ad_spend_time timestamp_ntz, spend_amt decimal(28,10)"
    anomalies = collect_sorted_tuples(
        spend.detect_spend_anomalies(make_df(spark, schema, rows)),
        "campaign_id",
        "direction",
    )
    assert anomalies == [("drop", "drop"), ("spike", "spike")]
