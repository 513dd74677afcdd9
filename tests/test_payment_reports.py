"""Tests for parsing payment gateway reports. Payloads are synthetic, and some are deliberately malformed."""

import json
import time

import pytest

from martwright.plans.payment_reports import (
    BROKEN_PAYLOAD,
    deduplicate_report_versions,
    parse_report_records,
)
from martwright.settings import Settings
from tests.support.inputs import at, make_df
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_sorted_tuples

CARD, _, SUBSCRIPTION = Settings().reports


def _parse_report_payloads(spark, layout, *payloads: str):
    rows = [
        (f"{i:02}", layout.report_type, payload, at("03-01"))
        for i, payload in enumerate(payloads)
    ]
    return parse_report_records(make_df(spark, "payment_reports", rows), layout)


def test_quoted_and_unquoted_numbers_preserve_original_formatting(spark):
    numeric_literals = ["12.50", "12.5", "10.0", "10", "1E+3", "-0", "9" * 50]
    amounts = [*numeric_literals, *map(json.dumps, numeric_literals)]
    other_fields = (
        r'"order_description": "a\": 1.50, \\", "routing": {"share": [0.5, 2]}'
    )
    records_df = _parse_report_payloads(
        spark,
        CARD,
        *(f'{{{other_fields}, "amount" : {amount} }}' for amount in amounts),
    )
    versions = collect_sorted_tuples(
        deduplicate_report_versions(records_df, CARD),
        "amount",
        "order_description",
        "routing",
    )
    assert versions == [
        (amount, 'a": 1.50, \\', '{"share":[0.5,2]}')
        for amount in sorted(numeric_literals)
    ]


def test_malformed_json_is_flagged_as_broken_payload(spark):
    payloads = [
        '{"order_id":"c"},"end of document"] junk',
        '{"amount": 01.5}',
        '{"amount": 1.5, 2.5: 1}',
        '{"a": 1.}',
    ]
    assert collect_sorted_tuples(
        _parse_report_payloads(spark, CARD, *payloads), "problem"
    ) == [(BROKEN_PAYLOAD,)] * len(payloads)


def test_subscription_json_columns_encode_scalars_as_json(spark):
    order = '"id": "o", "status": null, "created_at": "", "processed_at": "", "retry_attempt": 0, "amount": 12.50'
    invoices = '{"i": {"orders": {"o": {' + order + ', "payment_details": 1.5}}}}'
    payload = (
        '{"pause": "none", "customer": "", "product": null, "invoices": '
        + invoices
        + "}"
    )
    columns = ("amount", "payment_details", "pause", "customer", "product")
    assert collect_sorted_tuples(
        _parse_report_payloads(spark, SUBSCRIPTION, payload), *columns
    ) == [("12.50", "1.5", '"none"', '""', None)]


@pytest.mark.parametrize(
    "layout", Settings().reports, ids=lambda layout: layout.report_type
)
def test_deduplication_from_raw_payloads_is_planned_within_time_limit(
    spark, data_root, layout
):
    reports_df = spark.read.parquet(str(data_root / "sf0.001/payment_reports.parquet"))
    start = time.monotonic()
    get_physical_plan(
        deduplicate_report_versions(parse_report_records(reports_df, layout), layout)
    )
    assert time.monotonic() - start < 30
