"""Tests for warehouse maintenance: incremental loads, repeated pulls, compaction and erasure."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.cli import main
from martwright.jobs import ads, payment_reports, touches
from martwright.jobs.erasure import erase_deleted_users
from martwright.jobs.refresh import refresh_warehouse
from martwright.jobs.warehouse import Warehouse
from martwright.plans.lookups import Mappings
from martwright.reports.recurring_revenue import (
    MOVEMENT_TYPES,
    compute_weekly_mrr_movements,
)
from martwright.sources.tables import Table
from tests.support.faults import stop_while_overwriting
from tests.support.inputs import (
    at,
    make_card_event,
    make_df,
    make_fx_quotes,
    make_touch_event,
    write_inputs,
)
from tests.support.plans import measure_shuffle_bytes
from tests.support.rows import collect_rows, collect_sorted_tuples


def _list_part_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def _fill(table: Table, num_rows: int, **column_exprs: str) -> None:
    """Append ``num_rows`` rows, computing the given columns from SQL expressions over ``id`` and leaving the rest null."""
    columns = (
        F.expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
        for name, dtype in table.read().dtypes
    )
    table.append(table.spark.range(num_rows).select(*columns))


def test_incremental_load_shuffle_size_does_not_grow_with_table_size(spark, tmp_path):
    events_df = make_df(
        spark,
        "touch_events",
        [make_touch_event(str(event_id), "04-01") for event_id in range(-100, 100)],
    )
    shuffle_bytes = []
    for existing_count in (5000, 100_000):
        warehouse = Warehouse(spark, str(tmp_path / str(existing_count)))
        _fill(
            warehouse.bronze_touch_log,
            existing_count,
            event_id="id",
            fingerprint="id",
            event_created_at="'2025-03-01'",
        )
        _fill(
            warehouse.quarantined("touch_events"),
            existing_count,
            record="md5(string(id))",
        )
        log_path = tmp_path / f"log-{existing_count}"
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, lambda: touches.load_touch_log(warehouse, events_df), log_path
            )
        )
        assert warehouse.bronze_touch_log.read().count() == existing_count + 100
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


def test_incremental_run_reuses_stored_fx_rates_and_processes_only_newly_extracted_users(
    spark, tmp_path, warehouse
):
    initial_extracts = [
        {
            "id": user_id,
            "name": "old",
            "updated_at": at("01-01"),
            "extracted_at": at("01-01"),
        }
        for user_id in (1, 2)
    ]
    late_extract = {
        "id": 2,
        "name": "late",
        "updated_at": at("01-02"),
        "extracted_at": at("03-11"),
    }
    initial_inputs = write_inputs(
        tmp_path / "first",
        fx_quotes=make_fx_quotes("03-01", 40.0),
        user_extracts=initial_extracts,
    )
    incremental_inputs = write_inputs(
        tmp_path / "second",
        gateway_events=[make_card_event("g", "03-11", "o")],
        user_extracts=[late_extract],
    )
    refresh_warehouse(spark, initial_inputs, warehouse.root, at("03-10"))
    refresh_warehouse(spark, incremental_inputs, warehouse.root, at("03-12"))
    assert collect_sorted_tuples(
        warehouse.fact_marketing_order.read(), "order_converted_amt"
    ) == [(20.0,)]
    assert collect_sorted_tuples(warehouse.current_users.read(), "user_id") == [(2,)]
    assert collect_sorted_tuples(
        warehouse.dim_user.read().filter("is_active"), "user_id", "user_name"
    ) == [(1, "old"), (2, "late")]


def test_pull_replaces_only_matching_campaign_in_landing_partition(spark, warehouse):
    platform = ads.feed_platform(warehouse)
    mappings = Mappings(make_df(spark, "ref_mappings", []))

    def ingest_pull(pulled_at: str, *campaign_ids: str | None) -> None:
        base_row = {
            "account_id": "1",
            "date_stop": "2025-03-01",
            "pulled_at": at(pulled_at),
        }
        reports_df = make_df(
            spark,
            "feed_ad_reports",
            [{**base_row, "campaign_id": campaign_id} for campaign_id in campaign_ids],
        )
        platform.ingest(reports_df, mappings)

    ingest_pull("03-01", "", "", None, None, None)
    with stop_while_overwriting(platform.latest_pulls):
        ingest_pull("03-20", None, None)
    ingest_pull("03-20", None, None)
    landed_rows = collect_sorted_tuples(
        platform.latest_pulls.read(), "campaign_id", "pulled_at"
    )
    assert landed_rows == [("", at("03-01"))] * 2 + [(None, at("03-20"))] * 2


def test_bronze_load_reads_only_partitions_for_reported_days(spark, warehouse):
    platform = ads.feed_platform(warehouse)
    mappings = Mappings(make_df(spark, "ref_mappings", []))
    rows = [
        {"account_id": "1", "date_stop": f"2025-{day}", "pulled_at": at(day)}
        for day in ("03-01", "03-02")
    ]
    platform.land(make_df(spark, "feed_ad_reports", rows), mappings)
    (other_day_file,) = Path(platform.landing_path).rglob("day=01/part-*")
    other_day_file.write_text("made unreadable for the test")
    platform.load(
        platform.days_reported(make_df(spark, "feed_ad_reports", rows[1:]), mappings),
        at("03-02"),
        None,
    )
    assert collect_sorted_tuples(platform.bronze.read(), "date_stop") == [
        (at("03-02"),)
    ]


def test_merchant_reports_are_replaced_only_by_same_day_records(spark, warehouse):
    report_config = warehouse.settings.apm_report
    # Synthetic payloads; the last one is intentionally truncated.
    pulls = [
        ("north", "03-01 08:00", "{}"),
        ("south", "03-01 08:00", "{}"),
        ("north", "03-01 09:00", "{}"),
    ]
    pulls += [("north", "03-02 08:00", "{}"), ("south", "03-01 09:00", "{")]
    for batch in (pulls[:2], pulls[2:]):
        reports_df = make_df(
            spark,
            "payment_reports",
            [
                (merchant, "apm", payload, at(pulled_at))
                for merchant, pulled_at, payload in batch
            ],
        )
        payment_reports.ingest_reports(warehouse, reports_df, report_config)
    landed_rows = collect_sorted_tuples(
        warehouse.latest_reports(report_config).read(), "merchant", "pulled_at"
    )
    assert landed_rows == sorted(
        (merchant, at(pulled_at)) for merchant, pulled_at, _ in pulls[1:4]
    )


@pytest.mark.parametrize("files_wanted", [1, 2])
def test_compaction_preserves_rows_after_interruption_and_is_idempotent(
    warehouse, files_wanted
):
    fact_table = warehouse.fact_user_log
    for batch_id in range(4):
        time_expr = (
            "timestampadd(SECOND, pmod(hash(id), 86400), TIMESTAMP_NTZ '2025-03-01')"
        )
        _fill(
            fact_table,
            2000,
            event_time=time_expr,
            event_id=f"md5(concat(id, '-{batch_id}'))",
        )
    target_bytes = (
        sum(file.stat().st_size for file in _list_part_files(fact_table))
        // files_wanted
        + 1
    )
    _fill(fact_table, 1, event_time="'2025-03-02'")
    expected_rows = collect_sorted_tuples(fact_table.read())
    unaffected_files = {
        file for file in _list_part_files(fact_table) if "03-02" in file.parent.name
    }

    with stop_while_overwriting(fact_table):
        fact_table.compact(target_bytes)
    main(
        [
            "compact",
            "fact_user_log",
            "--warehouse",
            warehouse.root,
            "--target-bytes",
            str(target_bytes),
        ]
    )
    assert collect_sorted_tuples(fact_table.read()) == expected_rows
    event_times_per_file = [
        pq.ParquetFile(file).read()["event_time"].to_pylist()
        for file in _list_part_files(fact_table) - unaffected_files
    ]
    assert len(list(filter(None, event_times_per_file))) == files_wanted
    assert all(
        event_times == sorted(event_times) for event_times in event_times_per_file
    )

    files = _list_part_files(fact_table)
    assert fact_table.compact(target_bytes) == set()
    assert _list_part_files(fact_table) == files >= unaffected_files


def test_interrupted_erasure_resumes_and_removes_user_from_all_files(
    spark, tmp_path, warehouse
):
    deleted_users = [
        {"id": member_id, "deleted_at": at("03-01"), "extracted_at": at("03-01")}
        for member_id in (70707, 2)
    ]
    restored_user = {"id": 2, "extracted_at": at("03-02")}
    id_pairs = [("web-70707", 70707), ("shared", 70707), ("shared", 2)]
    id_map = [{"id": web_id, "member_id": member_id} for web_id, member_id in id_pairs]
    inputs = write_inputs(
        tmp_path / "inputs",
        user_extracts=[*deleted_users, restored_user],
        user_id_map=id_map,
    )
    user_id_expr = "array('70707', 'web-70707', 'shared', '2', NULL)[id]"
    date_expr = "date_add('2025-03-01', int(id DIV 2))"
    _fill(warehouse.fact_user_log, 5, user_id=user_id_expr, event_time=date_expr)
    _fill(warehouse.fact_marketing_order, 5, user_id=user_id_expr, order_id="id")
    _fill(
        warehouse.bronze_touch_log,
        5,
        user_id=user_id_expr,
        member_id=user_id_expr,
        event_created_at="'2025-03-01'",
    )
    warehouse.fact_user_log.rewrite(["2025-03-01"], lambda df: df)

    with stop_while_overwriting(warehouse.bronze_touch_log):
        erase_deleted_users(spark, inputs, warehouse.root)
    main(["erase", "--inputs", inputs, "--warehouse", warehouse.root])
    for table in (warehouse.fact_user_log, warehouse.bronze_touch_log):
        assert collect_sorted_tuples(table.read(), "user_id") == [
            ("2",),
            ("shared",),
            (None,),
        ]
    assert collect_sorted_tuples(warehouse.fact_marketing_order.read(), "user_id") == [
        ("2",),
        ("shared",),
        *[(None,)] * 3,
    ]
    for file in Path(warehouse.root).rglob("part-*"):
        assert "70707" not in str(pq.ParquetFile(file).read().to_pylist())


def test_weekly_mrr_covers_all_movement_types_and_reconciles(spark):
    schema = """
        subscription_id string, order_id string, order_status string, order_created_at timestamp_ntz,
        order_converted_amt double, period_days int
    """
    # 3 March is a Monday, so the first payment is exactly one billing period old when its week ends.
    payments = [
        ("03-03", 7.0, 7),
        ("03-12", 14.0, 7),
        ("03-19", 0.01, 12),
        ("04-16", 30.0, 30),
    ]
    orders_df = make_df(
        spark,
        schema,
        [
            ("s", day, "approved", at(day), usd, period_days)
            for day, usd, period_days in payments
        ],
    )
    weeks = sorted(
        collect_rows(compute_weekly_mrr_movements(orders_df)),
        key=lambda week: week["week_start"],
    )
    expected = [
        {"new": 30},
        {"expanded": 30},
        {"contracted": -59.97},
        {},
        {"churned": -0.03},
        {},
        {"returning": 30},
    ]
    for week, movements in zip(weeks, expected, strict=True):
        assert {
            name: float(week[f"{name}_usd"])
            for name in MOVEMENT_TYPES
            if week[f"{name}_subscriptions"]
        } == movements
        assert week["closing_usd"] - week["opening_usd"] == sum(
            week[f"{name}_usd"] for name in MOVEMENT_TYPES
        )
    assert [week["opening_usd"] for week in weeks] == [
        0,
        *(week["closing_usd"] for week in weeks[:-1]),
    ]
