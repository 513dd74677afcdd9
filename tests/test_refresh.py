"""End-to-end tests that refresh the warehouse as a scheduler would."""

from pathlib import Path

import pytest

from martwright.cli import main
from martwright.jobs.refresh import refresh_warehouse, get_row_counts
from martwright.jobs.warehouse import Warehouse
from tests.support.awkward import EdgeCaseInputGenerator
from tests.support.checks import check_result
from tests.support.faults import stop_after
from tests.support.inputs import at, make_touch_event, write_inputs
from tests.support.rows import collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), **EdgeCaseInputGenerator(1).tables()
    )


@pytest.fixture(scope="module")
def filled(spark, inputs, tmp_path_factory) -> Warehouse:
    """Return a populated warehouse whose initial run failed in one job and was then resumed."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    with stop_after("append", warehouse.fact_user_log, "Job fact_user_log failed"):
        refresh_warehouse(spark, inputs, warehouse.root, at("05-01"))
    bronze_files = set(Path(warehouse.path("bronze")).rglob("*"))
    main(
        [
            "refresh",
            "--inputs",
            inputs,
            "--warehouse",
            warehouse.root,
            "--run-time",
            "2025-05-01",
        ]
    )
    assert set(Path(warehouse.path("bronze")).rglob("*")) == bronze_files
    return warehouse


def test_resumed_and_incremental_runs_store_each_row_once(spark, inputs, filled):
    check_result("warehouse_refresh", collect_rows(get_row_counts(filled)), inputs)
    row_counts = collect_sorted_tuples(get_row_counts(filled))
    assert (
        collect_sorted_tuples(
            get_row_counts(refresh_warehouse(spark, inputs, filled.root, at("05-30")))
        )
        == row_counts
    )


def test_lookbacks_are_relative_to_last_successful_run_unless_full_refresh(
    tmp_path, warehouse
):
    def refresh_and_get_event_ids(
        run_time: str, events: list[dict], *flags: str
    ) -> list[tuple]:
        inputs = write_inputs(tmp_path / run_time, touch_events=events)
        main(
            [
                "refresh",
                "--inputs",
                inputs,
                "--warehouse",
                warehouse.root,
                "--run-time",
                run_time,
                *flags,
            ]
        )
        return collect_sorted_tuples(warehouse.fact_user_log.read(), "event_id")

    assert refresh_and_get_event_ids(
        "2025-03-10", [make_touch_event("first", "01-01")]
    ) == [("first",)]
    events = [
        make_touch_event("backdated", "03-06"),
        make_touch_event("in outage", "03-11"),
    ]
    assert refresh_and_get_event_ids("2025-05-01", events) == [
        ("first",),
        ("in outage",),
    ]
    assert refresh_and_get_event_ids("2025-05-02", events, "--full") == [
        ("backdated",),
        ("first",),
        ("in outage",),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "campaign_daily_roas",
        "user_acquisition",
        "top_ads_per_country",
        "fx_revaluation",
    ],
)
def test_reports_from_warehouse_match_reports_from_raw_inputs(
    spark, tmp_path, inputs, filled, name
):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            name,
            "--inputs",
            inputs,
            "--warehouse",
            filled.root,
            "--output",
            output_path,
        ]
    )
    check_result(name, collect_rows(spark.read.parquet(output_path)), inputs)
