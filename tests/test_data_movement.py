"""Tests for the shuffle volume and output size of load jobs, using synthetic reports and events."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.jobs import ads, touches
from martwright.jobs.erasure import erase_deleted_users
from martwright.operators.joins import union_all
from martwright.operators.merges import merge_latest_records
from martwright.operators.picks import has_hot_key
from martwright.plans.ads import (
    AD_KEY,
    COST_LOG_COLUMNS,
    ad_spend,
    deduplicate_cost_log,
)
from martwright.plans.lookups import Mappings
from martwright.plans.marts import Marts
from martwright.queries.marketing import top_ads_per_country
from martwright.sources.scratch import materialize
from tests.support.inputs import at, make_df, write_inputs
from tests.support.plans import get_physical_plan, measure_shuffle_bytes
from tests.support.rows import assert_same_rows, collect_rows, collect_sorted_tuples


def _rows(spark, layout: str, num_rows: int, **column_exprs: str) -> DataFrame:
    """Materialize ``num_rows`` rows from SQL expressions over ``id``, leaving unspecified columns null."""
    dtypes = make_df(spark, layout, []).dtypes
    columns = (
        F.expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
        for name, dtype in dtypes
    )
    return materialize(spark.range(0, num_rows, 1, 2).select(*columns))


def _measure_single_shuffle_bytes(df: DataFrame, log_dir: Path) -> int:
    """Return the shuffle size in bytes of one full repartition of the DataFrame."""
    repartitioned_df = df.repartition(F.hash(*df.columns))
    return measure_shuffle_bytes(
        df.sparkSession,
        repartitioned_df.write.format("noop").mode("overwrite").save,
        log_dir,
    )


def _file_bytes(directory: str) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*"))


def _json_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]


@pytest.fixture(scope="module")
def feed_reports(spark) -> DataFrame:
    """Return three report pulls, each covering 500 ads over 4 days in 5 countries."""
    return _rows(
        spark,
        "feed_ad_reports",
        30_000,
        account_id="1",
        campaign_id="id % 100",
        campaign_name="md5(string(id % 100))",
        ad_id="id % 500",
        ad_name="sha2(string(id % 500), 256)",
        date_stop="date_add('2025-03-01', int(id DIV 500 % 4))",
        country="id DIV 2000 % 5",
        clicks="1 + id DIV 10000",
        pulled_at="date_add('2025-03-05', int(id DIV 10000))",
    )


def test_ad_report_ingestion_limits_shuffle_and_compresses_output(
    spark, tmp_path, warehouse, feed_reports
):
    platform = ads.feed_platform(warehouse)
    mappings = Mappings(make_df(spark, "ref_mappings", []))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: platform.ingest(feed_reports, mappings), tmp_path / "load"
    )
    for table in (platform.bronze, platform.latest_pulls):
        assert collect_sorted_tuples(table.read().groupBy("clicks").count()) == [
            ("3", 10_000)
        ]
    assert shuffle_bytes < 1.5 * _measure_single_shuffle_bytes(
        feed_reports, tmp_path / "once"
    )
    assert (
        _file_bytes(platform.latest_pulls.path)
        < _json_bytes(platform.latest_pulls.read()) / 4
    )


@pytest.mark.parametrize("in_ranges", [False, True])
@pytest.mark.parametrize("distinct", [False, True])
def test_both_merge_strategies_return_same_rows(spark, distinct, in_ranges):
    schema = "key string, value string, pulled_at timestamp_ntz"
    early = at("03-01")
    late = at("03-02")
    existing_df = make_df(
        spark,
        schema,
        [("a", "newer", late), ("b", "tied", early), (None, "older", early)],
    )
    incoming_rows = [
        ("a", "older", early),
        ("b", None, early),
        (None, "other", late),
        *[(None, "copy", late)] * 2,
    ]
    merged_dfs = merge_latest_records(
        existing_df,
        make_df(spark, schema, incoming_rows),
        ["key"],
        "pulled_at",
        distinct,
        in_ranges,
    )
    expected_copies = [(None, "copy")] * (1 if distinct else 2)
    assert collect_sorted_tuples(union_all(*merged_dfs), "key", "value") == [
        ("a", "newer"),
        ("b", None),
        *expected_copies,
        (None, "other"),
    ]


def test_hot_key_is_detected_only_when_it_would_overload_a_task(spark):
    df = spark.range(1_800_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS skewed")
    assert (has_hot_key(df, ["skewed"]), has_hot_key(df, ["id"])) == (True, False)


def test_erasure_does_not_shuffle_rows_of_other_users(spark, tmp_path, warehouse):
    deleted_user = {"id": 7, "deleted_at": at("03-01"), "extracted_at": at("03-01")}
    input_dir = write_inputs(tmp_path / "inputs", user_extracts=[deleted_user])
    touch_log = warehouse.bronze_touch_log
    visitor_exprs = {
        "user_id": "id % 1000",
        "member_id": "id DIV 20",
        "token": "sha2(string(id), 256)",
    }
    touches_df = _rows(
        spark,
        touch_log.ddl,
        20_000,
        event_created_at="date_add('2025-03-01', int(id % 3))",
        **visitor_exprs,
    )
    touch_log.append(touches_df)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: erase_deleted_users(spark, input_dir, warehouse.root),
        tmp_path / "erasure",
    )
    assert collect_sorted_tuples(touch_log.read(), "token") == collect_sorted_tuples(
        touches_df.filter("user_id <> '7' AND member_id <> '7'"), "token"
    )
    assert shuffle_bytes < 0.1 * _measure_single_shuffle_bytes(
        touches_df, tmp_path / "once"
    )


def test_touch_log_load_shuffles_only_duplicate_events(spark, tmp_path, warehouse):
    arrival_expr = "date_add('2025-03-01', int(id DIV 5000))"
    events_df = _rows(
        spark,
        "touch_events",
        20_200,
        event_id="sha2(string(id % 20000), 512)",
        event_created_at=arrival_expr,
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: touches.load_touch_log(warehouse, events_df), tmp_path / "load"
    )
    daily_counts_df = (
        warehouse.bronze_touch_log.read().groupBy("event_created_at").count()
    )
    assert collect_sorted_tuples(daily_counts_df) == [
        (at(f"03-0{day}"), 5000) for day in (1, 2, 3, 4)
    ]
    assert shuffle_bytes < 0.5 * _measure_single_shuffle_bytes(
        events_df, tmp_path / "once"
    )


def test_unordered_events_are_written_as_one_file_per_day(spark, warehouse):
    arrival_expr = "date_add('2025-03-01', int(id % 20))"
    events_df = _rows(
        spark, "touch_events", 2000, event_id="id", event_created_at=arrival_expr
    )
    touches.load_touch_log(warehouse, events_df.repartition(8, "event_id"))
    assert (
        collect_sorted_tuples(warehouse.bronze_touch_log.file_counts(), "files")
        == [(1,)] * 20
    )


@pytest.fixture
def ad_inputs(tmp_path, feed_reports) -> str:
    return write_inputs(
        tmp_path / "inputs", feed_ad_reports=feed_reports.toArrow().to_pylist()
    )


def test_cost_log_is_deduplicated_in_one_small_shuffle(
    spark, tmp_path, warehouse, feed_reports, ad_inputs
):
    marts = Marts.of(spark, ad_inputs)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: warehouse.cost_log.rebuild(marts.cost_log()),
        tmp_path / "rebuild",
    )
    assert collect_sorted_tuples(
        warehouse.cost_log.read().groupBy("clicks").count()
    ) == [("3", 10_000)]
    assert shuffle_bytes < 0.5 * _measure_single_shuffle_bytes(
        feed_reports, tmp_path / "once"
    )


def test_landing_files_are_compressed(spark, warehouse, feed_reports):
    platform = ads.feed_platform(warehouse)
    platform.land(feed_reports, Mappings(make_df(spark, "ref_mappings", [])))
    assert platform.landed().count() == 30_000
    assert _file_bytes(platform.landing_path) < _json_bytes(platform.landed()) / 3


def test_ad_ranking_shuffles_less_than_a_full_repartition(
    spark, tmp_path, feed_reports, ad_inputs
):
    ranked_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: ranked_rows.extend(top_ads_per_country(spark, ad_inputs).collect()),
        tmp_path / "ranking",
    )
    assert sorted((row.ad_rank, row.clicks) for row in ranked_rows) == sorted(
        [(rank, 6) for rank in range(1, 6)] * 10
    )
    assert shuffle_bytes < _measure_single_shuffle_bytes(
        feed_reports, tmp_path / "once"
    )


def test_ad_reports_are_not_sorted_in_scan_stage(spark, ad_inputs):
    """An input split of compressed reports holds more rows than a task can sort without spilling."""
    _, pre_shuffle_plan = get_physical_plan(
        Marts.of(spark, ad_inputs).cost_log()
    ).split("REPARTITION_BY_COL")
    assert not re.search(r"Sort \[.*ad_id", pre_shuffle_plan)


@pytest.mark.parametrize("gather_by", [(), AD_KEY])
def test_both_deduplication_strategies_preserve_names_and_metrics_per_row(
    spark, warehouse, gather_by
):
    report = dict.fromkeys(COST_LOG_COLUMNS) | {
        "event_time": "2025-03-01",
        "ad_id": "1",
        "campaign_id": "2",
    }
    # The malformed metric values are synthetic.
    latest = [
        report | {"ad_name": "renamed", "clicks": "1,5", "spend": "%"},
        report | {"ad_name": "renamed", "clicks": "1", "spend": "5,%"},
        report
        | {"ad_name": "renamed", "clicks": "1", "spend": "5,%", "currency": "EUR"},
        report | {"adset_name": "renamed", "clicks": ""},
        report | {"ad_id": None, "ad_name": "renamed"},
    ]
    never_restated = [
        report | {"country_code": "US", "ad_name": "first"},
        dict.fromkeys(COST_LOG_COLUMNS),
    ]
    superseded = [
        report | {"ad_name": "first", "clicks": "9"},
        report | {"ad_id": None, "ad_name": "forgotten"},
    ]
    pulls = [row | {"pulled_at": at("03-02")} for row in never_restated + superseded]
    pulls += [row | {"pulled_at": at("03-03")} for row in latest * 2]
    cost_log_df = make_df(
        spark, f"{warehouse.cost_log.ddl}, pulled_at timestamp_ntz", pulls
    )
    assert_same_rows(
        collect_rows(deduplicate_cost_log(cost_log_df, gather_by)),
        latest + never_restated,
    )


def test_ad_spend_shuffles_only_rows_with_duplicate_keys(spark, tmp_path, warehouse):
    report_exprs = {
        "event_time": "'2025-03-01'",
        "campaign_id": "1",
        "ad_id": "sha2(string(id % 20000), 512)",
    }
    cost_log_df = _rows(
        spark, warehouse.cost_log.ddl, 20_200, spend="1 + id DIV 20000", **report_exprs
    )
    spend_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: spend_rows.extend(ad_spend(cost_log_df).collect()),
        tmp_path / "spend",
    )
    assert sorted(row.spend_amt for row in spend_rows) == [1] * 19_800 + [2] * 200
    assert shuffle_bytes < 0.5 * _measure_single_shuffle_bytes(
        cost_log_df, tmp_path / "once"
    )
