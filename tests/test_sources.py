import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators.merges import upsert_by_key
from martwright.settings import Lookback, Settings
from martwright.sources import landing
from martwright.sources.files import fits_broadcast
from martwright.sources.keyed_tables import KeyedTable
from martwright.sources.scratch import materialize, make_scratch_folder
from martwright.sources.tables import Table, partition_by_day
from tests.support.faults import stop_while_overwriting
from tests.support.inputs import make_df
from tests.support.rows import collect_sorted_tuples

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
TABLE_SCHEMA = "dated date, key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path / "a table"),
        TABLE_SCHEMA,
        partition_by_day("dated", "day"),
        ["value"],
    )
    table.append(
        make_df(
            spark, TABLE_SCHEMA, [(FIRST, "a", 1), (SECOND, "b", 9), (SECOND, "c", 2)]
        )
    )
    return table


def _upsert_by_key(stored, batch):
    return upsert_by_key(stored, batch, ["dated", "key"])


def _list_part_files(directory: Path, suffix: str) -> list[Path]:
    return sorted(directory.rglob(f"part-*{suffix}"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(
        spark, str(tmp_path / "missing"), TABLE_SCHEMA, partition_by_day("dated", "day")
    )
    for df in (
        missing_table.read(),
        missing_table.read([str(FIRST)]),
        missing_table.read_days(FIRST),
    ):
        assert (df.columns, df.count()) == (missing_table.columns, 0)


def test_table_writes_sorted_plain_parquet_files(table):
    (file,) = _list_part_files(Path(table.path, f"day={SECOND}"), ".parquet")
    assert pq.ParquetFile(file).read().column("value").to_pylist() == [2, 9]


def test_upsert_does_not_read_or_write_unaffected_partitions(spark, table):
    (unaffected_file,) = _list_part_files(Path(table.path, f"day={FIRST}"), ".parquet")
    unaffected_file.write_text("made unreadable for the test")
    table.upsert(
        make_df(spark, TABLE_SCHEMA, [(SECOND, "b", 5), (THIRD, "d", 5)]),
        _upsert_by_key,
    )
    assert collect_sorted_tuples(table.read_days(SECOND)) == [
        (SECOND, "b", 5),
        (SECOND, "c", 2),
        (THIRD, "d", 5),
    ]
    assert unaffected_file.read_text() == "made unreadable for the test"


def test_next_write_recovers_interrupted_upsert(spark, table):
    with stop_while_overwriting(table):
        table.upsert(make_df(spark, TABLE_SCHEMA, [(SECOND, "b", 5)]), _upsert_by_key)
    table.upsert(make_df(spark, TABLE_SCHEMA, [(THIRD, "d", 5)]), _upsert_by_key)
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 5),
        ("c", 2),
        ("d", 5),
    ]


def test_append_ignores_committed_task_output_from_killed_append(spark, table):
    (file,) = _list_part_files(Path(table.path, f"day={FIRST}"), ".parquet")
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_1_0001_m_000000", f"day={FIRST}"
    )
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-left-behind.parquet").write_bytes(file.read_bytes())
    table.append(make_df(spark, TABLE_SCHEMA, [(THIRD, "d", 5)]))
    assert collect_sorted_tuples(table.read(), "key") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_append_completes_partially_stored_first_occurrence_and_skips_later_ones(
    spark, table
):
    batch = make_df(
        spark,
        TABLE_SCHEMA,
        [(FIRST, "a", 1), (FIRST, "a", 2), (THIRD, "b", 3), (THIRD, "d", 4)],
    )
    table.append_sightings(batch, ["key"], "dated", ["value"], staged=batch)
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("a", 1),
        ("a", 2),
        ("b", 9),
        ("c", 2),
        ("d", 4),
    ]


def test_keyed_table_keeps_latest_rows_per_key_with_bounded_partition_count(
    spark, tmp_path
):
    schema, expected = "key string, value int", {}
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), schema, "key", recent_batches=2
    )
    for batch_id, batch in enumerate(
        [{"a": [1, 2], None: [1]}, {"a": [3]}, {}, {"b": [4]}, {"a": [5, 6]}]
    ):
        batch_df = make_df(
            spark,
            schema,
            [(key, value) for key, values in batch.items() for value in values],
        )
        keyed_table.upsert(batch_df, batch_id)
        keyed_table.upsert(batch_df, batch_id)
        expected.update(batch)
        assert (
            dict(
                keyed_table.read()
                .groupBy("key")
                .agg(F.sort_array(F.collect_list("value")))
                .collect()
            )
            == expected
        )
    assert len(list((tmp_path / "keyed").glob("part=*"))) == 3


def test_rewrite_can_empty_partition(table):
    table.rewrite(
        [str(FIRST), str(SECOND)],
        lambda stored: stored.filter("key = 'c'"),
        may_empty=True,
    )
    assert collect_sorted_tuples(table.read()) == [(SECOND, "c", 2)]


def test_landing_write_overwrites_only_matching_day_partition(spark, tmp_path):
    landing.write_json_days(
        make_df(spark, TABLE_SCHEMA, [(FIRST, "", 1), (SECOND, "old", 1)]),
        str(tmp_path),
        "dated",
    )
    landing.write_json_days(
        make_df(spark, TABLE_SCHEMA, [(SECOND, 'a\n\n"', None)] * 2),
        str(tmp_path),
        "dated",
    )
    second_day_rows = [(SECOND, 'a\n\n"', None)] * 2
    assert collect_sorted_tuples(
        landing.read_json_day_partitions(spark, str(tmp_path), TABLE_SCHEMA)
    ) == [(FIRST, "", 1), *second_day_rows]

    (file,) = _list_part_files(tmp_path / "year=2025" / "month=03" / "day=01", ".json")
    assert file.read_text().endswith("}\n\n")
    file.write_text("made unreadable for the test")
    assert (
        collect_sorted_tuples(
            landing.read_json_day_partitions(
                spark, str(tmp_path), TABLE_SCHEMA, [str(SECOND)]
            )
        )
        == second_day_rows
    )


def test_reads_multiline_json_records(spark, tmp_path):
    records = [{"key": "a", "value": 1, "unknown": {"b": 2}}, {"key": "b"}]
    (tmp_path / "records.json").write_text(
        "\n\n".join(json.dumps(record, indent=2) for record in records)
    )
    records_df = landing.read_json_records(
        spark, str(tmp_path), "key string, value int"
    )
    assert collect_sorted_tuples(records_df) == [("a", 1), ("b", None)]


_csv_text = st.none() | st.text(' ,"\\\r\n\t#é🌙\ufeff\x00', max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_csv_text, _csv_text), min_size=60, max_size=80))
@example([("NULL", '""'), ('\\"', "\r\n"), (None, None), ("", " ")])
def test_csv_round_trips_arbitrary_text(spark, values):
    csv_dir = make_scratch_folder(spark, "csv")
    schema = "number int, left string, right string"
    landing.write_csv(
        make_df(spark, schema, [(index, *pair) for index, pair in enumerate(values)]),
        csv_dir,
    )
    expected = [
        (index, left or None, right or None)
        for index, (left, right) in enumerate(values)
    ]
    assert collect_sorted_tuples(landing.read_csv(spark, csv_dir, schema)) == expected


def test_write_csv_limits_rows_per_file(spark, tmp_path):
    landing.write_csv(spark.range(0, 5, 1, 1), str(tmp_path), rows_per_file=2)
    assert [file.read_text() for file in _list_part_files(tmp_path, ".csv")] == [
        '"0"\n"1"\n',
        '"2"\n"3"\n',
        '"4"\n',
    ]


def test_only_dataframes_backed_by_small_files_are_broadcast(spark, table):
    assert fits_broadcast(table.read())
    assert not fits_broadcast(table.read(), limit=100)
    assert not fits_broadcast(spark.range(1))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_make_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(mock_spark, "rows")


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        '{"lookbacks": {"ads": {"start": "2025-03-01"}}, "card_report": {"unversioned": ["mid"]}}'
    )
    loaded = Settings.from_file(str(path))
    assert loaded.lookbacks.ads.first_day(THIRD) == FIRST
    assert loaded.lookbacks.touch_log == Lookback(3)
    assert "is_secured" in loaded.card_report.versioned

    path.write_text('{"lookbacks": {"adds": {}}}')
    with pytest.raises(ValueError, match="adds"):
        Settings.from_file(str(path))
