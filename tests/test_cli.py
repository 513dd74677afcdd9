from datetime import datetime
from pathlib import Path
from tempfile import mkdtemp

import pytest

from martwright.cli import main
from martwright.queries.catalog import QUERIES
from martwright.streaming.inbox import Inbox
from martwright.streaming.touches import live_events_table
from tests.support.inputs import make_df, make_touch_event, write_inputs


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert "None" not in descriptions.values()


def test_stream_command_processes_backlog_in_micro_batches(spark, tmp_path, warehouse):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    for event_id in ("first", "second"):
        inbox.deliver(
            "touch_events",
            make_df(spark, "touch_events", [make_touch_event(event_id, "03-01")]),
        )
    main(
        [
            "stream",
            "touch_events",
            "--inbox",
            inbox.folder,
            "--warehouse",
            warehouse.root,
            "--files-per-batch",
            "1",
        ]
    )
    assert live_events_table(warehouse).read().count() == 2
    assert Path(warehouse.path("progress/touch_events/commits/1")).exists()


def test_query_command_applies_as_of_run_times_and_settings(spark, tmp_path):
    day = datetime(2031, 7, 1)
    input_folder = write_inputs(
        tmp_path / "inputs",
        user_extracts=[{"id": 1, "updated_at": day, "extracted_at": day}],
    )
    (tmp_path / "short.json").write_text('{"lookbacks": {"users": {"days": 2}}}')

    def run_query(name: str, *options: str):
        output_path = mkdtemp(dir=tmp_path) + "/result"
        main(
            ["query", name, "--inputs", input_folder, "--output", output_path, *options]
        )
        return spark.read.parquet(output_path)

    assert run_query("changed_users_lookback", "--as-of", "2031-07-10").count() == 1
    assert run_query(
        "changed_users_lookback",
        "--as-of",
        "2031-07-10",
        "--settings",
        f"{tmp_path}/short.json",
    ).isEmpty()
    assert run_query(
        "dim_user", "--run-times", "2031-06-30", "2031-07-02"
    ).first().valid_from == datetime(2031, 7, 2)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query dim_ad --inputs raw --warehouse stored", "takes no --warehouse"),
        ("query revenue_cube --inputs raw --as-of 2025-03-01", "takes no --as-of"),
        ("stream orders --inbox arriving --warehouse stored", "needs --inputs"),
    ],
)
def test_unsupported_or_missing_options_exit_with_error_message(command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(command.split())
