import json
import uuid

import pytest

from martwright.cli import main
from martwright.settings import Settings
from tests.support.inputs import at, make_df
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def database_url(spark) -> str:
    """Create a synthetic product database using in-memory Derby in Spark's JVM and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    rows = [
        {"id": i, "name": 'A, "b"\n', "updated_at": at(f"03-{i:02}")}
        for i in range(1, 21)
    ]
    for layout, num_rows in zip(Settings().extracts, (20, 16, 0)):
        source_df = make_df(
            spark,
            "user_extracts" if layout.table == "users" else "contact_extracts",
            rows[:num_rows],
        )
        source_df.toDF(*map(str.upper, source_df.columns)).write.jdbc(url, layout.table)
    return url


def test_extract_command_loads_changed_rows_into_bronze(
    tmp_path, warehouse, database_url
):
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(json.dumps({"url": database_url}))
    for run_time in ("2025-03-30", "2025-03-31"):
        main(
            [
                "extract",
                "--connection",
                str(connection_file),
                "--warehouse",
                warehouse.root,
                "--run-time",
                run_time,
            ]
        )
    bronze_dfs = [
        warehouse.bronze_extract(layout).read()
        for layout in warehouse.settings.extracts
    ]
    assert [df.count() for df in bronze_dfs] == [6, 2, 0]
    assert collect_sorted_tuples(bronze_dfs[0], "id", "name", "updated_at")[0] == (
        "15",
        'A, "b"\n',
        at("03-15"),
    )
