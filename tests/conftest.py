import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from martwright.jobs.warehouse import Warehouse
from martwright.queries.catalog import QUERIES
from martwright.session import build_session
from tests.support.awkward import EdgeCaseInputGenerator
from tests.support.inputs import write_inputs
from tests.support.rows import collect_rows


def pytest_addoption(parser):
    parser.addoption(
        "--inputs",
        default="awkward,sf0.01",
        help="inputs to check every query on: folders under TEST_DATA_DIR, 'empty', or 'awkward' with an optional seed",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # On inputs this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, tmp_path_factory):
    """Run the selected query cases in a background thread pool, each in its own Spark session.

    On small inputs, running one test at a time leaves most cores idle.
    """

    @cache
    def prepare_input_dir(dataset: str) -> str:
        if dataset == "empty":
            return write_inputs(tmp_path_factory.mktemp(dataset))
        if dataset.startswith("awkward"):
            seed = int(dataset.removeprefix("awkward") or 0)
            return write_inputs(
                tmp_path_factory.mktemp(dataset),
                **EdgeCaseInputGenerator(seed).tables()
            )
        return str(request.getfixturevalue("data_root") / dataset)

    def run_query(name: str, input_dir: str) -> tuple:
        result = QUERIES[name](spark.newSession(), input_dir)
        return input_dir, result.schema, collect_rows(result)

    items = (
        item
        for item in request.session.items
        if item.originalname == "test_query_returns_the_expected_rows"
    )
    cases = [
        (item.callspec.params["inputs"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(run_query, name, prepare_input_dir(dataset))
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)
