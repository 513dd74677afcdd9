"""Default backfill schedule and temporary warehouse helpers for the built-in queries."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import within
from martwright.jobs.parallel import run_concurrently
from martwright.jobs.touches import load_visit_fact
from martwright.jobs.warehouse import Warehouse
from martwright.plans.marts import Marts
from martwright.settings import Lookback, Settings
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize, make_scratch_folder
from martwright.sources.tables import Table

RunTimes = Sequence[datetime]

RUN_TIMES = (datetime(2025, 3, 21), datetime(2025, 4, 11), datetime(2025, 5, 1))
# An initial load and one incremental load, for tables whose content doesn't depend on load times.
BACKFILL_AND_INCREMENTAL_RUN_TIMES = RUN_TIMES[1:]
AS_OF_DAY = date(2025, 4, 30)


class PipelineRun(NamedTuple):
    """A single run in a backfill, with the inputs available as of its cutoff."""

    number: int
    time: datetime
    previous_time: datetime | None
    marts: Marts

    @property
    def cutoff(self) -> datetime | None:
        """Exclusive upper bound on input arrival time, or None if unbounded."""
        return self.marts.inputs.cutoff

    def start_day(self, lookback: Lookback) -> date | None:
        """Return the lookback start date that covers all data since the previous run, or None on the first run."""
        return lookback.first_day(self.previous_time)


def runs(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes,
    settings: Settings = Settings(),
) -> Iterator[PipelineRun]:
    """Yield one run per run time, limited to inputs that arrived before it. The last run has no cutoff."""
    for index, run_time in enumerate(run_times):
        cutoff = None if run_time == run_times[-1] else run_time
        yield PipelineRun(
            index + 1,
            run_time,
            run_times[index - 1] if index else None,
            Marts(Inputs(spark, folder, cutoff), settings),
        )


def materialize_batches(
    spark: SparkSession,
    pipeline_runs: Iterable[PipelineRun],
    build_batch: Callable[[PipelineRun], DataFrame],
) -> list[tuple]:
    """Return ``(run, batch)`` pairs. Batches depend only on the inputs, so they are materialized concurrently."""
    return run_concurrently(
        spark,
        *(lambda run=run: (run, materialize(build_batch(run))) for run in pipeline_runs)
    )


def create_temp_warehouse(
    spark: SparkSession, settings: Settings = Settings()
) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, make_scratch_folder(spark, "warehouse"), settings)


def backfill_visit_fact(spark: SparkSession, folder: str, run_times: RunTimes) -> Table:
    """Backfill the visit fact table in a temporary warehouse, loading one batch per run by arrival time."""
    warehouse = create_temp_warehouse(spark)
    classified_touches = warehouse.classified_touches.rebuild(
        Marts.of(spark, folder).classified_touches(countable=False)
    )
    for run in runs(spark, folder, run_times):
        in_arrival_window = within("event_created_at", run.previous_time, run.cutoff)
        load_visit_fact(
            warehouse, classified_touches.filter(in_arrival_window), run.time
        )
    return warehouse.fact_user_log
