"""Helpers for inspecting physical plans and measuring shuffle writes."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_MEASUREMENT_TAG = "martwright.measured"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object], log_folder: Path
) -> int:
    """Return the shuffle bytes written by ``action``, read from an event log in the newly created ``log_folder``."""
    log_folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    spark.sparkContext.setLocalProperty(_MEASUREMENT_TAG, "yes")
    try:
        action()
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        spark.sparkContext.setLocalProperty(_MEASUREMENT_TAG, None)
        sc.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (log_folder / "events").read_bytes().splitlines()))
    tagged_events = (
        event
        for event in events
        if "Stage Info" in event and _MEASUREMENT_TAG in event.get("Properties", {})
    )
    stage_ids = {event["Stage Info"]["Stage ID"] for event in tagged_events}
    task_metrics = (
        event["Task Metrics"]
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stage_ids
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
