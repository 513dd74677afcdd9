"""Run independent writes concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results. If one fails, wait for the rest before raising its error."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]
