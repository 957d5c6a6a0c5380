"""Spark session creation and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A single training run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "solarcast", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Master, memory, shuffle partitions and `spark.checkpoint.dir` are left to the cluster
    configuration. No job depends on the session time zone or leaves a session setting changed.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that short stages do not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first failed step's
    exception. Steps inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
