"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are tuned for the jobs and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site for every column expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# The JVM does not JIT-compile methods larger than this. Spark's default lets the generated code
# for a wide projection exceed the limit, which makes it run several times slower.
CODEGEN_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``settings`` overrides."""
    builder = SparkSession.builder.appName("staylens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_codegen_limit(spark: SparkSession) -> SparkSession:
    """Apply ``CODEGEN_METHOD_LIMIT`` unless the session already has an explicit value."""
    key, value = CODEGEN_METHOD_LIMIT
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Model fits and small writes leave most cores idle between stages, so overlapping them
    reduces job runtime. The actions inherit the caller's job group and are cancelled with it.
    ``at_once`` optionally sets the maximum concurrency.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]
