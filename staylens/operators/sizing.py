"""Helpers for choosing join strategies and partition counts from Spark's size estimates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from staylens.session import task_count

MAX_SINGLE_TASK_BYTES = 16 * 2**20
REPARTITION_BYTES_PER_TASK = 64 * 2**10
MIN_SPLIT_BYTES = 4 * 2**20
HASH_JOIN_BYTES_PER_TASK = 8 * 2**20
# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_largest_scan_bytes(df: DataFrame) -> int:
    """Return the largest source table's size. Unlike the plan estimate, joins do not inflate it."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's ``autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def can_shuffle_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition is small enough to build a hash table from."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimate_size_bytes(df) <= HASH_JOIN_BYTES_PER_TASK * num_partitions


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to process in a single task."""
    return estimate_size_bytes(df) <= MAX_SINGLE_TASK_BYTES


def repartition_for_parallelism(df: DataFrame, row_key: str = "row_id") -> DataFrame:
    """Repartition mid-sized inputs across the available cores before expensive transformations.

    Spark splits input by bytes, so a few megabytes get one or two tasks regardless of compute cost.
    Large tables already have enough partitions and are returned unchanged, avoiding a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = get_largest_scan_bytes(df)
    num_partitions = min(num_cores, scan_bytes // REPARTITION_BYTES_PER_TASK)
    if num_partitions < 2 or scan_bytes >= num_cores * MIN_SPLIT_BYTES:
        return df
    # Hash the key: Spark would optimise away a shuffle on the raw key right after grouping by it.
    return df.repartition(num_partitions, xxhash64(row_key))


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to just enough partitions to saturate the cluster before a sketch aggregation.

    Each task emits its own sketches, so the cap makes the merge cost independent of table size.
    """
    return df.coalesce(task_count(df.sparkSession))


def task_count_for_rows(
    spark: SparkSession, num_rows: float, min_rows: int, max_rows: int
) -> int:
    """Return a task count to saturate the cluster with ``min_rows`` to ``max_rows`` per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows)
    )
    return max(parallelism, math.ceil(num_rows / max_rows), 1)


def task_count_for_bytes(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count to saturate the cluster with about ``bytes_per_task`` of input each."""
    scan_bytes = get_largest_scan_bytes(df)
    tasks_by_size = (
        math.ceil(scan_bytes / bytes_per_task) if scan_bytes < UNKNOWN_BYTES else 1
    )
    return max(tasks_by_size, task_count(df.sparkSession))


def repartition_deterministically(
    df: DataFrame, num_partitions: int, row_key: str = "row_id"
) -> DataFrame:
    """Repartition and sort within partitions by a hash of the unique row key.

    Iterative training amplifies differences in floating-point summation order, so row order should
    not depend on the input's physical layout.
    """
    key_hash = xxhash64(row_key)
    return df.repartition(num_partitions, key_hash).sortWithinPartitions(key_hash)
