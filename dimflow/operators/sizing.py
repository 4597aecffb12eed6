"""Size estimates that let a job choose its strategy from the input data at run time."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dimflow.session import session_settings

KIB = 1024
MIB = 1024 * KIB
BROADCAST_LIMIT_BYTES = 10 * MIB

# A sort holds its rows uncompressed, at about ten times their size in Parquet.
_SORT_TASK_BYTES = 16 * MIB
_MAX_CREDIBLE_TASKS = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """Check whether ``df`` fits in ``limit_bytes`` (default: the session's broadcast threshold)."""
    if limit_bytes is None:
        limit_bytes = _sql_settings(df.sparkSession).autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= limit_bytes


def scanned_bytes(df: DataFrame) -> int:
    """Return the scan size, even for partitioned tables, which have no optimizer estimate."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    if any(scan.getClass().getSimpleName() != "FileSourceScanExec" for scan in scans):
        return estimated_bytes(df)
    return min(
        estimated_bytes(df), sum(s.selectedPartitions().totalFileSize() for s in scans)
    )


def sort_tasks(*inputs: DataFrame) -> int:
    """Return the sort task count from the input size, or the shuffle partition count if unknown."""
    spark = inputs[0].sparkSession
    n_tasks = math.ceil(sum(map(scanned_bytes, inputs)) / _sort_task_bytes(spark))
    if n_tasks > _MAX_CREDIBLE_TASKS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def write_tasks(df: DataFrame, n_partitions: int) -> int:
    """Return the task count for a join and partitioned write of ``df``, which may sort twice.

    A small table gets no more tasks than partitions, since each extra task adds an output file.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(2 * scanned_bytes(df) / _sort_task_bytes(spark))
    return min(2 * sort_tasks(df), max(n_tasks, n_partitions, 1))


def tasks_sized_for(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle task counts with the input size.

    Spark splits scans and coalesces shuffle partitions by compressed size, which can leave one
    task sorting millions of rows. Broadcasts, which every task needs in full, are capped at
    ``BROADCAST_LIMIT_BYTES``. The settings apply to the whole session until the context exits.
    """
    spark = inputs[0].sparkSession
    broadcast_bytes = min(
        _sql_settings(spark).autoBroadcastJoinThreshold(), BROADCAST_LIMIT_BYTES
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.files.maxPartitionBytes": str(_sort_task_bytes(spark)),
        "spark.sql.shuffle.partitions": str(sort_tasks(*inputs)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def task_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that stops scans combining files, to preserve staged partitioning.

    The setting applies to the whole session until the context exits.
    """
    max_partition_bytes = _sql_settings(spark).filesMaxPartitionBytes()
    return session_settings(
        spark, {"spark.sql.files.openCostInBytes": str(max_partition_bytes)}
    )


def _sort_task_bytes(spark: SparkSession) -> int:
    return min(_sql_settings(spark).filesMaxPartitionBytes(), _SORT_TASK_BYTES)


def _sql_settings(spark: SparkSession) -> Any:
    return spark._jsparkSession.sessionState().conf()
