"""File layout utilities: size statistics, writes with a target file size, and compaction."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.rows import row_size_bytes, row_distribution_hash
from dimflow.operators.file_inventory import TARGET_FILE_BYTES
from dimflow.operators.joins import broadcast_join
from dimflow.operators.sizing import scanned_bytes, write_tasks
from dimflow.session import create_local_df
from dimflow.sources.append import open_for_update
from dimflow.sources.catalog import describe_table
from dimflow.sources.file_tree import FILE_PATH, is_data_file, list_folders
from dimflow.sources.partition_catalog import (
    Partition,
    get_partition_locations,
    list_partitions,
)
from dimflow.sources.partitions import (
    in_partitions,
    partition_values_expr,
    replace_partitions,
)
from dimflow.sources.tables import Check, scan_table, write_without_shuffle

TASK_COL = "_task"


def list_table_files(
    spark: SparkSession, table: str, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """List a non-transactional table's data files: partition, ``file_path`` and ``size_bytes``.

    Listing runs on the executors and covers all partitions unless ``partitions`` is given. No
    files are opened.
    """
    info = describe_table(spark, table)
    dtypes = dict(spark.table(table).dtypes)
    partition_by = info.partition_by
    folders = {(): info.location}
    if partition_by:
        selected = (
            list_partitions(spark, table, partition_by)
            if partitions is None
            else partitions
        )
        folders = get_partition_locations(spark, table, partition_by, selected)
    partition_cols = [
        F.col("label")[i].cast(dtypes[c]).alias(c) for i, c in enumerate(partition_by)
    ]
    files_df = list_folders(spark, folders).filter(is_data_file())
    return files_df.select(*partition_cols, FILE_PATH, "size_bytes")


def partition_sizes(
    spark: SparkSession, table: str, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return ``n_files``, ``total_bytes`` and ``largest_file_bytes`` for each partition."""
    files_df = list_table_files(spark, table, partitions)
    return files_df.groupBy(*describe_table(spark, table).partition_by).agg(
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("largest_file_bytes"),
    )


def compact(
    spark: SparkSession,
    table: str,
    min_files: int,
    target_bytes: int = TARGET_FILE_BYTES,
    *,
    small_bytes: int | None = None,
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    """Compact partitions with at least ``min_files`` files, leaving their rows unchanged.

    Returns the pre-compaction :func:`partition_sizes` with a ``compacted`` flag. No other job may
    write to these partitions concurrently. Rerun it if it is interrupted.

    Args:
        small_bytes: Also require the partition's mean file size to be below this threshold, so
            that a large, growing partition is not rewritten on every call.
        partitions: Consider only these partitions.
    """
    needs_compaction = F.col("n_files") >= min_files
    if small_bytes is not None:
        needs_compaction &= F.col("total_bytes") < F.col("n_files") * small_bytes
    return _resize_partitions(spark, table, needs_compaction, target_bytes, partitions)


def write_with_target_file_size(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    check: Check | None = None,
) -> DataFrame:
    """Overwrite a partitioned table with files of about ``target_bytes``, and read it back.

    Each partition is split evenly into files based on its estimated size. The compression ratio
    is known only after writing, so partitions whose files miss the target by more than 50% are
    rewritten using their measured size. ``check`` can reject the rows before they are published.
    """
    spark = df.sparkSession
    sizes = _estimate_partition_sizes(df, partition_by, scanned_bytes(df))
    write_without_shuffle(
        _repartition_for_file_size(df, partition_by, sizes, target_bytes),
        table,
        partition_by,
        check,
    )
    missed_target = (F.col("largest_file_bytes") > 1.5 * target_bytes) | (
        (F.col("n_files") - 1) * (target_bytes / 2) > F.col("total_bytes")
    )
    _resize_partitions(spark, table, missed_target, target_bytes)
    return scan_table(spark, table)


def write_round_robin(df: DataFrame, table: str, n_slices: int) -> DataFrame:
    """Write rows round-robin to ``n_slices`` files partitioned by ``slice_no``, regardless of skew."""
    sliced_df = df.repartition(n_slices).withColumn("slice_no", F.spark_partition_id())
    return write_without_shuffle(sliced_df, table, ["slice_no"])


def copartition_with_changes(
    df: DataFrame,
    changes_df: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Co-partition existing rows and their changes so that the same task can join and write them.

    Table partitions map to consecutive row ranges, which are split evenly across tasks. A small
    partition gets one or two files, and a large one is split by a hash of ``keys``, which must be
    unique. Both results include ``TASK_COL``; adding it to the join keys avoids another shuffle.
    Only one row per partition is broadcast.
    """
    counts_df = (
        df.groupBy(*partition_by)
        .agg(F.count("*").alias("_n_rows"))
        .select(partition_values_expr(partition_by), "_n_rows")
    )
    row_ranges, total_rows = [], 0
    for partition, n_rows in counts_df.collect():
        row_ranges.append((partition, total_rows, n_rows))
        total_rows += n_rows
    schema = "_partition array<string>, _first_row bigint, _n_rows bigint"
    ranges_df = create_local_df(df.sparkSession, row_ranges, schema)
    n_tasks = write_tasks(df, len(row_ranges))
    position = F.col("_first_row") + F.pmod(F.xxhash64(*keys), "_n_rows")
    task_id = (position * n_tasks / max(total_rows, 1)).cast("int").alias(TASK_COL)

    def repartition_by_task(input_df: DataFrame) -> DataFrame:
        keyed_df = input_df.withColumn(
            "_partition", partition_values_expr(partition_by)
        )
        joined_df = broadcast_join(keyed_df, ranges_df, ["_partition"])
        return joined_df.select(*input_df.columns, task_id).repartitionById(
            n_tasks, TASK_COL
        )

    return repartition_by_task(df), repartition_by_task(changes_df)


def _resize_partitions(
    spark: SparkSession,
    table: str,
    needs_resize: Column,
    target_bytes: int,
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    existing_df = open_for_update(spark, table)
    partition_by = describe_table(spark, table).partition_by
    if not partition_by:
        raise ValueError(f"{table} is not partitioned")
    sizes_df = partition_sizes(spark, table, partitions).withColumn(
        "compacted", needs_resize
    )
    stats = sizes_df.select(partition_values_expr(partition_by), "*").collect()
    if selected_sizes := {
        tuple(row[0]): row.total_bytes for row in stats if row.compacted
    }:
        selected_df = existing_df.filter(in_partitions(partition_by, selected_sizes))
        replace_partitions(
            _repartition_for_file_size(
                selected_df, partition_by, selected_sizes, target_bytes
            ),
            table,
        )
    return create_local_df(spark, [row[1:] for row in stats], sizes_df.schema)


def _estimate_partition_sizes(
    df: DataFrame, partition_by: Sequence[str], source_bytes: int
) -> dict[Partition, float]:
    """Estimate each partition's share of the source size, weighted by its total row width."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    width_expr = F.sum(
        row_size_bytes(
            8 * (len(df.columns) - len(variable_width_cols)) + 1, variable_width_cols
        )
    ).alias("_width")
    widths = (
        df.groupBy(*partition_by)
        .agg(width_expr)
        .select(partition_values_expr(partition_by), "_width")
        .collect()
    )
    total_width = sum(width for _, width in widths)
    return {
        tuple(p): width * min(source_bytes, total_width) / total_width
        for p, width in widths
    }


def _repartition_for_file_size(
    df: DataFrame,
    partition_by: Sequence[str],
    sizes: Mapping[Partition, float],
    target_bytes: int,
) -> DataFrame:
    """Repartition so that each table partition gets one task per file of ``target_bytes``.

    Partitions smaller than one file are bin-packed into tasks of roughly equal size.
    """
    spark = df.sparkSession
    bytes_per_task = min(
        target_bytes, sum(sizes.values()) / spark.sparkContext.defaultParallelism
    )
    # Assign task IDs explicitly: a hash collision would merge two output files into one.
    assignments = []
    n_tasks = 0
    packed_bytes = math.inf
    for partition, size in sizes.items():
        n_files = max(1, math.ceil(size / target_bytes))
        packed_bytes += size
        if packed_bytes > bytes_per_task:
            n_tasks, packed_bytes = n_tasks + n_files, size
        assignments.append((partition, n_tasks - n_files, n_files))
    assignments_df = create_local_df(
        spark, assignments, "_partition array<string>, _first_task int, _n_files int"
    )
    keyed_df = df.withColumns(
        {
            "_partition": partition_values_expr(partition_by),
            "_token": row_distribution_hash(df),
        }
    )
    task_id = F.col("_first_task") + F.pmod("_token", "_n_files").cast("int")
    joined_df = broadcast_join(keyed_df, assignments_df, ["_partition"])
    return joined_df.repartitionById(max(n_tasks, 1), task_id).select(df.columns)
