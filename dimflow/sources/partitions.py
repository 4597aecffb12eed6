"""Partition-level overwrites that leave the files of all other partitions untouched."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.text import empty_to_null
from dimflow.sources.catalog import describe_table, sql_text
from dimflow.sources.filesystem import is_path
from dimflow.sources.partition_catalog import (
    Partition,
    list_partition_folders,
    publish_staged_partitions,
    list_partitions,
)
from dimflow.sources.tables import (
    rebalance_by_partition,
    conform_to_table,
    scan_table,
    stage_files,
)


class OverwriteRefusedError(RuntimeError):
    """An overwrite failed a safety check; ``reason`` is ``unpartitioned`` or ``too_many``."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


def partition_values_expr(partition_by: Sequence[str]) -> Column:
    """Return a row's partition values as a string array. Spark stores empty values as null."""
    return F.array(
        *[empty_to_null(F.col(column).cast("string")) for column in partition_by]
    )


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df``."""
    partition_rows = (
        df.select(*partition_by)
        .distinct()
        .select(partition_values_expr(partition_by))
        .collect()
    )
    return {tuple(values) for (values,) in partition_rows}


def in_partitions(
    partition_by: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate that matches the given partitions and allows partition pruning."""
    if not partitions:
        return F.lit(False)
    partitions_sql = ", ".join(
        f"array({', '.join(map(sql_text, values))})" for values in partitions
    )
    partitions_array = F.expr(f"array({partitions_sql})").cast("array<array<string>>")
    return F.array_contains(partitions_array, partition_values_expr(partition_by))


def overwrite_partitions(
    df: DataFrame, target: str, partition_by: Sequence[str]
) -> set[Partition]:
    """Overwrite only the partitions present in ``df``, and return them.

    ``target`` is a table name or a path. The session's ``partitionOverwriteMode`` is ignored;
    with its default value, a regular overwrite would replace the entire table.
    """
    spark = df.sparkSession
    _require_partitioned(spark, target, partition_by)
    if is_path(target):
        writer = rebalance_by_partition(df, partition_by).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(target, mode="overwrite", partitionBy=list(partition_by))
    elif describe_table(spark, target).file_format:
        return replace_partitions(rebalance_by_partition(df, partition_by), target)
    else:
        df.writeTo(target).overwritePartitions()
    return collect_partitions(df, partition_by)


def guarded_overwrite(
    df: DataFrame, target: str, partition_by: Sequence[str], max_fraction: float = 0.25
) -> None:
    """Run :func:`overwrite_partitions` with a limit on the fraction of partitions replaced.

    Raises:
        OverwriteRefusedError: Before anything is written, if the target is not partitioned by
            ``partition_by`` or more than ``max_fraction`` of its partitions would be replaced.
    """
    _require_partitioned(df.sparkSession, target, partition_by)
    existing = list_partitions(df.sparkSession, target, partition_by)
    n_replaced = len(existing & collect_partitions(df, partition_by))
    if n_replaced > max_fraction * len(existing):
        raise OverwriteRefusedError(
            "too_many",
            f"refusing to replace {n_replaced} of {len(existing)} partitions of {target}",
        )
    overwrite_partitions(df, target, partition_by)


def replace_partitions(
    df: DataFrame, table: str, scope: Collection[Partition] = ()
) -> set[Partition]:
    """Stage ``df`` in a new folder, then publish and return its partitions.

    Partitions in ``scope`` that receive no rows are dropped from the catalog. ``df`` may read from
    the table and is written without repartitioning. Each partition is swapped atomically, so a
    failure leaves it with either all its old rows or all its new ones. Transactional formats use
    a single native overwrite instead.
    """
    spark = df.sparkSession
    info = describe_table(spark, table)
    partition_by = info.partition_by
    if not partition_by:
        raise ValueError(f"{table} is not partitioned")
    if not info.file_format:
        written = collect_partitions(df, partition_by)
        conform_to_table(df, table).writeTo(table).overwrite(
            _partition_equality_filter(df, partition_by, written.union(scope))
        )
        return written
    return publish_staged_partitions(
        spark,
        table,
        partition_by,
        stage_files(conform_to_table(df, table), table, partition_by),
        scope,
    )


def rewrite_partitions(
    table: str, added: DataFrame, removed: DataFrame, on: Sequence[str]
) -> None:
    """Apply inserts and deletes to a partitioned table, rewriting only the affected partitions.

    ``removed`` holds the partition columns and join keys (``on``) of the rows to delete. After a
    failure, a row moving between partitions may be in both or in neither. To recover, recompute
    the changes from the table's current state and apply them.
    """
    spark = added.sparkSession
    partition_by = describe_table(spark, table).partition_by
    affected = collect_partitions(
        added.select(*partition_by).union(removed.select(*partition_by)), partition_by
    )
    if affected:
        existing_df = scan_table(spark, table).filter(
            in_partitions(partition_by, affected)
        )
        merged_df = existing_df.join(
            removed.select(*on), list(on), "left_anti"
        ).unionByName(added)
        replace_partitions(
            rebalance_by_partition(merged_df, partition_by), table, affected
        )


def _partition_equality_filter(
    df: DataFrame, partition_by: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Like :func:`in_partitions`, but built from equality predicates that table formats accept."""

    def matches_partition(partition: Partition) -> Column:
        values = [
            F.lit(value).cast(df.schema[c].dataType)
            for c, value in zip(partition_by, partition)
        ]
        return reduce(
            operator.and_,
            [F.col(c).eqNullSafe(v) for c, v in zip(partition_by, values)],
        )

    return reduce(operator.or_, map(matches_partition, partitions), F.lit(False))


def _require_partitioned(
    spark: SparkSession, target: str, partition_by: Sequence[str]
) -> None:
    if is_path(target):
        is_partitioned = bool(list_partition_folders(spark, target, partition_by))
    else:
        info = describe_table(spark, target)
        is_partitioned = info is not None and info.partition_by == tuple(partition_by)
    if not partition_by or not is_partitioned:
        raise OverwriteRefusedError(
            "unpartitioned", f"{target} is not partitioned by {list(partition_by)}"
        )
