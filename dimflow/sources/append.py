"""Table appends with exactly-once semantics across job restarts.

Spark's built-in append to a non-transactional table exposes files one at a time and picks up
partially committed files from killed jobs. This module stages the files first, then commits by
recording the staging directory in a table property. If the job fails after that commit point, the
next job to update the table completes the append.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from dimflow.sources.catalog import (
    TableInfo,
    describe_table,
    set_table_properties,
    table_property,
)
from dimflow.sources.filesystem import move_data_files
from dimflow.sources.partition_catalog import (
    Partition,
    drop_partitions,
    list_partition_folders,
    get_partition_locations,
    publish_partitions,
    find_existing_partitions,
)
from dimflow.sources.tables import (
    conform_to_table,
    scan_table,
    stage_files,
    undo_interrupted_swap,
)

_PENDING_APPEND_PROPERTY = "dimflow.pending_append"


def append_table(
    df: DataFrame,
    table: str,
    *,
    replacing: Collection[Partition] = (),
    record: Mapping[str, str] | None = None,
) -> set[Partition]:
    """Append rows to a table, matching columns by name. Existing files are not modified.

    Returns the partitions written to, for non-transactional tables only.

    Args:
        replacing: Partitions of a non-transactional table to overwrite as part of the append.
        record: Table properties to set atomically with the commit, so that a restarted job can
            tell whether the append was committed.
    """
    spark = df.sparkSession
    info = describe_table(spark, table)
    conformed_df = conform_to_table(df, table)
    if not info.file_format:
        if replacing or record:
            raise ValueError(
                f"{table} has commits of its own and takes only simple appends"
            )
        conformed_df.writeTo(table).append()
        return set()
    _finish_append(spark, table)
    folder = stage_files(conformed_df, table, info.partition_by)
    pending_json = json.dumps({"folder": folder, "replacing": list(replacing)})
    set_table_properties(
        spark, table, {**(record or {}), _PENDING_APPEND_PROPERTY: pending_json}
    )
    return _publish_staged_folder(spark, table, info, folder, set(replacing))


def open_for_update(spark: SparkSession, table: str) -> DataFrame:
    """Read a table for an update, first recovering from any interrupted swap or append."""
    undo_interrupted_swap(spark, table)
    _finish_append(spark, table)
    return scan_table(spark, table)


def _finish_append(spark: SparkSession, table: str) -> None:
    """Complete any append that was committed but not fully published."""
    if pending_json := table_property(spark, table, _PENDING_APPEND_PROPERTY):
        pending = json.loads(pending_json)
        replacing = set(map(tuple, pending["replacing"]))
        _publish_staged_folder(
            spark, table, describe_table(spark, table), pending["folder"], replacing
        )


def _publish_staged_folder(
    spark: SparkSession,
    table: str,
    info: TableInfo,
    folder: str,
    replacing: set[Partition],
) -> set[Partition]:
    """Publish a staging directory to the table. Every step is idempotent."""
    partition_by, staged = info.partition_by, {}
    if partition_by:
        staged = list_partition_folders(spark, folder, partition_by)
        existing = find_existing_partitions(
            spark, table, partition_by, staged.keys() - replacing
        )
        locations = get_partition_locations(spark, table, partition_by, existing)
        move_data_files(
            spark, {staged[p]: location for p, location in locations.items()}
        )
        publish_partitions(
            spark, table, partition_by, {p: staged[p] for p in staged.keys() - existing}
        )
        drop_partitions(spark, table, partition_by, replacing - staged.keys())
    else:
        move_data_files(spark, {folder: info.location})
    set_table_properties(spark, table, {_PENDING_APPEND_PROPERTY: ""})
    spark.catalog.refreshTable(table)
    return set(staged)
