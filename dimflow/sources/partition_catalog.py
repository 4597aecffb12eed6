"""Catalog operations to list, add, relocate and drop partitions without touching data files.

A partition is identified by a tuple of its values as strings, with ``None`` for null. Partition
lists are catalog metadata and are handled on the driver; rows and file listings never are.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession

from dimflow.session import run_concurrently
from dimflow.sources.catalog import (
    FOLDER_TIMESTAMP_FORMAT,
    alter_table,
    data_root,
    describe_extended,
    describe_table,
    new_data_folder,
    sql_column,
    sql_name,
    sql_text,
    table_properties,
)
from dimflow.sources.filesystem import (
    is_path,
    make_folder,
    list_matching_folders,
    qualify_path,
)

Partition = tuple[str | None, ...]

# The folder name that Spark uses for a null or empty partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Look up at most this many partitions individually instead of listing all of a table's partitions.
_FEW_PARTITIONS_THRESHOLD = 3


def list_partitions(
    spark: SparkSession, target: str, partition_by: Sequence[str]
) -> set[Partition]:
    """List the partitions of a table or path without reading any data."""
    if is_path(target):
        return set(list_partition_folders(spark, target, partition_by))
    return _show_partitions(spark, sql_name(target))


def find_existing_partitions(
    spark: SparkSession,
    table: str,
    partition_by: Sequence[str],
    candidates: Collection[Partition],
) -> set[Partition]:
    """Return the partitions in ``candidates`` that exist in the table."""
    if len(candidates) > _FEW_PARTITIONS_THRESHOLD or any(
        None in partition for partition in candidates
    ):
        return list_partitions(spark, table, partition_by).intersection(candidates)
    return {
        p
        for p in candidates
        if _show_partitions(
            spark, f"{sql_name(table)} {_partition_spec_sql(partition_by, p)}"
        )
    }


def list_partition_folders(
    spark: SparkSession, root: str, partition_by: Sequence[str]
) -> dict[Partition, str]:
    """Map each partition written under ``root`` to its folder."""
    relative_paths = list_matching_folders(
        spark, root, "/".join(f"{column}=*" for column in partition_by)
    )
    return {_parse_partition_path(path): f"{root}/{path}" for path in relative_paths}


def get_partition_locations(
    spark: SparkSession,
    table: str,
    partition_by: Sequence[str],
    partitions: Collection[Partition],
) -> dict[Partition, str]:
    """Return the storage location registered in the catalog for each given partition."""

    def get_location(partition: Partition) -> str:
        sections = describe_extended(
            spark, f"{sql_name(table)} {_partition_spec_sql(partition_by, partition)}"
        )
        return sections["# Detailed Partition Information"]["Location"]

    return dict(
        zip(
            partitions,
            run_concurrently(spark, *[partial(get_location, p) for p in partitions]),
        )
    )


def publish_partitions(
    spark: SparkSession,
    table: str,
    partition_by: Sequence[str],
    folders: Mapping[Partition, str],
) -> None:
    """Set partition locations to the staged folders, adding any missing partitions."""
    existing = find_existing_partitions(spark, table, partition_by, folders)
    add_clauses = [
        f"{_partition_spec_sql(partition_by, p)} LOCATION {sql_text(f)}"
        for p, f in folders.items()
        if p not in existing
    ]
    if add_clauses:
        alter_table(spark, table, "ADD " + " ".join(add_clauses))
    relocate_clauses = [
        f"{_partition_spec_sql(partition_by, p)} SET LOCATION {sql_text(folders[p])}"
        for p in existing
    ]
    run_concurrently(
        spark,
        *[partial(alter_table, spark, table, clause) for clause in relocate_clauses],
    )


def publish_staged_partitions(
    spark: SparkSession,
    table: str,
    partition_by: Sequence[str],
    folder: str,
    scope: Collection[Partition],
) -> set[Partition]:
    """Publish and return the partitions staged in ``folder``, and drop the rest of ``scope``."""
    staged = list_partition_folders(spark, folder, partition_by)
    publish_partitions(spark, table, partition_by, staged)
    drop_partitions(
        spark,
        table,
        partition_by,
        find_existing_partitions(
            spark, table, partition_by, set(scope) - staged.keys()
        ),
    )
    return set(staged)


def drop_partitions(
    spark: SparkSession,
    table: str,
    partition_by: Sequence[str],
    partitions: Collection[Partition],
) -> None:
    """Drop partitions from the catalog without deleting their files.

    The table location is set to a new, empty folder. ``INSERT`` creates missing partitions under
    that location and picks up any files already there, which would otherwise restore dropped rows.
    """
    if not partitions:
        return
    table_location = new_data_folder(spark, table)
    make_folder(spark, table_location)
    if not describe_table(spark, table).is_external:
        # Spark deletes a managed partition's folder on drop, so point each at an empty one first.
        empty_folders = {
            partition: f"{table_location}/_dropped_{i}"
            for i, partition in enumerate(partitions)
        }
        for folder in empty_folders.values():
            make_folder(spark, folder)
        publish_partitions(spark, table, partition_by, empty_folders)
    alter_table(spark, table, f"SET LOCATION {sql_text(table_location)}")
    alter_table(
        spark,
        table,
        "DROP IF EXISTS "
        + ", ".join(_partition_spec_sql(partition_by, p) for p in partitions),
    )


def list_superseded_folders(
    spark: SparkSession, table: str, older_than: timedelta = timedelta(days=7)
) -> list[str]:
    """List the data or partition folders of earlier writes that the table no longer references.

    The library never deletes them; the list is intended for an external retention process.
    Writes started within ``older_than`` are excluded because a running job may still use them.
    Folders named in a table property are excluded because they hold an incomplete append's data.
    """
    info = describe_table(spark, table)
    root = qualify_path(spark, data_root(spark, table))
    partition_by = info.partition_by
    locations = get_partition_locations(
        spark,
        table,
        partition_by,
        list_partitions(spark, table, partition_by) if partition_by else (),
    )
    active_paths = {
        qualify_path(spark, folder) for folder in (info.location, *locations.values())
    }
    active_data_folders = {
        folder.removeprefix(f"{root}/").partition("/")[0] for folder in active_paths
    }
    property_values = " ".join(table_properties(spark, table).values())
    cutoff = (datetime.now(timezone.utc) - older_than).strftime(FOLDER_TIMESTAMP_FORMAT)
    superseded = []
    for name in list_matching_folders(spark, root, "*"):
        if name in property_values or name.partition("-")[0] > cutoff:
            continue
        if name not in active_data_folders:
            superseded.append(f"{root}/{name}")
        elif partition_by:
            superseded += (
                set(
                    list_partition_folders(
                        spark, f"{root}/{name}", partition_by
                    ).values()
                )
                - active_paths
            )
    return sorted(superseded)


def _show_partitions(spark: SparkSession, target_sql: str) -> set[Partition]:
    return {
        _parse_partition_path(name)
        for (name,) in spark.sql(f"SHOW PARTITIONS {target_sql}").collect()
    }


def _parse_partition_path(name: str) -> Partition:
    values = [unquote(segment.partition("=")[2]) for segment in name.split("/")]
    return tuple(None if value == _NULL_FOLDER else value for value in values)


def _partition_spec_sql(partition_by: Sequence[str], partition: Partition) -> str:
    pairs = [
        f"{sql_column(c)} = {sql_text(v)}"
        for c, v in zip(partition_by, partition, strict=True)
    ]
    return f"PARTITION ({', '.join(pairs)})"
