"""Table reads and full-table overwrites.

Overwriting Parquet or ORC in place deletes the old files first, so a failure loses the table and a
job cannot read the table it overwrites. These writers stage rows in a new folder and then point the
catalog at it. Readers see either the old or the new table, and no files are deleted; only managed,
partitioned tables are swapped one partition at a time. Transactional formats, such as Delta Lake or
Iceberg, use their own commit protocols.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.schema import Schema, SchemaMismatchError, column_types
from dimflow.sources.catalog import (
    alter_table,
    describe_table,
    file_format,
    new_data_folder,
    register_table,
    require_external,
    set_table_properties,
    sql_columns,
    sql_name,
    sql_text,
    table_properties,
)
from dimflow.sources.filesystem import escape_glob, is_path, make_folder
from dimflow.sources.partition_catalog import publish_staged_partitions, list_partitions

Source = DataFrame | str
Check = Callable[[DataFrame], None]


def scan_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a job's input, given as a Parquet path, a table name or a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    return scan_parquet(spark, source) if is_path(source) else scan_table(spark, source)


def scan_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet files; an explicit schema avoids a schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, picking up any overwrite by another session."""
    if _is_swap_incomplete(spark, table):
        table = _outgoing_table_name(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def ensure_table(
    spark: SparkSession, table: str, schema: Schema, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty Parquet table if the table does not exist."""
    if not spark.catalog.tableExists(table):
        folder = new_data_folder(spark, table)
        make_folder(spark, folder)
        register_table(spark, table, folder, schema, partition_by)


def conform_to_table(df: DataFrame, table: str) -> DataFrame:
    """Reorder and cast ``df`` to match a table's schema, raising if the column names differ."""
    schema = df.sparkSession.table(table).schema
    if sorted(df.columns) != sorted(schema.names):
        raise SchemaMismatchError(
            f"{table} has the columns {schema.names}, not {df.columns}"
        )
    return df.to(schema)


def overwrite_table(
    df: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] | None = None,
    max_tasks: int | None = None,
    replace_schema: bool = True,
    check: Check | None = None,
) -> DataFrame:
    """Create or overwrite a table, and read it back.

    ``df`` may read from the table being overwritten.

    Args:
        partition_by: Partition columns; defaults to those of the existing table.
        max_tasks: Maximum number of write tasks, and therefore of files in an unpartitioned table.
        replace_schema: If false, raise when the schema of ``df`` differs from the table's.
        check: Runs on the new rows before they are published; raises to reject them.
    """
    spark = df.sparkSession
    undo_interrupted_swap(spark, table)
    existing = describe_table(spark, table)
    schema_changed = existing and dict(df.dtypes) != dict(spark.table(table).dtypes)
    if schema_changed and not replace_schema:
        raise SchemaMismatchError(
            f"{table} has {spark.table(table).dtypes}, not {df.dtypes}"
        )
    if partition_by is None:
        partition_by = existing.partition_by if existing else ()
    output_df = rebalance_by_partition(df, partition_by) if partition_by else df
    if max_tasks:
        output_df = output_df.coalesce(max_tasks)
    if not existing or existing.file_format:
        return write_without_shuffle(output_df, table, partition_by, check)
    if check:
        check(output_df)
    if schema_changed or tuple(partition_by) != existing.partition_by:
        writer = output_df.writeTo(table).using(existing.provider)
        (writer.partitionedBy(*partition_by) if partition_by else writer).replace()
    else:
        output_df.writeTo(table).overwrite(F.lit(True))
    return scan_table(spark, table)


def write_without_shuffle(
    df: DataFrame, table: str, partition_by: Sequence[str], check: Check | None = None
) -> DataFrame:
    """Overwrite a non-transactional table without a shuffle: one file per task and partition."""
    spark = df.sparkSession
    folder = stage_files(df, table, partition_by)
    if check:
        check(read_staged(df, table, folder))
    publish_folder(spark, table, folder, df.schema, partition_by)
    return scan_table(spark, table)


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so that small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by)


def stage_files(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new staging folder, not yet visible to readers, and return its path."""
    folder = new_data_folder(df.sparkSession, table)
    writer = df.write.format(file_format(df.sparkSession, table))
    writer.save(folder, partitionBy=list(partition_by) or None)
    return folder


def read_staged(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Read a table's staging folder using the schema of ``df``."""
    spark = df.sparkSession
    return spark.read.load(escape_glob(folder), file_format(spark, table), df.schema)


def publish_folder(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: Schema,
    partition_by: Sequence[str] = (),
) -> None:
    """Publish a staging folder as the entire contents of a non-transactional table."""
    existing = describe_table(spark, table)
    if not partition_by and not existing:
        register_table(spark, table, folder, schema)
        return
    if not partition_by and not existing.partition_by:
        old_dtypes = spark.table(table).dtypes
        new_dtypes = column_types(schema)
        if new_dtypes[: len(old_dtypes)] == old_dtypes:
            if added_cols := new_dtypes[len(old_dtypes) :]:
                alter_table(spark, table, f"ADD COLUMNS ({sql_columns(added_cols)})")
            alter_table(spark, table, f"SET LOCATION {sql_text(folder)}")
            return
    is_managed = existing and not existing.is_external
    if is_managed and partition_by and existing.partition_by == tuple(partition_by):
        if dict(spark.table(table).dtypes) == dict(column_types(schema)):
            existing_partitions = list_partitions(spark, table, partition_by)
            publish_staged_partitions(
                spark, table, partition_by, folder, existing_partitions
            )
            return
    # No single statement can change column types or all partitions, so swap in a new table.
    # If the job fails between the two renames, scan_table falls back to the outgoing table.
    if existing:
        require_external(spark, table)
    incoming_table = f"{table}__incoming"
    _unregister_table(spark, incoming_table)
    register_table(
        spark, incoming_table, folder, schema, partition_by, file_format(spark, table)
    )
    if existing:
        if properties := table_properties(spark, table):
            set_table_properties(spark, incoming_table, properties)
        _unregister_table(spark, _outgoing_table_name(table))
        alter_table(spark, table, f"RENAME TO {sql_name(_outgoing_table_name(table))}")
    alter_table(spark, incoming_table, f"RENAME TO {sql_name(table)}")
    _unregister_table(spark, _outgoing_table_name(table))


def undo_interrupted_swap(spark: SparkSession, table: str) -> None:
    """Roll back an interrupted table swap by restoring the outgoing table's original name."""
    if _is_swap_incomplete(spark, table):
        alter_table(spark, _outgoing_table_name(table), f"RENAME TO {sql_name(table)}")


def _unregister_table(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        require_external(spark, table)
        spark.sql(f"DROP TABLE {sql_name(table)}")


def _is_swap_incomplete(spark: SparkSession, table: str) -> bool:
    return not spark.catalog.tableExists(table) and spark.catalog.tableExists(
        _outgoing_table_name(table)
    )


def _outgoing_table_name(table: str) -> str:
    return f"{table}__outgoing"
