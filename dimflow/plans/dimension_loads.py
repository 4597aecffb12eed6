"""Jobs that load a single batch into a dimension table.

``source`` is a Parquet directory, a table name or a DataFrame. Every job validates the batch's
columns before writing, and sends rows with a missing key to ``<table>_quarantine``. ``order_by``
names the batch columns used to deduplicate by key; without it, duplicate keys fail the load.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import scd2
from dimflow.operators.dedup import ensure_unique_keys
from dimflow.operators.merge import ACTION, merge_update, merge_upsert
from dimflow.operators.temporal import active_rows
from dimflow.schema import require_columns
from dimflow.session import materialize
from dimflow.sources.append import append_table, open_for_update
from dimflow.sources.catalog import describe_table
from dimflow.sources.partitions import rewrite_partitions
from dimflow.sources.quarantine import quarantine_missing_keys
from dimflow.sources.tables import Source, overwrite_table, scan_source, scan_table
from dimflow.spec import ACTIVE, INACTIVE, DimensionSpec

# Cap the snapshot's file count because reports open every file.
SNAPSHOT_MAX_FILES = 200


def merge_load(
    spark: SparkSession,
    source: Source,
    table: str,
    spec: DimensionSpec,
    load_date: date,
    *,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
    add_new_keys: bool = True,
) -> DataFrame:
    """Expire changed rows, insert their new versions (SCD Type 2) and return the dimension.

    ``new_columns`` adds batch columns to the table schema, and ``add_new_keys=False`` ignores keys
    that have no active row. See :func:`store_merge` for what is rewritten.
    """
    required_cols = [*spec.tracked, *order_by, *new_columns]
    batch = validate_incoming_batch(
        spark, source, table, spec.keys, required_cols, load_date
    )
    store_merge(batch, table, spec, load_date, order_by, new_columns, add_new_keys)
    return scan_table(spark, table)


def store_merge(
    batch: DataFrame,
    table: str,
    spec: DimensionSpec,
    load_date: date,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
    add_new_keys: bool = True,
    close_absent: bool = False,
) -> None:
    """Merge a validated batch into a dimension table, committing expiries and inserts together.

    Partition a large non-transactional dimension by its active flag. The load then overwrites only
    the active partition and appends the expired rows, without reading or rewriting past versions.
    Transactional tables use a single ``MERGE``. All other cases, including loads that add
    columns, rewrite the whole table.
    """
    spark = batch.sparkSession
    dim = open_for_update(spark, table)
    table_info = describe_table(spark, table)
    active = active_rows(dim, spec)
    options = {
        "order_by": order_by,
        "new_columns": new_columns,
        "add_new_keys": add_new_keys,
    }
    merge = partial(scd2.scd2_merge, close_absent=close_absent, **options)
    if (
        table_info.file_format
        and table_info.partition_by == (spec.flag,)
        and not new_columns
    ):
        append_table(
            merge(active, batch, spec, load_date), table, replacing=[(ACTIVE,)]
        )
    elif not (
        table_info.file_format or spec.strict_dates or new_columns or close_absent
    ):
        versions = scd2.build_next_versions(active, batch, spec, load_date, **options)
        merge_versions_into(materialize(versions), table, spec, load_date)
    else:
        overwrite_table(
            merge(dim, batch, spec, load_date), table, replace_schema=bool(new_columns)
        )


def merge_versions_into(
    versions: DataFrame, table: str, spec: DimensionSpec, load_date: date
) -> None:
    """Apply new versions to a transactional table with a single ``MERGE``.

    A source row can update or insert but not both, so each version is duplicated: one copy
    expires the key's active rows, and the other never matches and is inserted.
    """
    merge_condition = F.col("source._closes") & _matches_active(table, spec)
    source = versions.withColumn("_closes", F.explode(F.lit([True, False]))).alias(
        "source"
    )
    (
        source.mergeInto(table, merge_condition)
        .whenMatched()
        .update(
            {spec.end: spec.end_before(F.lit(load_date)), spec.flag: F.lit(INACTIVE)}
        )
        .whenNotMatched(~F.col("source._closes"))
        .insert({name: F.col(f"source.{name}") for name in versions.columns})
        .merge()
    )


def append_only_load(
    spark: SparkSession,
    source: Source,
    table: str,
    spec: DimensionSpec,
    load_date: date,
    *,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add expiry rows and new versions to an append-only history and return the added rows."""
    log = open_for_update(spark, table)
    batch = validate_incoming_batch(
        spark, source, table, spec.keys, [*spec.tracked, *order_by], load_date
    )
    load_seq = next_load_seq(log, spec)
    entries = scd2.scd2_append_only(
        log, batch, spec, load_date, load_seq, order_by=order_by
    )
    append_table(entries.hint("rebalance"), table)
    return scan_table(spark, table).filter(F.col(spec.load_seq) == load_seq)


def snapshot_load(
    spark: SparkSession,
    source: Source,
    table: str,
    spec: DimensionSpec,
    load_date: date,
    *,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
    max_files: int = SNAPSHOT_MAX_FILES,
) -> DataFrame:
    """Upsert a batch into a snapshot with one row per key and return the snapshot.

    An unpartitioned snapshot is overwritten with at most ``max_files`` files. In a partitioned one,
    only partitions that gain or lose rows are rewritten, and any left without rows are cleared.
    """
    snapshot = open_for_update(spark, table)
    required_cols = [*spec.tracked, *order_by, *new_columns]
    batch = validate_incoming_batch(
        spark, source, table, spec.keys, required_cols, load_date
    )
    if new_columns or not describe_table(spark, table).partition_by:
        updated_snapshot = scd2.rebuild_snapshot(
            snapshot, batch, spec, load_date, order_by=order_by, new_columns=new_columns
        )
        return overwrite_table(updated_snapshot, table, max_tasks=max_files)
    versions = materialize(
        scd2.build_next_versions(snapshot, batch, spec, load_date, order_by=order_by)
    )
    replaced = snapshot.join(versions, list(spec.keys), "left_semi")
    rewrite_partitions(table, added=versions, removed=replaced, on=spec.keys)
    return scan_table(spark, table)


def correct_in_place(
    spark: SparkSession,
    source: Source,
    table: str,
    spec: DimensionSpec,
    load_date: date,
    columns: Sequence[str],
    *,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite untracked ``columns`` on the active rows and return the dimension."""
    if protected_cols := set(columns) & {
        *spec.keys,
        *spec.tracked,
        *spec.control_columns,
    }:
        raise ValueError(
            f"changing {sorted(protected_cols)} in place would falsify the history"
        )
    dim = open_for_update(spark, table)
    batch = validate_incoming_batch(
        spark, source, table, spec.keys, [*columns, *order_by], load_date
    )
    records = ensure_unique_keys(
        batch.select(*spec.keys, *columns, *order_by), spec.keys, order_by
    )
    assignments = {name: F.col(f"source.{name}") for name in columns}
    if not describe_table(spark, table).file_format:
        merge_writer = records.alias("source").mergeInto(
            table, _matches_active(table, spec)
        )
        merge_writer.whenMatched().update(assignments).merge()
        return scan_table(spark, table)
    updated = merge_update(dim, records, spec.keys, spec.is_active(), assignments)
    return overwrite_table(updated, table, replace_schema=False)


def upsert_load(
    spark: SparkSession,
    source: Source,
    table: str,
    keys: Sequence[str],
    load_date: date,
    *,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into an SCD Type 1 table and return the result of :func:`upsert_records`."""
    target = open_for_update(spark, table)
    batch = validate_incoming_batch(spark, source, table, keys, order_by, load_date)
    record_cols = [c for c in target.columns if c in batch.columns]
    records = ensure_unique_keys(
        batch.select(*dict.fromkeys([*record_cols, *order_by])), keys, order_by
    )
    return upsert_records(records, table, keys)


def upsert_records(records: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Upsert one record per key and return the table's rows with their merge ``action``.

    The table's columns are unchanged. Each record's ``action`` is written to ``<table>_actions``.
    Transactional tables use a single ``MERGE``; other tables are rewritten.
    """
    spark = records.sparkSession
    target = open_for_update(spark, table)
    merged = merge_upsert(target, records, keys)
    source_actions = merged.filter(F.col(ACTION) != "kept").select(*keys, ACTION)
    stored_actions = overwrite_table(source_actions, f"{table}_actions")
    if describe_table(spark, table).file_format:
        overwrite_table(merged.drop(ACTION), table)
    else:
        assignments = {
            c: F.col(f"source.{c}") for c in records.columns if c in target.columns
        }
        merge_writer = records.alias("source").mergeInto(
            table, _matches_keys(table, keys)
        )
        merge_writer.whenMatched().update(assignments).whenNotMatched().insert(
            assignments
        ).merge()
    return (
        scan_table(spark, table)
        .join(stored_actions, list(keys), "left")
        .fillna({ACTION: "kept"})
    )


def validate_incoming_batch(
    spark: SparkSession,
    source: Source,
    table: str,
    keys: Sequence[str],
    required_cols: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Check for required columns, quarantine rows with a missing key and return the valid rows."""
    batch = scan_source(spark, source)
    require_columns(batch, [*keys, *required_cols])
    # Hash the source so same-day batches from different sources keep separate quarantined rows.
    source_suffix = (
        f"_{zlib.crc32(source.encode()):08x}" if isinstance(source, str) else ""
    )
    return quarantine_missing_keys(batch, keys, table, f"{load_date}{source_suffix}")


def next_load_seq(log: DataFrame, spec: DimensionSpec) -> int:
    """Return the next load sequence number for an append-only history."""
    return log.agg(F.coalesce(F.max(spec.load_seq), F.lit(0))).first()[0] + 1


def _matches_keys(table: str, keys: Sequence[str]) -> Column:
    key_conditions = [F.col(f"{table}.{key}") == F.col(f"source.{key}") for key in keys]
    return reduce(operator.and_, key_conditions)


def _matches_active(table: str, spec: DimensionSpec) -> Column:
    return _matches_keys(table, spec.keys) & (F.col(f"{table}.{spec.flag}") == ACTIVE)
