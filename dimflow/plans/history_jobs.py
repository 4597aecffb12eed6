"""Jobs that backfill, correct or repair a full dimension history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators.backfill import apply_corrections, scd2_backfill
from dimflow.operators.history_health import repair_history
from dimflow.operators.history_log import get_current_versions, resolve_log
from dimflow.plans.dimension_loads import SNAPSHOT_MAX_FILES
from dimflow.sources.quarantine import write_quarantine, quarantine_missing_keys
from dimflow.sources.tables import Source, overwrite_table, scan_source
from dimflow.spec import DimensionSpec


def backfill(
    spark: SparkSession,
    feed: Source,
    table: str,
    spec: DimensionSpec,
    date_col: str,
    order_by: Sequence[str],
    untracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 2 table from a feed of dated records, also keeping ``untracked_cols``."""
    records = scan_source(spark, feed)
    spec.check(records)
    selected_cols = {*spec.keys, *spec.tracked, *untracked_cols, date_col, *order_by}
    valid_records = quarantine_missing_keys(records, spec.keys, table)
    projected = valid_records.select([c for c in records.columns if c in selected_cols])
    return overwrite_table(scd2_backfill(projected, spec, date_col, order_by), table)


def correct_history(
    spark: SparkSession,
    history: Source,
    feed: Source,
    table: str,
    spec: DimensionSpec,
    date_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Merge a feed of backdated records with ``history`` and write the result to ``table``.

    ``history`` is an append-only log, or a dimension with one row per key and start date.
    """
    versions = scan_source(spark, history)
    records = scan_source(spark, feed)
    spec.check(records)
    if spec.load_seq in versions.columns:
        versions = resolve_log(versions, spec).drop(spec.load_seq)
    valid_records = quarantine_missing_keys(records, spec.keys, table)
    return overwrite_table(
        apply_corrections(versions, valid_records, spec, date_col, order_by), table
    )


def compact_log(
    spark: SparkSession, log: Source, table: str, spec: DimensionSpec
) -> DataFrame:
    """Copy an append-only history to ``table`` without superseded rows; ``log`` is not modified."""
    return overwrite_table(resolve_log(scan_source(spark, log), spec), table)


def restore_snapshot(
    spark: SparkSession, log: Source, table: str, spec: DimensionSpec
) -> DataFrame:
    """Rebuild a drifted snapshot from the current versions in the append-only history."""
    current_versions = get_current_versions(scan_source(spark, log), spec).drop(
        spec.load_seq
    )
    return overwrite_table(current_versions, table, max_tasks=SNAPSHOT_MAX_FILES)


def repair(
    spark: SparkSession, source: Source, table: str, spec: DimensionSpec
) -> DataFrame:
    """Write a repaired copy of the dimension to ``table`` and quarantine the removed rows."""
    result = repair_history(scan_source(spark, source), spec)
    write_quarantine(result.removed, table, "repair")
    return overwrite_table(result.history, table)
