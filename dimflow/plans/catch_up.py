"""Incremental dimension loads over multiple batches, by arrival date or from an extract manifest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.changes import get_pending_records
from dimflow.operators.dedup import ensure_unique_keys, union_by_name
from dimflow.operators.joins import adaptive_join
from dimflow.operators.scd2 import undo_merge
from dimflow.operators.temporal import active_rows
from dimflow.operators.validation import flag_unknown, is_accepted, validate
from dimflow.plans.dimension_loads import store_merge
from dimflow.session import materialize
from dimflow.sources.append import open_for_update
from dimflow.sources.catalog import set_table_properties, table_properties
from dimflow.sources.quarantine import write_quarantine, quarantine_missing_keys
from dimflow.sources.tables import Source, overwrite_table, scan_source, scan_table
from dimflow.spec import DimensionSpec

LOADED_THROUGH_PROPERTY = "dimflow.loaded_through"

_OPEN_DAY_PROPERTY = "dimflow.open_day"
_EXTRACT_PROPERTY_PREFIX = "dimflow.extract."


def catch_up(
    spark: SparkSession,
    feed: Source,
    table: str,
    spec: DimensionSpec,
    arrived_at: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Run the daily merge for each arrival date in the feed and return the dimension.

    Each day is committed and then checkpointed in the table property ``dimflow.loaded_through``.
    The next run resumes from the last day started, since more records may have arrived that day.
    ``<table>_open_day`` is an undo log of the rows that day's merge replaced, so a key with a newer
    record can be rolled back and reloaded. Incremental runs on a growing feed therefore match a
    single run on the final feed. Keys already changed by a later load are left untouched.
    """
    dim = open_for_update(spark, table)
    records = scan_source(spark, feed)
    spec.check(records)
    valid_records = quarantine_missing_keys(
        records, [*spec.keys, arrived_at], table, "catch_up"
    )
    record_cols = [c for c in spec.record_columns(dim) if c in records.columns]
    dated_records = valid_records.select(
        *record_cols, *order_by, F.to_date(arrived_at).alias("load_day")
    )
    properties = table_properties(spark, table)
    if open_day := properties.get(_OPEN_DAY_PROPERTY) or properties.get(
        LOADED_THROUGH_PROPERTY
    ):
        dated_records = dated_records.filter(
            F.col("load_day") >= date.fromisoformat(open_day)
        )
    # Read the feed once and sort by day so each load can skip the other days' row groups.
    deduplicated = ensure_unique_keys(dated_records, [*spec.keys, "load_day"], order_by)
    batches = materialize(deduplicated.sortWithinPartitions("load_day"))
    days = sorted(day for (day,) in batches.select("load_day").distinct().collect())
    for day in days:
        batch = batches.filter(F.col("load_day") == day).select(record_cols)
        set_table_properties(spark, table, {_OPEN_DAY_PROPERTY: day.isoformat()})
        retained_entries = []
        if day.isoformat() == open_day:
            later_versions = active_rows(dim, spec).filter(F.col(spec.start) > day)
            batch = batch.join(later_versions, list(spec.keys), "left_anti")
            retained_entries = _revert_changed_keys(batch, table, spec, day)
        if day == days[-1]:
            _note_changes(batch, retained_entries, table, spec, day)
        store_merge(batch, table, spec, day)
        set_table_properties(spark, table, {LOADED_THROUGH_PROPERTY: day.isoformat()})
    return scan_table(spark, table)


def load_extracts(
    spark: SparkSession,
    extracts: Source,
    manifest: Source,
    table: str,
    spec: DimensionSpec,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Merge the extracts listed in ``manifest`` in date order and return the dimension.

    The manifest has one row per ``extract_id``, with ``extract_date`` and ``extract_kind``. A
    ``FULL`` extract also expires keys that are missing from it, unless it is empty, which is
    treated as a failed delivery. Records with a missing key or an unlisted extract are quarantined.
    Loaded extracts are recorded in the table properties and skipped on later runs. The job fails
    if a pending extract is older than one already loaded.
    """
    dim = open_for_update(spark, table)
    records = scan_source(spark, extracts)
    manifest_df = scan_source(spark, manifest)
    spec.check(records)
    rules = {"missing_key": ~spec.has_key(), "unlisted_extract": F.col("_unlisted")}
    validated = validate(
        flag_unknown(records, manifest_df, ["extract_id"], "_unlisted"), rules
    )
    write_quarantine(
        validated.filter(~is_accepted()).drop("_unlisted"), table, "extracts"
    )

    properties = table_properties(spark, table)
    loaded = {
        key: day
        for key, day in properties.items()
        if key.startswith(_EXTRACT_PROPERTY_PREFIX)
    }
    entries = (
        manifest_df.select("extract_date", "extract_id", "extract_kind")
        .distinct()
        .collect()
    )
    pending = sorted(
        entry
        for entry in entries
        if f"{_EXTRACT_PROPERTY_PREFIX}{entry[1]}" not in loaded
    )
    if pending and pending[0].extract_date.isoformat() < max(
        loaded.values(), default=""
    ):
        raise ValueError(
            f"extract {pending[0].extract_id} is older than one that {table} has"
        )

    record_cols = [c for c in spec.record_columns(dim) if c in records.columns]
    pending_records = validated.filter(
        is_accepted() & F.col("extract_id").isin([entry[1] for entry in pending])
    )
    deduplicated = ensure_unique_keys(
        pending_records.select(*record_cols, *order_by, "extract_id"),
        [*spec.keys, "extract_id"],
        order_by,
    )
    batches = materialize(deduplicated.sortWithinPartitions("extract_id"))
    for day, extract_id, kind in pending:
        batch = batches.filter(F.col("extract_id") == extract_id)
        if not batch.isEmpty():
            store_merge(batch, table, spec, day, close_absent=kind == "FULL")
        set_table_properties(
            spark, table, {f"{_EXTRACT_PROPERTY_PREFIX}{extract_id}": day.isoformat()}
        )
    return scan_table(spark, table)


def _revert_changed_keys(
    batch: DataFrame, table: str, spec: DimensionSpec, day: date
) -> list[DataFrame]:
    """Roll back the day's merge for changed keys and return the undo log entries still valid."""
    spark, keys = batch.sparkSession, list(spec.keys)
    if not spark.catalog.tableExists(_open_day_table_name(table)):
        return []
    dim = open_for_update(spark, table)
    undo_log = scan_table(spark, _open_day_table_name(table)).filter(
        F.col("load_day") == day
    )
    stale_records = undo_log.filter("is_record").select(batch.columns).subtract(batch)
    # The undo log is written before the merge, so a logged record may not have been applied.
    same_day_versions = active_rows(dim, spec).filter(F.col(spec.start) == day)
    unapplied = get_pending_records(stale_records, same_day_versions, spec)
    rollback_keys = materialize(
        stale_records.join(unapplied, keys, "left_anti").select(keys)
    )
    if not rollback_keys.isEmpty():
        replaced = (
            undo_log.filter("NOT is_record")
            .join(rollback_keys, keys, "left_semi")
            .select(dim.columns)
        )
        overwrite_table(undo_merge(dim, rollback_keys, replaced, spec, day), table)
    return [undo_log.join(stale_records, keys, "left_anti")]


def _note_changes(
    batch: DataFrame,
    retained_entries: list[DataFrame],
    table: str,
    spec: DimensionSpec,
    day: date,
) -> None:
    """Write the day's undo log: the records about to be merged and the rows they replace."""
    active = active_rows(open_for_update(batch.sparkSession, table), spec)
    keys = list(spec.keys)
    pending = materialize(get_pending_records(batch, active, spec))
    undo_log = union_by_name(
        adaptive_join(active, pending, keys, "left_semi").withColumn(
            "is_record", F.lit(False)
        ),
        pending.withColumn("is_record", F.lit(True)),
        *[entries.join(pending, keys, "left_anti") for entries in retained_entries],
    )
    overwrite_table(
        undo_log.withColumn("load_day", F.lit(day)), _open_day_table_name(table)
    )


def _open_day_table_name(table: str) -> str:
    return f"{table}_open_day"
