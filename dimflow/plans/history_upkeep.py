"""History maintenance jobs: load rollback, version archival and migration to insert-only."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key, subtract_rows
from dimflow.operators.history_log import (
    log_from_versions,
    resolve_log,
    build_rollback_entries,
)
from dimflow.operators.joins import adaptive_join
from dimflow.operators.reconcile import ReconciliationError
from dimflow.operators.sizing import task_per_file
from dimflow.operators.temporal import versions_without_facts
from dimflow.operators.validation import flag_duplicate_keys, is_accepted, validate
from dimflow.plans.dimension_loads import next_load_seq
from dimflow.schema import comparable_columns
from dimflow.session import materialize
from dimflow.sources.append import append_table, open_for_update
from dimflow.sources.catalog import describe_table, set_table_properties, table_property
from dimflow.sources.quarantine import write_quarantine
from dimflow.sources.tables import (
    Source,
    ensure_table,
    overwrite_table,
    scan_source,
    scan_table,
)
from dimflow.spec import ACTIVE, DimensionSpec

_ROLLBACK_PROPERTY_PREFIX = "dimflow.rolled_back."
_PENDING_REMOVAL_PROPERTY = "dimflow.still_in_dimension"
_CUTOVER_PROPERTY = "dimflow.cut_over"


def roll_back_load(
    spark: SparkSession, table: str, spec: DimensionSpec, bad_load_seq: int
) -> DataFrame:
    """Roll back load ``bad_load_seq`` of an insert-only history and return the appended rows.

    Idempotent: the append records its own load sequence number in a table property, so a rerun
    only reads those rows back.
    """
    log = open_for_update(spark, table)
    property_key = f"{_ROLLBACK_PROPERTY_PREFIX}{bad_load_seq}"
    if table_property(spark, table, property_key) is None:
        load_seq = next_load_seq(log, spec)
        entries = build_rollback_entries(log, spec, bad_load_seq, load_seq)
        append_table(
            entries.hint("rebalance"), table, record={property_key: str(load_seq)}
        )
    load_seq = int(table_property(spark, table, property_key))
    return scan_table(spark, table).filter(F.col(spec.load_seq) == load_seq)


def archive_versions(
    spark: SparkSession,
    table: str,
    facts: Source,
    archive: str,
    spec: DimensionSpec,
    date_col: str,
    retention_date: date,
) -> None:
    """Move inactive versions that ended before ``retention_date`` and match no fact to ``archive``.

    The archive is written first, with a table property marking its new rows as pending removal
    from the dimension. A run that finds the property set completes that removal before archiving
    more, so no version is lost or archived twice.
    """
    ensure_table(spark, archive, open_for_update(spark, table).schema)
    is_expired = (spec.last_day() < retention_date) & ~spec.is_active().eqNullSafe(True)

    def overwrite_dimension(retained: DataFrame) -> None:
        overwrite_table(retained, table, replace_schema=False)
        set_table_properties(spark, archive, {_PENDING_REMOVAL_PROPERTY: ""})

    def remove_archived_rows(archived: DataFrame) -> None:
        dim = scan_table(spark, table)
        row = F.struct(*dim.columns).alias("_row")
        archived_rows = archived.select(row).distinct()
        overwrite_dimension(
            adaptive_join(dim.select(row), archived_rows, ["_row"], "left_anti").select(
                "_row.*"
            )
        )

    if table_property(spark, archive, _PENDING_REMOVAL_PROPERTY):
        remove_archived_rows(open_for_update(spark, archive))
    versions = scan_table(spark, table)
    # Facts on or after the retention date cannot match an expired version.
    earlier_facts = scan_source(spark, facts).filter(F.col(date_col) < retention_date)
    candidates = materialize(
        versions_without_facts(
            versions.filter(is_expired), earlier_facts, spec, date_col, flag_as="_moves"
        )
    )
    to_archive = candidates.filter("_moves").drop("_moves")
    referenced = candidates.filter(~F.col("_moves")).drop("_moves")
    if not to_archive.isEmpty():
        append_table(to_archive, archive, record={_PENDING_REMOVAL_PROPERTY: table})
        overwrite_dimension(
            versions.filter(~is_expired.eqNullSafe(True)).unionByName(referenced)
        )


def cut_over(
    spark: SparkSession,
    source: Source,
    history: str,
    snapshot: str,
    spec: DimensionSpec,
) -> None:
    """Migrate a merge-maintained dimension to an empty ``history`` table and a ``snapshot`` table.

    Both tables keep their format and partitioning. Rows with the same key and start date are
    deduplicated, keeping the latest end date. The duplicates, rows with a missing key and rows
    that end before they start go to the history's quarantine table. The snapshot is overwritten
    only if the history resolves to the migrated rows.
    """
    dim = scan_source(spark, source)
    version_keys = [*spec.keys, spec.start]
    rules = {
        "missing_key": ~spec.has_key(),
        "inverted": spec.last_day() < F.col(spec.start),
    }
    validated = validate(
        materialize(flag_duplicate_keys(dim, version_keys, "_repeated")), rules
    )
    # Valid rows with a unique key and start date skip deduplication.
    is_clean = is_accepted() & F.isnotnull(spec.start) & ~F.col("_repeated")
    flagged = validated.filter(~is_clean)
    candidates = flagged.filter(is_accepted()).select(dim.columns)
    deduplicated = materialize(
        latest_per_key(candidates, version_keys, [spec.end, *spec.tracked])
    )
    versions = validated.filter(is_clean).select(dim.columns).union(deduplicated)
    rules["same_start"] = ~(rules["missing_key"] | rules["inverted"])
    write_quarantine(
        validate(subtract_rows(flagged.select(dim.columns), deduplicated), rules),
        history,
    )

    open_for_update(spark, history)
    with task_per_file(spark):
        if not table_property(spark, history, _CUTOVER_PROPERTY):
            entries = log_from_versions(versions, spec)
            if describe_table(spark, history).partition_by:
                # Only partitioned writes sort their rows, so only they need evenly sized tasks.
                entries = entries.hint("rebalance")
            append_table(entries, history, record={_CUTOVER_PROPERTY: "appended"})
        resolved = resolve_log(scan_table(spark, history), spec)
        _require_same_rows(versions.drop(spec.flag), resolved, version_keys)

    current = latest_per_key(
        versions.filter(F.col(spec.end) == spec.open_end), spec.keys, [spec.start]
    )
    tracked_values = {name: spec.tracked_value(current)[name] for name in spec.tracked}
    snapshot_rows = current.withColumns({**tracked_values, spec.flag: F.lit(ACTIVE)})
    overwrite_table(snapshot_rows, snapshot, replace_schema=False)


def _require_same_rows(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> None:
    """Raise unless two DataFrames with one row per key match on all columns of ``expected``.

    Matching rows are filtered out with a join, which does not shuffle a side that is already
    partitioned by ``keys``. Only the remaining rows, including those with a null key, are shuffled
    again and counted.
    """
    columns = expected.columns
    left = expected.withColumn("_n", F.lit(1)).alias("_expected")
    right = actual.select(columns).withColumn("_n", F.lit(-1)).alias("_found")
    joined = left.join(right, [left[key] == right[key] for key in keys], "full")
    sides = F.array(F.struct("_expected.*"), F.struct("_found.*"))
    if comparable_columns(expected) == columns:
        is_mismatch = sides[0].dropFields("_n") != sides[1].dropFields("_n")
        joined = joined.filter(
            F.isnull("_expected._n") | F.isnull("_found._n") | is_mismatch
        )
    count_diffs = (
        joined.select(F.inline(sides))
        .groupBy(columns)
        .agg(F.sum("_n").alias("surplus"))
    )
    if mismatches := count_diffs.filter("surplus <> 0").take(5):
        raise ReconciliationError(
            f"the history differs from its source, for example: {mismatches}"
        )
