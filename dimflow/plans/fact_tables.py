"""Jobs that maintain partitioned fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.backfill import observed_versions
from dimflow.operators.file_inventory import TARGET_FILE_BYTES
from dimflow.operators.joins import adaptive_join
from dimflow.operators.merge import RowChanges, merge_update, compute_revision_changes
from dimflow.operators.reconcile import (
    ReconciliationError,
    reconcile_totals,
    require_equal_totals,
)
from dimflow.operators.rollups import totals_by
from dimflow.operators.sizing import fits_broadcast, tasks_sized_for
from dimflow.operators.temporal import join_point_in_time
from dimflow.session import materialize
from dimflow.sources.append import open_for_update
from dimflow.sources.catalog import describe_table
from dimflow.sources.layout import (
    TASK_COL,
    copartition_with_changes,
    write_with_target_file_size,
)
from dimflow.sources.partitions import (
    in_partitions,
    collect_partitions,
    replace_partitions,
    rewrite_partitions,
)
from dimflow.sources.quarantine import quarantine_missing_keys
from dimflow.sources.tables import (
    Source,
    rebalance_by_partition,
    overwrite_table,
    scan_source,
    scan_table,
)
from dimflow.spec import DimensionSpec, FactSpec


def merge_revisions(
    spark: SparkSession, source: Source, table: str, spec: FactSpec
) -> RowChanges:
    """Merge new, late-arriving and corrected facts into a partitioned table with one row per key.

    A correction may move a fact to another partition. Only partitions that gain or lose rows are
    rewritten. Changes are computed from the table's current state, so a run that fails after
    replacing some partitions can be completed by rerunning it.

    Returns the added rows, and the key, revision and partition of the removed rows.
    """
    target = open_for_update(spark, table)
    revision_keys = [*spec.keys, spec.revision]
    existing_revisions = target.select(
        *revision_keys, *describe_table(spark, table).partition_by
    )
    incoming = scan_source(spark, source).select(target.columns)
    planned_changes = compute_revision_changes(
        existing_revisions, incoming, spec.keys, spec.revision
    )
    changes = RowChanges(
        materialize(planned_changes.added), materialize(planned_changes.removed)
    )
    rewrite_partitions(table, changes.added, changes.removed, on=revision_keys)
    return changes


def restate_facts(
    spark: SparkSession,
    table: str,
    facts: FactSpec,
    history: Source,
    feed: Source,
    spec: DimensionSpec,
    date_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Apply late-arriving dimension records to facts that denormalize the tracked columns.

    Each dated fact whose dimension key is in ``feed`` gets that key's latest values as of the fact
    date, from the feed or else the append-only ``history``. Only affected partitions are rewritten.
    Returns the audit table ``<table>_moved``, with each changed fact's ``old`` and ``new`` values.
    The audit table is written first and merged with its previous rows, so restarts are idempotent.
    """
    target = open_for_update(spark, table)
    audit_table = f"{table}_moved"
    keys = list(facts.keys)
    audit_cols = [*facts.keys, *spec.keys, facts.day, facts.measure]
    records = quarantine_missing_keys(scan_source(spark, feed), spec.keys, table)
    log = scan_source(spark, history)
    versions = observed_versions(
        log, records, spec, date_col, order_by, keep_others=False
    )
    dated_facts = target.filter(F.isnotnull(facts.day))
    with tasks_sized_for(target, versions):
        affected_facts = adaptive_join(
            dated_facts.select(*audit_cols, spec.tracked_value(target).alias("old")),
            records.select(*spec.keys).distinct(),
            spec.keys,
            "left_semi",
        )
        restated = join_point_in_time(
            affected_facts, versions, spec, facts.day, spec.tracked, profile=dated_facts
        )
        comparison = restated.select(
            *audit_cols, "old", spec.tracked_value(restated).alias("new")
        )
        corrections = audit_rows = materialize(
            comparison.filter(F.col("old") != F.col("new"))
        )

    if spark.catalog.tableExists(audit_table):
        previous_audit = scan_table(spark, audit_table)
        with_original = corrections.join(
            previous_audit.select(*keys, F.col("old").alias("_first")), keys, "left"
        )
        audit_rows = with_original.withColumn("old", F.coalesce("_first", "old")).drop(
            "_first"
        )
        audit_rows = audit_rows.unionByName(
            previous_audit.join(corrections, keys, "left_anti")
        )
    stored_audit = overwrite_table(
        audit_rows.filter(F.col("old") != F.col("new")), audit_table
    )

    partition_cols = describe_table(spark, table).partition_by
    totals_before = materialize(totals_by(target, [], facts.measure))
    rows_to_rewrite = target.filter(
        in_partitions(partition_cols, collect_partitions(corrections, partition_cols))
    )
    with tasks_sized_for(rows_to_rewrite, corrections):
        replace_partitions(
            _apply_fact_corrections(
                rows_to_rewrite, corrections, facts, spec, partition_cols
            ),
            table,
        )
    totals_after = totals_by(scan_table(spark, table), [], facts.measure)
    require_equal_totals({"before": totals_before, "after": totals_after})
    return stored_audit


def migrate_to_partitioned(
    spark: SparkSession,
    source: Source,
    table: str,
    partition_cols: Sequence[str],
    measures: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy ``source`` to a partitioned table with files of about ``target_bytes`` and return it.

    The new table is published only if every partition's row count and ``measures`` totals match
    the source. The source is not modified.
    """
    source_df = scan_source(spark, source)

    def reconcile(written: DataFrame) -> None:
        totals = reconcile_totals(source_df, written, partition_cols, measures)
        if mismatches := totals.filter(~F.col("balanced")).take(5):
            raise ReconciliationError(
                f"{table} differs from its source, for example: {mismatches}"
            )

    return write_with_target_file_size(
        source_df, table, partition_cols, target_bytes, check=reconcile
    )


def _apply_fact_corrections(
    fact_rows: DataFrame,
    corrections: DataFrame,
    facts: FactSpec,
    spec: DimensionSpec,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Update the facts with the ``new`` values in ``corrections``, repartitioned for writing."""
    keys = list(facts.keys)
    assignments = {name: F.col("source.new")[name] for name in spec.tracked}
    changes = corrections.select(*keys, "new")
    duplicate_keys = (
        fact_rows.groupBy(keys).agg(F.count("*").alias("_n")).filter("_n > 1")
    )
    # A broadcast join avoids shuffling facts, and duplicate keys may span partitions or cause skew.
    if fits_broadcast(changes) or not duplicate_keys.isEmpty():
        return rebalance_by_partition(
            merge_update(fact_rows, changes, keys, F.lit(True), assignments),
            partition_cols,
        )
    target, source = copartition_with_changes(
        fact_rows, corrections, partition_cols, keys
    )
    # Put the day first so a write partitioned by day can reuse the join's sort order.
    join_keys = [facts.day, TASK_COL, *keys]
    changes = source.select(*join_keys, "new")
    return merge_update(
        target, changes, join_keys, F.lit(True), assignments, unique_target=True
    ).drop(TASK_COL)
