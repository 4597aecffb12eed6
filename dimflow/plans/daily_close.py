"""Daily close job: append to the history, rebuild the snapshot and report facts against both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import scd2
from dimflow.operators.history_log import resolve_log
from dimflow.operators.rollups import totals_by
from dimflow.operators.temporal import as_of
from dimflow.plans.dimension_loads import (
    SNAPSHOT_MAX_FILES,
    validate_incoming_batch,
    next_load_seq,
)
from dimflow.session import materialize
from dimflow.sources.append import append_table, open_for_update
from dimflow.sources.tables import Source, overwrite_table, scan_source, scan_table
from dimflow.spec import DimensionSpec


def daily_close(
    spark: SparkSession,
    source: Source,
    history: str,
    snapshot: str,
    spec: DimensionSpec,
    load_date: date,
    *,
    facts: Source,
    measure: str,
    report: str,
    order_by: Sequence[str] = (),
    read_as: DimensionSpec | None = None,
) -> DataFrame:
    """Load a batch into the history and snapshot tables, then write and return ``report``.

    Changes are detected against the snapshot, which is written last. If the job fails between the
    two writes, a rerun detects the same changes and skips versions already in the history.

    The report totals ``measure`` by the tracked columns once per ``basis`` (``snapshot`` and
    ``history``); any difference indicates drift between the tables. ``read_as`` gives the validity
    conventions for reading the history if they differ from those used to write it.
    """
    current_snapshot = open_for_update(spark, snapshot)
    log = open_for_update(spark, history)
    batch = validate_incoming_batch(
        spark, source, history, spec.keys, [*spec.tracked, *order_by], load_date
    )
    versions = materialize(
        scd2.build_next_versions(
            current_snapshot, batch, spec, load_date, order_by=order_by
        )
    )

    entries = scd2.build_log_entries(
        log, versions, spec, load_date, next_load_seq(log, spec)
    )
    append_table(
        _exclude_logged_entries(entries, log, spec, load_date).hint("rebalance"),
        history,
    )

    updated_snapshot = scd2.upsert_snapshot(current_snapshot, versions, spec)
    dims_by_basis = {
        "snapshot": overwrite_table(
            updated_snapshot, snapshot, max_tasks=SNAPSHOT_MAX_FILES
        ),
        "history": _history_as_of(
            scan_table(spark, history), read_as or spec, load_date
        ),
    }
    return overwrite_table(
        _totals_by_basis(scan_source(spark, facts), dims_by_basis, spec, measure),
        report,
    )


def _exclude_logged_entries(
    entries: DataFrame, log: DataFrame, spec: DimensionSpec, load_date: date
) -> DataFrame:
    row_struct = F.struct(*[c for c in log.columns if c != spec.load_seq])
    same_day_versions = resolve_log(log.filter(F.col(spec.start) == load_date), spec)
    logged = same_day_versions.select(row_struct.alias("_logged"))
    return entries.join(logged, row_struct == F.col("_logged"), "left_anti")


def _history_as_of(log: DataFrame, spec: DimensionSpec, day: date) -> DataFrame:
    projected = log.select(
        *spec.keys, *spec.tracked, spec.start, spec.end, spec.load_seq
    )
    return as_of(projected, spec, day, tie_break=[spec.load_seq])


def _totals_by_basis(
    facts: DataFrame,
    dims_by_basis: dict[str, DataFrame],
    spec: DimensionSpec,
    measure: str,
) -> DataFrame:
    """Total the facts per basis, pre-aggregating by key to scan them once and avoid join skew."""
    key_totals = totals_by(facts, spec.keys, measure)
    for basis, dim in dims_by_basis.items():
        tracked_struct = F.struct(*spec.tracked).alias(basis)
        key_totals = key_totals.join(
            dim.select(*spec.keys, tracked_struct), list(spec.keys), "left"
        )
    return (
        key_totals.unpivot(["n_rows", measure], list(dims_by_basis), "basis", "_label")
        .groupBy("basis", *[F.col(f"_label.{c}").alias(c) for c in spec.tracked])
        .agg(F.sum("n_rows").alias("n_rows"), F.sum(measure).alias(measure))
    )
