"""Read an append-only history log.

Log rows are never updated. A row supersedes the rows that earlier loads wrote for the same member
and start date. Superseded rows remain in storage with their original end date and flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key
from dimflow.operators.joins import adaptive_join
from dimflow.operators.temporal import active_rows
from dimflow.spec import ACTIVE, INACTIVE, DimensionSpec


def resolve_log(log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the latest row for each version, dropping superseded and duplicate rows."""
    return latest_per_key(log, [*spec.keys, spec.start], [spec.load_seq])


def resolve_log_before_load(
    log: DataFrame, spec: DimensionSpec, load_seq: Column | int
) -> DataFrame:
    """Resolve the log to its state before load ``load_seq``, or to its current state if null.

    ``superseded_since`` flags the rows that have since been replaced.
    """
    is_prior_load = F.coalesce(F.col(spec.load_seq) < load_seq, F.lit(True))
    resolved = latest_per_key(
        log.withColumn("_known", is_prior_load),
        [*spec.keys, spec.start],
        ["_known", spec.load_seq],
        superseded_since=~F.bool_and("_known"),
    )
    return resolved.filter("_known").drop("_known")


def get_current_versions(log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the expected snapshot: each member's latest active row in the resolved log."""
    return latest_per_key(
        active_rows(resolve_log(log, spec), spec), spec.keys, [spec.start]
    )


def build_rollback_entries(
    log: DataFrame, spec: DimensionSpec, faulty_seq: int, load_seq: int
) -> DataFrame:
    """Build the rows to append as load ``load_seq`` to roll back load ``faulty_seq``.

    Each version written by the faulty load is restored to its previous row or, if there was none,
    voided by making it end before it starts. A member's history resumes at the first version
    opened by a later load. Versions starting on or after that date are unchanged, and restored
    versions end before it.
    """
    keys = list(spec.keys)
    start = F.col(spec.start)
    seq = F.col(spec.load_seq)
    affected_members = (
        log.filter(seq >= faulty_seq)
        .groupBy(keys)
        .agg(
            F.bool_or(seq == faulty_seq).alias("_affected"),
            F.min(F.when((seq > faulty_seq) & spec.is_active(), start)).alias(
                "_resumes"
            ),
        )
        .filter("_affected")
    )
    affected_entries = adaptive_join(
        log.filter(seq <= faulty_seq), affected_members, keys, "inner"
    )
    versions = latest_per_key(
        affected_entries.withColumn("_existed", seq < faulty_seq),
        [*keys, spec.start],
        ["_existed", spec.load_seq],
        _written=F.bool_or(seq == faulty_seq),
    )
    resume_date = F.col("_resumes")
    cutoff = F.when(~F.col("_existed"), start).when(
        spec.last_day() >= resume_date, resume_date
    )
    assignments = {
        spec.end: F.coalesce(spec.end_before(cutoff), spec.end),
        spec.flag: F.when(cutoff.isNull(), F.col(spec.flag)).otherwise(INACTIVE),
        spec.load_seq: F.lit(load_seq).cast("bigint"),
    }
    to_revert = versions.filter(
        F.col("_written") & (resume_date.isNull() | (start < resume_date))
    )
    return to_revert.withColumns(assignments).select(log.columns)


def log_from_versions(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the log that daily loads would have written for versions with distinct start dates.

    Each version gets an open entry on its start date and, if it has ended, a closed entry on the
    day after its last valid day. Distinct entry dates are numbered as loads, so that window is
    bounded by the number of days. A version's entries are adjacent, which lets the task that later
    reads them deduplicate them before any shuffle.
    """
    has_ended = F.col(spec.end) < spec.open_end
    flags = F.when(has_ended, F.lit([ACTIVE, INACTIVE])).otherwise(F.lit([ACTIVE]))
    is_open = spec.is_active()
    entries = versions.withColumn(spec.flag, F.explode(flags)).withColumns(
        {
            spec.end: F.when(is_open, F.lit(spec.open_end)).otherwise(F.col(spec.end)),
            "_day": F.when(is_open, F.col(spec.start)).otherwise(
                F.date_add(spec.last_day(), 1)
            ),
        }
    )
    load_seq = F.row_number().over(Window.orderBy("_day")).cast("bigint")
    loads = entries.select("_day").distinct().withColumn(spec.load_seq, load_seq)
    return entries.join(F.broadcast(loads), "_day").drop("_day")


def detect_snapshot_drift(
    snapshot: DataFrame, log: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the members that differ between a snapshot and the log.

    ``drift`` is ``missing`` (not in the snapshot), ``extra`` (not current in the log), the name
    of the first tracked column that differs, or ``start_date``. The structs ``history`` and
    ``snapshot`` hold each side's tracked values and start date.
    """
    report_cols = [*spec.tracked, spec.start]
    current = get_current_versions(
        log.select(*spec.keys, *report_cols, spec.flag, spec.load_seq), spec
    )

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        tracked_value = spec.tracked_value(df).alias(f"_{name}")
        return df.select(*spec.keys, F.struct(*report_cols).alias(name), tracked_value)

    drift = F.when(F.isnull("snapshot"), "missing").when(F.isnull("history"), "extra")
    for name in spec.tracked:
        drift = drift.when(~F.equal_null(f"_history.{name}", f"_snapshot.{name}"), name)
    drift = drift.when(
        ~F.equal_null(f"history.{spec.start}", f"snapshot.{spec.start}"), "start_date"
    )
    return (
        prepare_side(current, "history")
        .join(prepare_side(snapshot, "snapshot"), list(spec.keys), "full")
        .select(*spec.keys, drift.alias("drift"), "history", "snapshot")
        .filter(F.isnotnull("drift"))
    )
