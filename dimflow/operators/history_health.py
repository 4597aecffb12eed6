"""Audit and repair integrity violations in an SCD Type 2 history.

Each operator aggregates to one row per member and day before applying a window, so the number of
days bounds the window partition size even if one member accounts for most of the table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.operators.backfill import build_version_history, is_version_start
from dimflow.operators.dedup import latest_per_key, subtract_rows, union_by_name
from dimflow.operators.validation import REASONS
from dimflow.spec import DimensionSpec


class RepairResult(NamedTuple):
    """A repaired history and the removed rows with their ``reasons``."""

    history: DataFrame
    removed: DataFrame


def audit_history(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the keys, ``fault`` and ``n_rows`` for each fault found; valid members are omitted.

    The faults are ``several_active``, ``no_active``, ``inverted`` (ends before it starts),
    ``flag_mismatch`` (active flag and end date disagree), ``overlap`` and ``gap`` (relative to the
    maximum end date of preceding rows), and ``no_key``, the only fault reported for an incomplete
    key.
    """
    is_valid = F.col(spec.start) <= spec.last_day()
    daily = dim.groupBy(*spec.keys, spec.start).agg(
        F.count("*").alias("_rows"),
        F.count_if(spec.is_active()).alias("_active"),
        F.count_if(is_valid).alias("_in_order"),
        F.count_if(spec.is_active() != (F.col(spec.end) == spec.open_end)).alias(
            "_mismatched"
        ),
        F.max(F.when(is_valid, spec.last_day())).alias("_last_day"),
    )
    preceding_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_end = F.when(
        F.col("_in_order") > 0,
        F.datediff(spec.start, F.max("_last_day").over(preceding_window)),
    )
    n_rows = F.sum("_rows")
    n_active = F.sum("_active")
    n_duplicate_starts = F.sum(F.greatest(F.col("_in_order") - 1, F.lit(0)))
    faults = {
        "several_active": F.when(n_active > 1, n_active),
        "no_active": F.when(n_active == 0, n_rows),
        "inverted": n_rows - F.sum("_in_order"),
        "flag_mismatch": F.sum("_mismatched"),
        "overlap": F.count_if(F.col("_step") < 1) + n_duplicate_starts,
        "gap": F.count_if(F.col("_step") > 1),
    }
    return (
        daily.withColumn("_step", days_since_end)
        .groupBy(*spec.keys)
        .agg(
            F.when(~spec.has_key(), n_rows).alias("no_key"),
            *[
                F.when(spec.has_key(), count).alias(name)
                for name, count in faults.items()
            ],
        )
        .unpivot(list(spec.keys), ["no_key", *faults], "fault", "n_rows")
        .filter(F.col("n_rows") > 0)
    )


def repair_history(dim: DataFrame, spec: DimensionSpec) -> RepairResult:
    """Rebuild each member's history as contiguous versions with exactly one active row.

    Start dates and attributes are trusted; end dates and flags are recomputed. A row is removed as
    ``missing_key``, ``inverted``, ``same_start`` (another row was kept for that start date) or
    ``no_change`` (its tracked values match the previous version).
    """
    reject_reason = F.when(~spec.has_key(), "missing_key").when(
        F.col(spec.start) > spec.last_day(), "inverted"
    )
    valid_rows = dim.filter(reject_reason.isNull())
    deduped = latest_per_key(
        valid_rows, [*spec.keys, spec.start], [spec.end, *spec.tracked]
    )
    removed = union_by_name(
        dim.withColumn(REASONS, reject_reason),
        subtract_rows(valid_rows, deduped).withColumn(REASONS, F.lit("same_start")),
        deduped.withColumn(
            REASONS, F.when(~is_version_start(deduped, spec), "no_change")
        ),
    )
    return RepairResult(
        build_version_history(deduped, spec), removed.filter(F.isnotnull(REASONS))
    )


def fact_coverage(
    fact: DataFrame, dim: DataFrame, spec: DimensionSpec, date_col: str
) -> DataFrame:
    """Count, per fact date, the facts that a plain date-range join would drop or duplicate.

    ``n_rows`` is split into ``n_no_key``, ``n_unknown`` (member not in the dimension),
    ``n_uncovered``, ``n_single`` and ``n_multiple``. ``n_last_day`` counts covered facts whose
    covering versions all end that day. To avoid running the range join, the number of covering
    versions is computed as a running count of version starts minus version ends.
    """
    is_valid = (F.col(spec.start) <= spec.last_day()).cast("int")
    versions = dim.filter(spec.has_key())
    events = union_by_name(
        fact.select(*spec.keys, date_col, F.lit(1).alias("_facts")),
        versions.select(
            *spec.keys, F.col(spec.start).alias(date_col), is_valid.alias("_starts")
        ),
        versions.select(
            *spec.keys, spec.last_day().alias(date_col), is_valid.alias("_ends")
        ),
    )
    daily = events.groupBy(*spec.keys, date_col).agg(
        *[total(c).alias(c) for c in ("_facts", "_starts", "_ends")],
        F.count("_starts").alias("_versions"),
    )
    key_window = Window.partitionBy(*spec.keys)
    n_open = F.sum(F.col("_starts") - F.col("_ends")).over(key_window.orderBy(date_col))
    coverage = daily.withColumns(
        {
            "_covering": n_open + F.col("_ends"),
            "_known": F.max("_versions").over(key_window) > 0,
        }
    )
    n_covering = F.col("_covering")
    is_known = F.col("_known")
    categories = {
        "n_no_key": ~spec.has_key(),
        "n_unknown": spec.has_key() & ~is_known,
        "n_uncovered": is_known & (n_covering == 0),
        "n_single": n_covering == 1,
        "n_multiple": n_covering > 1,
        "n_last_day": (n_covering > 0) & (n_covering == F.col("_ends")),
    }
    return (
        coverage.filter(F.col("_facts") > 0)
        .groupBy(date_col)
        .agg(
            F.sum("_facts").alias("n_rows"),
            *[
                total(F.when(cond, F.col("_facts"))).alias(name)
                for name, cond in categories.items()
            ],
        )
    )
