"""SLA monitoring over a log of job runs: durations, missed days and write contention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.dates import whole_seconds_between
from dimflow.operators.running import (
    with_running_aggregates,
    max_preceding,
    sum_preceding,
)


def sla_report(
    runs: DataFrame,
    group_by: Sequence[str],
    started_at: str,
    finished_at: str,
    limit_seconds: Column | int,
    failed: Column,
) -> DataFrame:
    """Report runs, failures, SLA breaches, and the maximum and mean duration per group.

    A run that never finished, or that finished before it started, counts as untimed.
    """
    duration = whole_seconds_between(started_at, finished_at)
    return (
        runs.withColumn("_seconds", F.when(duration >= 0, duration))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(failed).alias("n_failed"),
            F.count_if(F.isnull("_seconds")).alias("n_untimed"),
            F.count_if(F.col("_seconds") > limit_seconds).alias("n_breaches"),
            F.max("_seconds").alias("max_seconds"),
            F.avg("_seconds").alias("mean_seconds"),
        )
    )


def find_missing_days(
    runs: DataFrame,
    sources: DataFrame,
    date_col: str,
    is_attempt: Column,
    succeeded: Column,
) -> DataFrame:
    """List the days in the log's date range on which a source had no successful attempt.

    ``sources`` lists the expected sources, and its columns must also exist in ``runs``. Returns
    them with ``date_col``, that day's ``n_attempts`` and the preceding ``last_success_date``.
    """
    keys = sources.columns
    calendar = runs.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    expected = sources.withColumn(date_col, calendar).withColumn(
        date_col, F.explode(date_col)
    )
    attempts = (
        runs.filter(is_attempt)
        .groupBy(*keys, date_col)
        .agg(F.count("*").alias("n_attempts"), F.bool_or(succeeded).alias("_succeeded"))
    )
    last_success = F.max(F.when(F.col("_succeeded"), F.col(date_col)))
    return (
        expected.join(attempts, [*keys, date_col], "left")
        .fillna({"n_attempts": 0, "_succeeded": False})
        .withColumn(
            "last_success_date",
            last_success.over(Window.partitionBy(keys).orderBy(date_col)),
        )
        .filter(~F.col("_succeeded"))
        .drop("_succeeded")
    )


def concurrent_writers(
    runs: DataFrame, target: str, started_at: str, finished_at: str
) -> DataFrame:
    """Report ``n_runs``, ``n_overlapping``, ``peak_writers`` and the first ``peak_at`` per target.

    A run writes to its target over the half-open interval [start, end). A sweep line avoids a
    self-join: the running count of starts minus ends gives the active writers at each timestamp.
    A run has no overlap if it was the only writer and nothing started or ended while it ran.
    """
    events = runs.filter(F.col(finished_at) > F.col(started_at)).select(
        target,
        started_at,
        F.posexplode(F.array(started_at, finished_at)).alias("_is_end", "_at"),
    )
    deltas = events.groupBy(target, "_at").agg(
        F.sum("_is_end").alias("_ends"),
        F.sum(1 - 2 * F.col("_is_end")).alias("_change"),
        F.max(F.when(F.col("_is_end") == 1, F.col(started_at))).alias("_ending_since"),
    )
    running_counts = with_running_aggregates(
        deltas,
        [target],
        [F.to_date("_at"), F.hour("_at") * 60 + F.minute("_at")],
        ["_at"],
        _writers_before=sum_preceding(F.col("_change")),
        _previous_at=max_preceding(F.col("_at")),
    )
    no_overlap = (F.col("_writers_before") == 1) & (
        F.col("_previous_at") == F.col("_ending_since")
    )
    n_writers = F.col("_writers_before") + F.col("_change")
    return running_counts.groupBy(target).agg(
        F.sum("_ends").alias("n_runs"),
        (F.sum("_ends") - F.count_if(no_overlap)).alias("n_overlapping"),
        F.max(n_writers).alias("peak_writers"),
        F.min_by("_at", F.struct(-n_writers, "_at")).alias("peak_at"),
    )
