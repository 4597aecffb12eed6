"""Reconcile two datasets that record the same transactions, by totals or row by row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.functions.dates import whole_seconds_between
from dimflow.functions.rows import all_not_null, matching_condition_names
from dimflow.operators.dedup import union_by_name


class ReconciliationError(RuntimeError):
    """Raised when tables that must hold the same rows have different control totals."""


def reconcile_totals(
    left: DataFrame, right: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare row counts and sums for every group on either side, using null-safe matching.

    Returns ``by``, ``left_rows``, ``left_<measure>``, ``right_rows``, ``right_<measure>`` and
    ``balanced``. Both sides are unioned and aggregated together to avoid a join.
    """
    sides = {"left": left, "right": right}
    unioned = union_by_name(
        *[
            df.select(
                *by,
                F.lit(1).alias(f"{side}_rows"),
                *[F.col(m).alias(f"{side}_{m}") for m in measures],
            )
            for side, df in sides.items()
        ]
    )
    metric_cols = {
        side: [f"{side}_{name}" for name in ("rows", *measures)] for side in sides
    }
    return (
        unioned.groupBy(*by)
        .agg(
            *[
                total(name).alias(name)
                for names in metric_cols.values()
                for name in names
            ]
        )
        .withColumn(
            "balanced",
            F.struct(*metric_cols["left"]) == F.struct(*metric_cols["right"]),
        )
    )


def require_equal_totals(totals: Mapping[str, DataFrame]) -> None:
    """Raise if the named single-row tables of control totals differ. Triggers a Spark job."""
    labelled = [
        df.select(F.lit(name).alias("_name"), "*") for name, df in totals.items()
    ]
    collected = {
        name: tuple(metrics) for name, *metrics in union_by_name(*labelled).collect()
    }
    if len(set(collected.values())) > 1:
        raise ReconciliationError(f"control totals differ: {collected}")


def reconcile_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return the keys where ``right`` differs from ``left``, which must have one row per key.

    ``break_type`` is the first that applies of ``missing`` (only left), ``extra`` (only right),
    ``duplicated`` (multiple right rows) and ``different``, for which ``differing`` lists the
    columns. Also returns ``right_rows``, ``left_<measure>`` and the sum ``right_<measure>``.
    Rows with a null in any key column are ignored.
    """
    expected = left.filter(all_not_null(keys)).select(
        *keys, F.struct(*dict.fromkeys([*compare_cols, *measures])).alias("_left")
    )
    # Values are compared only for keys with a single row, so max() returns that row's values.
    actual = (
        right.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("right_rows"),
            F.struct(*[F.max(c).alias(c) for c in compare_cols]).alias("_right"),
            *[F.sum(m).alias(f"right_{m}") for m in measures],
        )
    )
    differing = matching_condition_names(
        {c: ~F.equal_null(f"_left.{c}", f"_right.{c}") for c in compare_cols}
    )
    break_type = (
        F.when(F.isnull("_right"), "missing")
        .when(F.isnull("_left"), "extra")
        .when(F.col("right_rows") > 1, "duplicated")
        .when(differing != "", "different")
    )
    return (
        expected.join(actual, list(keys), "full")
        .filter(break_type.isNotNull())
        .select(
            *keys,
            break_type.alias("break_type"),
            F.coalesce("right_rows", F.lit(0)).alias("right_rows"),
            *[F.col(f"_left.{m}").alias(f"left_{m}") for m in measures],
            *[f"right_{m}" for m in measures],
            F.when(break_type == "different", differing).alias("differing"),
        )
    )


def reconciliation_lag(
    items: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    sent_at: str,
    matched_at: str,
    limit_seconds: int,
) -> DataFrame:
    """Report the lag to each item's first match by group, clamping negative lags to 0.

    Returns ``by``, ``n_items``, ``n_open`` (no match yet), ``n_breaches`` (lag above the limit),
    ``max_lag_seconds`` and ``mean_lag_seconds``. Items with a null ``sent_at`` are excluded.
    """
    first_matches = matches.groupBy(*keys).agg(F.min(matched_at).alias("_matched_at"))
    lag_seconds = whole_seconds_between(sent_at, "_matched_at")
    return (
        items.filter(F.isnotnull(sent_at))
        .join(first_matches, list(keys), "left")
        .withColumn("_lag", F.when(lag_seconds < 0, 0).otherwise(lag_seconds))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(F.isnull("_lag")).alias("n_open"),
            F.count_if(F.col("_lag") > limit_seconds).alias("n_breaches"),
            F.max("_lag").alias("max_lag_seconds"),
            F.avg("_lag").alias("mean_lag_seconds"),
        )
    )
