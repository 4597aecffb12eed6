"""Report dimension trends over time: membership, migration, churn and size.

The unpartitioned windows here run over aggregates with one row per day or month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.functions.dates import is_month_end, months_since
from dimflow.operators.temporal import FIRST_DAY, LAST_DAY, VERSION, build_timeline
from dimflow.spec import DimensionSpec


def month_end_counts(
    dim: DataFrame,
    spec: DimensionSpec,
    by: Sequence[str],
    first_month: date,
    n_months: int,
) -> DataFrame:
    """Count ``n_members`` per ``month_end`` and value of ``by``, for many month ends in one pass.

    Intervals that span the same month ends are pre-aggregated before being exploded into months,
    so the cost does not scale with members times months.
    """
    first_index = F.greatest(months_since(first_month, FIRST_DAY), F.lit(0))
    last_index = (
        F.least(months_since(first_month, F.date_add(LAST_DAY, 1)), F.lit(n_months)) - 1
    )
    interval_counts = (
        build_timeline(dim, spec, by)
        .select(f"{VERSION}.*", first_index.alias("_first"), last_index.alias("_last"))
        .filter(F.col("_first") <= F.col("_last"))
        .groupBy(*by, "_first", "_last")
        .agg(F.count("*").alias("_members"))
    )
    return (
        interval_counts.withColumn("_month", F.explode(F.sequence("_first", "_last")))
        .groupBy(
            F.last_day(F.add_months(F.lit(first_month), "_month")).alias("month_end"),
            *by,
        )
        .agg(F.sum("_members").alias("n_members"))
    )


def migration_matrix(
    dim: DataFrame, spec: DimensionSpec, before: date, after: date
) -> DataFrame:
    """Count ``n_members`` by their tracked values on two dates.

    ``movement`` is ``entered``, ``left``, ``stayed`` or ``moved``; each tracked column appears as
    ``<column>_before`` and ``<column>_after``.
    """
    version = F.struct(
        spec.start, spec.end, *spec.tracked, spec.tracked_value(dim).alias("_value")
    )
    dates = {"before": before, "after": after}
    members = (
        dim.filter(spec.has_key() & (spec.covers(before) | spec.covers(after)))
        .groupBy(*spec.keys)
        .agg(
            *[
                F.max(F.when(spec.covers(as_of_date), version))["_value"].alias(label)
                for label, as_of_date in dates.items()
            ]
        )
    )
    movement = (
        F.when(F.isnull("before"), "entered")
        .when(F.isnull("after"), "left")
        .when(F.col("before") == F.col("after"), "stayed")
        .otherwise("moved")
    )
    values = [
        F.col(f"{label}.{c}").alias(f"{c}_{label}")
        for label in dates
        for c in spec.tracked
    ]
    return members.groupBy(movement.alias("movement"), *values).agg(
        F.count("*").alias("n_members")
    )


def change_churn(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Count new and changed members per ``load_date``.

    ``churn_rate`` is the share of existing members that received a new version.
    """
    starts = dim.filter(spec.has_key()).select(*spec.keys, spec.start).distinct()
    is_first = F.col(spec.start) == F.min(spec.start).over(
        Window.partitionBy(*spec.keys)
    )
    daily = (
        starts.withColumn("_is_first", is_first)
        .groupBy(F.col(spec.start).alias("load_date"))
        .agg(
            F.count_if("_is_first").alias("n_new"),
            F.count_if(~F.col("_is_first")).alias("n_changed"),
        )
    )
    preceding_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    members_before = F.zeroifnull(F.sum("n_new").over(preceding_window))
    return daily.withColumn("members_before", members_before).withColumns(
        {
            "churn_rate": F.try_divide("n_changed", "members_before"),
            "is_month_end": is_month_end("load_date"),
        }
    )


def dimension_growth(
    dim: DataFrame, spec: DimensionSpec, row_bytes: Column, limit_bytes: int
) -> DataFrame:
    """Return cumulative rows and bytes by month, compared with the broadcast size limit."""
    monthly = dim.groupBy(F.trunc(spec.start, "month").alias("month_start")).agg(
        F.count("*").alias("rows_added"), F.sum(row_bytes).alias("_bytes")
    )
    running_window = Window.orderBy("month_start")
    cumulative = monthly.select(
        "month_start",
        "rows_added",
        F.sum("rows_added").over(running_window).alias("total_rows"),
        F.sum("_bytes").over(running_window).alias("total_bytes"),
    )
    return cumulative.withColumns(
        {
            "limit_share": F.col("total_bytes") / limit_bytes,
            "over_limit": F.col("total_bytes") > limit_bytes,
        }
    )


def forecast_growth(
    dim: DataFrame,
    spec: DimensionSpec,
    by: Sequence[str],
    first_month: date,
    months_seen: int,
    months_ahead: int,
) -> DataFrame:
    """Forecast each group's cumulative row count using least-squares linear regression.

    The trend is fitted to ``months_seen`` month ends starting at ``first_month``. Returns
    ``by``, ``month_start``, ``rows_per_month`` and ``projected_rows``.
    """
    if months_seen < 2 or months_ahead < 1:
        raise ValueError(
            "a forecast needs at least two months seen and one month ahead"
        )
    monthly = dim.groupBy(
        *by, months_since(first_month, spec.start).alias("_added")
    ).agg(F.count("*").alias("_rows"))
    cumulative = (
        monthly.withColumn("_month", _explode_months(0, months_seen))
        .groupBy(*by, "_month")
        .agg(
            total(F.when(F.col("_added") <= F.col("_month"), F.col("_rows"))).alias(
                "_size"
            )
        )
    )
    # Center the month index and double it to keep the sums in integer arithmetic.
    offset = 2 * F.col("_month") - (months_seen - 1)
    trends = cumulative.groupBy(*by).agg(
        (2 * F.sum(offset * F.col("_size")) / F.sum(offset * offset)).alias(
            "rows_per_month"
        ),
        (F.sum("_size") / months_seen).alias("_mean"),
    )
    return trends.withColumn(
        "_month", _explode_months(months_seen, months_ahead)
    ).select(
        *by,
        F.add_months(F.lit(first_month.replace(day=1)), "_month").alias("month_start"),
        "rows_per_month",
        (F.col("_mean") + F.col("rows_per_month") * offset / 2).alias("projected_rows"),
    )


def _explode_months(first_index: int, n_months: int) -> Column:
    return F.explode(F.sequence(F.lit(first_index), F.lit(first_index + n_months - 1)))
