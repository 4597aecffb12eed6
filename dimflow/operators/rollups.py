"""Aggregate skewed facts to a coarser grain to remove skew from downstream joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total


def totals_by(
    df: DataFrame, by: Sequence[str], measure: str, count_as: str = "n_rows"
) -> DataFrame:
    """Return the row count and the sum of ``measure`` per group, treating nulls as 0."""
    return df.groupBy(*by).agg(
        F.count("*").alias(count_as), total(measure).alias(measure)
    )


def with_running_total(
    daily: DataFrame, keys: Sequence[str], date_col: str, measure: str, output_col: str
) -> DataFrame:
    """Add a running total of ``measure`` per key; ``daily`` must have one row per key and day."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(output_col, F.sum(measure).over(running_window))
