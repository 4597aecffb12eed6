"""Approximate statistics that are cheap enough to compute before every load.

Each makes one pass and shuffles only fixed-size sketches, never the keys themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-table sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# Sketch sizes: 2^14 registers give a standard error of 0.8% on a distinct count, and a quantile
# sketch with k = 4096 has a rank error below 0.1%.
_DISTINCT_SKETCH_LG_K = 14
_QUANTILE_SKETCH_K = 4096


def approx_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find the non-null keys with at least ``min_share`` of the rows, and their ``estimated_rows``.

    A frequent-items sketch of m counters is off by at most 3.5 / m of the rows in any row order.
    It is sized here for an error below a quarter of ``min_share``, so every key that meets the
    threshold is reported, and no key below half the threshold is.
    """
    n_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merged = _build_sketch(
        df,
        key,
        build=F.expr(f"approx_top_k_accumulate(_value, {n_counters})"),
        merge=F.expr(f"approx_top_k_combine(_sketch, {n_counters})"),
    )
    return (
        merged.select(
            "_rows", F.inline(F.expr(f"approx_top_k_estimate(_sketch, {top_k})"))
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("_rows"))
        .select(F.col("item").alias(key), F.col("count").alias("estimated_rows"))
    )


def approx_key_cardinality(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Estimate the number of distinct keys per day, per month and overall.

    The coarser grains merge the daily sketches. Returns ``grain`` (``day``, ``month``, ``all``),
    ``period_start``, the exact ``n_rows`` and ``estimated_keys``.
    """
    daily = (
        df.dropna(subset=[key, date_col])
        .groupBy(
            F.trunc(date_col, "month").alias("_month"), F.col(date_col).alias("_day")
        )
        .agg(
            F.count("*").alias("_rows"),
            F.hll_sketch_agg(key, _DISTINCT_SKETCH_LG_K).alias("_sketch"),
        )
    )
    periods = (
        daily.withColumn("_first_day", F.col("_day"))
        .rollup("_month", "_day")
        .agg(
            F.min("_first_day").alias("_first_day"),
            F.sum("_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("estimated_keys"),
        )
    )
    grain = (
        F.when(F.isnotnull("_day"), "day")
        .when(F.isnotnull("_month"), "month")
        .otherwise("all")
    )
    return periods.select(
        grain.alias("grain"),
        F.coalesce("_day", "_month", "_first_day").alias("period_start"),
        "n_rows",
        "estimated_keys",
    )


def approx_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate ``p<percentile>_<value>`` per group, with the exact ``n_rows`` and ``max_<value>``.

    Each estimate is a value from the group whose rank is within ``rank_error`` of the target rank.
    """
    estimates = F.percentile_approx(
        value, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return df.groupBy(*group_by).agg(
        F.count(value).alias("n_rows"),
        F.max(value).alias(f"max_{value}"),
        *[
            estimates[i].alias(f"p{percentile}_{value}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def balanced_key_ranges(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Split an integer key into ranges with similar row counts: ``boundary_no``, ``upper_<key>``.

    A hot key appears as several consecutive boundaries. The KLL sketch stores 64-bit integers;
    ``percentile_approx`` stores doubles and could return an id that does not exist.
    """
    if n_ranges < 2:
        raise ValueError("n_ranges must be at least 2")
    merged = _build_sketch(
        df,
        key,
        build=F.kll_sketch_agg_bigint("_value", _QUANTILE_SKETCH_K),
        merge=F.kll_merge_agg_bigint("_sketch", _QUANTILE_SKETCH_K),
    )
    ranks = F.lit([k / n_ranges for k in range(1, n_ranges)])
    return merged.select(
        F.posexplode(F.kll_sketch_get_quantile_bigint("_sketch", ranks))
    ).select(
        (F.col("pos") + 1).alias("boundary_no"), F.col("col").alias(f"upper_{key}")
    )


def _build_sketch(df: DataFrame, key: str, build: Column, merge: Column) -> DataFrame:
    """Aggregate non-null keys into one row of ``_sketch`` and ``_rows``, or no row if none exist."""
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")
    return (
        df.filter(F.isnotnull(key))
        .select(F.col(key).alias("_value"), merge_group)
        .groupBy("_group")
        .agg(build.alias("_sketch"), F.count("*").alias("_rows"))
        .groupBy(F.lit("all"))
        .agg(merge.alias("_sketch"), F.sum("_rows").alias("_rows"))
    )
