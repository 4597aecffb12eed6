"""Exact profiles of a table's key distribution, to diagnose skew before it fails a run.

Each profile starts with a count per key, which Spark partially aggregates on the map side, so a
hot key costs no more to profile than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import meets_min_share, total
from dimflow.functions.rows import all_not_null
from dimflow.operators.dedup import union_by_name
from dimflow.operators.salting import SALT, HotKeys


def profile_key_skew(
    df: DataFrame, keys: Sequence[str], skew_factor: float = 5
) -> DataFrame:
    """Return ``n_rows``, ``share``, ``ratio_to_median`` and ``is_hot`` for each key.

    A key is hot if its row count exceeds ``skew_factor`` times the median. The exact median is
    cheap: its state is one counter per distinct row count, and n rows yield at most sqrt(2n)
    distinct counts.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    overall = counts.agg(
        F.struct(F.sum("n_rows").alias("sum"), F.median("n_rows").alias("median"))
    )
    n_rows = F.col("n_rows")
    median = F.col("_overall.median")
    return counts.withColumn("_overall", overall.scalar()).select(
        *keys,
        "n_rows",
        (n_rows / F.col("_overall.sum")).alias("share"),
        (n_rows / median).alias("ratio_to_median"),
        (n_rows > skew_factor * median).alias("is_hot"),
    )


def profile_partition_skew(
    df: DataFrame,
    keys: Sequence[str],
    partition_col: str | None = None,
    skew_factor: float = 5,
) -> DataFrame:
    """Distinguish partitions skewed by a hot key from partitions that are simply large.

    ``diagnosis`` is ``even`` up to ``skew_factor`` times the median partition size. Above that it
    is ``key_skew`` (fixed by salting) if the top key holds over a third of the partition, and
    otherwise ``partition_skew`` (fixed by repartitioning). If ``partition_col`` is omitted, the
    DataFrame's physical partitions are profiled as ``partition_id``.
    """
    if partition_col is None:
        df = df.withColumn("partition_id", F.spark_partition_id())
        partition_col = "partition_id"
    counts = df.groupBy(partition_col, *keys).agg(F.count("*").alias("_rows"))
    sort_key = F.when(
        all_not_null(keys), F.struct(F.negate("_rows").alias("_minus"), *keys)
    )
    partitions = counts.groupBy(partition_col).agg(
        F.sum("_rows").alias("n_rows"), F.min(sort_key).alias("_top")
    )
    sizes = df.groupBy(partition_col).agg(F.count("*").alias("_rows"))
    n_rows, median = F.col("n_rows"), F.col("_median")
    top_rows = F.coalesce(F.negate("_top._minus"), F.lit(0))
    diagnosis = (
        F.when(n_rows <= skew_factor * median, "even")
        .when(3 * top_rows > n_rows, "key_skew")
        .otherwise("partition_skew")
    )
    return partitions.withColumn(
        "_median", sizes.agg(F.median("_rows")).scalar()
    ).select(
        partition_col,
        "n_rows",
        *[F.col(f"_top.{key}").alias(f"top_{key}") for key in keys],
        top_rows.alias("top_rows"),
        (n_rows / median).alias("ratio_to_median"),
        diagnosis.alias("diagnosis"),
    )


def profile_shuffle_balance(
    df: DataFrame, keys: Sequence[str], tasks: int, max_salts: int
) -> DataFrame:
    """Measure how evenly ``plain`` and ``salted`` shuffles by ``keys`` load ``tasks`` reducers.

    Runs both shuffles on the key columns only and counts the rows per reducer. Null keys are
    excluded, as in an inner join. Returns ``strategy``, ``n_rows``, ``busy_tasks``,
    ``largest_task_rows`` and ``imbalance``, the ratio of the largest task size to the mean.
    """

    def count_rows_per_task(
        strategy: str, input_df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        shuffled = (
            input_df.filter(all_not_null(keys)).select(*by).repartition(tasks, *by)
        )
        per_task = shuffled.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("_rows")
        )
        return per_task.select(F.lit(strategy).alias("strategy"), "_rows")

    salted = HotKeys(df, keys, tasks, max_salts).deal(df)
    return (
        count_rows_per_task("plain", df, keys)
        .union(count_rows_per_task("salted", salted, [*keys, SALT]))
        .groupBy("strategy")
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.count("*").alias("busy_tasks"),
            F.max("_rows").alias("largest_task_rows"),
            (F.max("_rows") / (F.sum("_rows") / tasks)).alias("imbalance"),
        )
    )


def find_dominant_keys(
    counts: DataFrame, keys: Sequence[str], period_col: str, min_share: Fraction
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows in their period.

    ``counts`` holds ``n_rows`` per period and key. Adds ``period_rows`` and ``share``. Null keys
    count toward the period total but are never dominant. At most ``1 / min_share`` keys per period
    can qualify, so each task shuffles only that many and no task receives a whole period.
    """
    totals = counts.groupBy(period_col).agg(F.sum("n_rows").alias("period_rows"))
    rank = F.row_number().over(
        Window.partitionBy(period_col).orderBy(F.desc("n_rows"), *keys)
    )
    top_keys = counts.withColumn("_place", rank).filter(
        F.col("_place") <= int(1 / min_share)
    )
    is_dominant = meets_min_share(F.col("n_rows"), F.col("period_rows"), min_share)
    return (
        top_keys.join(totals, period_col)
        .filter(all_not_null(keys) & is_dominant)
        .withColumn("share", F.col("n_rows") / F.col("period_rows"))
        .drop("_place")
    )


def find_recurring_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Distinguish recurring hot keys, which need an upstream fix, from one-off spikes.

    A key is hot on a day if it holds at least ``min_share`` of that day's rows, and
    ``is_permanent`` if it is hot on at least half of all days.
    """
    dated = df.filter(F.isnotnull(date_col))
    counts = dated.groupBy(date_col, *keys).agg(F.count("*").alias("n_rows"))
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )
    return (
        find_dominant_keys(counts, keys, date_col, min_share)
        .withColumn("_streak", streak_id)
        .withColumn("_length", F.count("*").over(Window.partitionBy(*keys, "_streak")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("hot_days"),
            F.min(date_col).alias("first_hot_date"),
            F.max(date_col).alias("last_hot_date"),
            F.max("_length").alias("longest_streak"),
            F.max("share").alias("peak_share"),
        )
        .withColumn(
            "is_permanent",
            2 * F.col("hot_days") >= dated.agg(F.count_distinct(date_col)).scalar(),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_null``, exact ``n_distinct`` and ``top_value_rows`` for each column.

    All columns are profiled with one scan and one shuffle. Values are unpivoted into one field per
    data type, so they are compared exactly and never cast to strings.
    """
    fields_by_type = {
        dtype: f"_slot_{i}"
        for i, dtype in enumerate(dict.fromkeys(t for _, t in df.dtypes))
    }

    def build_cell(position: int, name: str, dtype: str) -> Column:
        values = [
            (
                F.col(name) if field_type == dtype else F.lit(None).cast(field_type)
            ).alias(field_name)
            for field_type, field_name in fields_by_type.items()
        ]
        return F.struct(
            F.lit(position).alias("_column"), F.isnull(name).alias("_null"), *values
        )

    cells = df.select(
        F.inline(
            F.array(*[build_cell(i, *column) for i, column in enumerate(df.dtypes)])
        )
    )
    n_rows, is_null = F.col("_rows"), F.col("_null")
    metrics = {
        "n_rows": F.sum(n_rows),
        "n_null": F.sum(F.when(is_null, n_rows)),
        "n_distinct": F.count_if(~is_null),
        "top_value_rows": F.max(F.when(~is_null, n_rows)),
    }
    profile = (
        cells.groupBy(cells.columns)
        .agg(F.count("*").alias("_rows"))
        .groupBy("_column")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "_column", "column_name"
    )
    return (
        column_names.join(profile, "_column", "left")
        .fillna(0, list(metrics))
        .drop("_column")
    )


def compute_join_cardinalities(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count the rows that an inner join of ``fact`` with each named dimension would produce.

    Multiplying both sides' per-key counts gives the exact cardinality without running the join.
    Sampling would miss the few hot keys with long histories that produce most of the output.
    Returns ``dimension_table``, ``fact_rows``, ``dimension_rows`` and ``n_pairs``.
    """
    tables = [fact, *dimensions.values()]
    tagged = [df.select(*keys, F.lit(i).alias("_side")) for i, df in enumerate(tables)]
    counts = (
        union_by_name(*tagged)
        .groupBy(*keys)
        .agg(
            *[
                F.count_if(F.col("_side") == i).alias(f"_rows_{i}")
                for i in range(len(tables))
            ]
        )
    )
    fact_rows = F.col("_rows_0")
    reports = [
        F.struct(
            F.lit(name).alias("dimension_table"),
            total(fact_rows).alias("fact_rows"),
            total(f"_rows_{i}").alias("dimension_rows"),
            total(F.when(all_not_null(keys), fact_rows * F.col(f"_rows_{i}"))).alias(
                "n_pairs"
            ),
        )
        for i, name in enumerate(dimensions, start=1)
    ]
    return counts.agg(F.array(*reports).alias("_reports")).select(F.inline("_reports"))
