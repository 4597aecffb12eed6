"""Deduplicate rows by key and handle exact duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.rows import all_not_null
from dimflow.schema import comparable_columns

_COPIES_PER_CHUNK = 10_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls sort lowest.

    Ties are broken by the remaining columns, so the result never depends on row order. Uses an
    aggregation rather than a window, so each task shuffles one row per key regardless of skew.
    ``aggregates`` adds columns computed over all of the key's rows in the same pass.
    """
    value_cols = [*order_by, *[c for c in df.columns if c not in (*keys, *order_by)]]
    comparable_cols = comparable_columns(df)
    if all(c in comparable_cols for c in value_cols):
        latest_row = F.max(F.struct(*value_cols))
    else:
        latest_row = F.max_by(
            F.struct(*value_cols),
            F.struct(*[c for c in value_cols if c in comparable_cols]),
        )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("_winner"), *extra_aggs)
        .select(*[c if c in keys else f"_winner.{c}" for c in df.columns], *aggregates)
    )


def filter_latest_per_key(
    df: DataFrame, keys: Sequence[str], revision_col: str, predicate: Column
) -> DataFrame:
    """Return each key's row with the highest ``revision_col``, if it satisfies ``predicate``.

    The predicate is pushed down to the scan of the full rows. Checking whether a matching row has
    been superseded reads only the key and revision columns.
    """
    max_revisions = df.groupBy(*keys).agg(F.max(revision_col).alias("_newest"))
    joined = latest_per_key(df.filter(predicate), keys, [revision_col]).join(
        max_revisions, list(keys)
    )
    return joined.filter(F.col(revision_col) >= F.col("_newest")).select(df.columns)


def ensure_unique_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Enforce unique, non-null keys so that a batch is safe to merge.

    ``order_by`` selects which duplicate to keep. Without it, a duplicate key fails the job; a null
    key always does. Either would leave a dimension member with multiple active versions.
    """
    latest = latest_per_key(df, keys, order_by, _n_rows=F.count("*"))
    # Referencing the count stops Spark from pushing this check down past upstream filters.
    has_null_key = (F.col("_n_rows") > 0) & ~all_not_null(keys)
    is_valid = F.when(
        has_null_key, F.raise_error("the batch has a row with a null key")
    )
    if not order_by:
        message = F.concat(F.lit("the batch repeats key "), F.to_json(F.struct(*keys)))
        is_valid = is_valid.when(F.col("_n_rows") > 1, F.raise_error(message))
    return latest.filter(is_valid.otherwise(True)).drop("_n_rows")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering its copies from 0 in ``index_col``.

    Large counts are split into chunks and repartitioned first, so no single task emits all copies
    of a row.
    """
    last_index = F.col(count_col) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return (
        chunks.repartition(*comparable_columns(chunks))
        .withColumn(index_col, F.explode(indices))
        .drop(count_col, "_first")
    )


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``df.exceptAll(other)``, spreading heavily duplicated rows across tasks."""
    weighted = df.withColumn("_n", F.lit(1)).unionByName(
        other.withColumn("_n", F.lit(-1))
    )
    net_counts = weighted.groupBy(*df.columns).agg(F.sum("_n").alias("_n"))
    return repeat_rows(net_counts, "_n", "_copy").drop("_copy")
