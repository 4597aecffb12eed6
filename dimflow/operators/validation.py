"""Row-level validation with named rules; every failed rule is recorded as a rejection reason."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.rows import all_not_null, matching_condition_names
from dimflow.operators.joins import adaptive_join

REASONS = "reasons"


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the failed rules, or an empty string.

    Each rule is a condition that is true for an invalid row.
    """
    return df.withColumn(REASONS, matching_condition_names(rules))


def is_accepted() -> Column:
    """Return a condition that is true for validated rows that passed every rule."""
    return F.col(REASONS) == ""


def required(columns: Iterable[str]) -> dict[str, Column]:
    """Build a not-null rule named ``missing_<column>`` for each column."""
    return {f"missing_{name}": F.isnull(name) for name in columns}


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add a flag that is true on every row whose non-null key also occurs on another row."""
    key_flags = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg((F.count("*") > 1).alias(flag_col))
    )
    flagged = adaptive_join(df, key_flags.filter(F.col(flag_col)), keys)
    return flagged.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def flag_unknown(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag that is true where the key is null or absent from ``lookup``."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_col, F.lit(False))
    return adaptive_join(df, lookup_keys, keys).select(
        *df.columns, F.isnull(flag_col).alias(flag_col)
    )


def count_rule_failures(validated: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Count ``n_failures`` per ``rule``, including rules with no failures."""
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(F.find_in_set(F.lit(rule), REASONS) > 0).alias("n_failures"),
        )
        for rule in rules
    ]
    return validated.agg(F.array(*counts).alias("_counts")).select(F.inline("_counts"))
