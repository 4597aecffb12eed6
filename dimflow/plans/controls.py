"""Data quality and reconciliation controls applied before loading and publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key, filter_latest_per_key
from dimflow.operators.reconcile import reconcile_totals
from dimflow.operators.validation import REASONS, count_rule_failures, validate
from dimflow.sources.quarantine import (
    FULL_LOAD,
    LOAD_ID,
    quarantine_table,
    store_validated,
)
from dimflow.sources.tables import overwrite_table, scan_table
from dimflow.spec import FactSpec


def validate_and_store_batch(
    batch: DataFrame, rules: Mapping[str, Column], table: str, columns: Sequence[str]
) -> DataFrame:
    """Validate a batch against ``rules`` and return the stored ``columns`` plus ``reasons``.

    Accepted rows overwrite ``table`` and rejected rows are quarantined. Failure counts per rule
    are written to ``<table>_rule_failures``.
    """
    accepted = store_validated(
        validate(batch, rules).select(*columns, REASONS), table, columns
    )
    quarantined = scan_table(batch.sparkSession, quarantine_table(table))
    rejected = quarantined.filter(F.col(LOAD_ID) == FULL_LOAD).drop(LOAD_ID)
    overwrite_table(count_rule_failures(rejected, rules), f"{table}_rule_failures")
    return accepted.withColumn(REASONS, F.lit("")).unionByName(rejected)


def publish_released_days(
    facts: DataFrame,
    ledger: DataFrame,
    loaded_days: DataFrame,
    table: str,
    spec: FactSpec,
) -> DataFrame:
    """Publish the latest facts for days that pass every control and return the control results.

    A day is ``released`` if it is in ``loaded_days``, has no null amounts, and its row count and
    total match the ledger. Results for all days are written to ``<table>_controls``. ``table`` is
    replaced by a new directory with one partition per released day.
    """
    day_col, measure = spec.day, spec.measure
    amounts = facts.select(*spec.keys, spec.revision, day_col, measure)
    latest_amounts = latest_per_key(amounts, spec.keys, [spec.revision])
    totals = reconcile_totals(
        latest_amounts.withColumn("unpriced", F.isnull(measure).cast("int")),
        ledger.withColumn("unpriced", F.lit(0)),
        [day_col],
        [measure, "unpriced"],
    )
    load_status = (
        loaded_days.select(day_col).distinct().withColumn("_loaded", F.lit(True))
    )
    results = (
        totals.filter(F.isnotnull(day_col))
        .join(load_status, day_col, "left")
        .select(
            day_col,
            F.col("left_rows").alias("n_facts"),
            F.col("right_rows").alias("n_entries"),
            F.col("left_unpriced").alias("n_unpriced"),
            (F.col(f"left_{measure}") - F.col(f"right_{measure}")).alias("difference"),
            F.isnotnull("_loaded").alias("loaded"),
            (F.isnotnull("_loaded") & F.col("balanced")).alias("released"),
        )
    )
    controls = overwrite_table(results, f"{table}_controls")
    released_days = [
        row[day_col] for row in controls.filter("released").select(day_col).collect()
    ]
    released_facts = filter_latest_per_key(
        facts, spec.keys, spec.revision, F.col(day_col).isin(released_days)
    )
    overwrite_table(released_facts, table, partition_by=[day_col])
    return controls
