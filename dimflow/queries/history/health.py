"""Detect, quantify and repair integrity issues that past loads left in the customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import history_health
from dimflow.operators.history_log import resolve_log, detect_snapshot_drift
from dimflow.operators.temporal import FIRST_DAY, LAST_DAY, compare_timelines
from dimflow.plans.history_jobs import repair, restore_snapshot
from dimflow.queries.bank import (
    CUSTOMER_SPEC,
    POSTING_SPEC,
    register_source_table,
    read_table,
)
from dimflow.sources.catalog import Warehouse
from dimflow.sources.tables import overwrite_table


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity issues in each account's history, with the number of affected rows."""
    return history_health.audit_history(
        read_table(spark, data_dir, "dim_customer"), CUSTOMER_SPEC
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dimension so each account has contiguous, non-overlapping versions."""
    table = Warehouse.scratch(spark, "repair").table("dim_customer")
    return repair(
        spark, read_table(spark, data_dir, "dim_customer"), table, CUSTOMER_SPEC
    )


def fact_dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings a plain date-range join would drop or duplicate, per business date."""
    postings = read_table(spark, data_dir, "postings")
    dim = read_table(spark, data_dir, "dim_customer")
    return history_health.fact_coverage(postings, dim, CUSTOMER_SPEC, POSTING_SPEC.day)


def snapshot_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that differ between the reporting snapshot and the insert-only history."""
    snapshot = read_table(spark, data_dir, "dim_customer_active")
    log = read_table(spark, data_dir, "dim_customer_hist")
    return detect_snapshot_drift(snapshot, log, CUSTOMER_SPEC).select(
        "account_id",
        "drift",
        F.col("history.segment").alias("history_segment"),
        F.col("history.effective_from").alias("history_from"),
        F.col("snapshot.segment").alias("snapshot_segment"),
        F.col("snapshot.effective_from").alias("snapshot_from"),
    )


def snapshot_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reporting snapshot from the insert-only history, removing all drift."""
    snapshot = register_source_table(
        Warehouse.scratch(spark, "restore"), data_dir, "dim_customer_active"
    )
    log = read_table(spark, data_dir, "dim_customer_hist")
    return restore_snapshot(spark, log, snapshot, CUSTOMER_SPEC)


def history_timeline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which the dimension differs from the insert-only history."""
    dim = read_table(spark, data_dir, "dim_customer")
    log = read_table(spark, data_dir, "dim_customer_hist").drop("customer_name", "city")
    (log_start_date,) = log.agg(F.min(CUSTOMER_SPEC.start)).first()
    break_type = F.when(F.isnull("right"), "only_dimension").when(
        F.isnull("left"), "only_log"
    )
    breaks = compare_timelines(
        dim, resolve_log(log, CUSTOMER_SPEC), CUSTOMER_SPEC, log_start_date
    ).select(
        *CUSTOMER_SPEC.keys,
        FIRST_DAY,
        LAST_DAY,
        break_type.otherwise("segment").alias("break_type"),
        F.col("left.segment").alias("dimension_segment"),
        F.col("right.segment").alias("log_segment"),
    )
    return overwrite_table(
        breaks, Warehouse.scratch(spark, "timelines").table("breaks")
    )
