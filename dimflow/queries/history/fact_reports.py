"""Reports that join postings to the customer history and aggregate them by segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.rollups import totals_by
from dimflow.operators.temporal import join_point_in_time
from dimflow.plans.layered import layered_report
from dimflow.plans.reports import join_facts_as_of
from dimflow.queries.bank import (
    CUSTOMER_SPEC,
    CUSTOMER_REPORTING_SPEC,
    JOINED_POSTING_COLUMNS,
    POSTING_SPEC,
    REPORTING_DATE,
    SCHEMAS,
    current_postings,
    read_table,
    table_path,
)
from dimflow.queries.loads.batch_loads import scd2_merge_load
from dimflow.sources.catalog import Warehouse

_VERSION_COLUMNS = ("segment", "effective_from")


def fact_join_reporting_date(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Join each posting row to its account's version as of ``reporting_date``."""
    postings = read_table(spark, data_dir, "postings").select(*JOINED_POSTING_COLUMNS)
    dim = read_table(spark, data_dir, "dim_customer")
    return join_facts_as_of(
        spark, postings, dim, CUSTOMER_REPORTING_SPEC, reporting_date, _VERSION_COLUMNS
    )


def fact_join_history_log(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Join each posting row to its account's insert-only history row as of ``reporting_date``."""
    postings = read_table(spark, data_dir, "postings").select(*JOINED_POSTING_COLUMNS)
    log = read_table(spark, data_dir, "dim_customer_hist")
    columns = [*_VERSION_COLUMNS, "load_seq"]
    return join_facts_as_of(
        spark, postings, log, CUSTOMER_REPORTING_SPEC, reporting_date, columns
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting row to the dimension version valid on its business date."""
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "revision", "account_id", "business_date", "amount_cents"
    )
    dim = read_table(spark, data_dir, "dim_customer")
    return join_point_in_time(
        postings, dim, CUSTOMER_SPEC, POSTING_SPEC.day, _VERSION_COLUMNS
    )


def amount_by_segment_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch, then aggregate postings by customer segment as of the posting date."""
    dim = scd2_merge_load(spark, data_dir)
    return (
        _account_days_with_version(spark, data_dir, dim)
        .groupBy(F.isnotnull("effective_from").alias("has_version"), "segment")
        .agg(
            F.sum("n_rows").alias("n_postings"),
            F.sum("amount_cents").alias("amount_cents"),
        )
    )


def segment_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by point-in-time segment and current segment.

    Shows the amounts that reporting from the current snapshot would reclassify.
    """
    dim = read_table(spark, data_dir, "dim_customer")
    current_segments = read_table(spark, data_dir, "dim_customer_active").select(
        "account_id", F.col("segment").alias("segment_now")
    )
    return (
        _account_days_with_version(spark, data_dir, dim)
        .join(current_segments, "account_id", "left")
        .groupBy(F.col("segment").alias("segment_then"), "segment_now")
        .agg(
            F.sum("n_rows").alias("n_postings"),
            F.count_distinct("account_id").alias("n_accounts"),
            F.sum("amount_cents").alias("amount_cents"),
        )
    )


def layered_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals by segment through reconciled bronze, silver and gold tables."""
    gold = layered_report(
        Warehouse.scratch(spark, "risk_report"),
        table_path(data_dir, "postings"),
        SCHEMAS["postings"],
        POSTING_SPEC,
        read_table(spark, data_dir, "dim_customer"),
        CUSTOMER_SPEC,
    )
    return gold.withColumnsRenamed({"n_facts": "n_postings", "n_members": "n_accounts"})


def _account_days_with_version(
    spark: SparkSession, data_dir: str, dim: DataFrame
) -> DataFrame:
    """Sum current postings per account and day, then join them to their dimension versions.

    Pre-aggregating avoids join skew from hot accounts.
    """
    postings = current_postings(
        spark, data_dir, "account_id", POSTING_SPEC.day, POSTING_SPEC.measure
    )
    daily_totals = totals_by(
        postings, ["account_id", POSTING_SPEC.day], POSTING_SPEC.measure
    )
    return join_point_in_time(
        daily_totals,
        dim,
        CUSTOMER_SPEC,
        POSTING_SPEC.day,
        _VERSION_COLUMNS,
        daily_facts=True,
    )
