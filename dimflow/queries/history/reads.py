"""Queries that read the dimension, insert-only history and feed without introducing duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import temporal
from dimflow.operators.dedup import latest_per_key
from dimflow.operators.history_log import resolve_log_before_load
from dimflow.plans.history_jobs import compact_log
from dimflow.queries.bank import (
    ACCOUNT_KEYS,
    CUSTOMER_SPEC,
    CUSTOMER_REPORTING_SPEC,
    REPORTING_DATE,
    read_table,
)
from dimflow.sources.catalog import Warehouse


def dimension_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = REPORTING_DATE
) -> DataFrame:
    """Return the dimension's reporting view on ``as_of_date``, with at most one row per account."""
    return temporal.as_of(
        read_table(spark, data_dir, "dim_customer"), CUSTOMER_REPORTING_SPEC, as_of_date
    )


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's versions from newest to oldest and add the previous segment."""
    return temporal.rank_versions(
        read_table(spark, data_dir, "dim_customer"), CUSTOMER_SPEC
    )


def latest_record_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest feed record by extract date, with its distinct record count."""
    feed = read_table(spark, data_dir, "customer_feed").filter(CUSTOMER_SPEC.has_key())
    return latest_per_key(
        feed.select(
            "account_id", "feed_id", "customer_name", "city", "segment", "extract_date"
        ),
        ACCOUNT_KEYS,
        ["extract_date", "feed_id"],
        n_records=F.count_distinct("feed_id"),
    )


def history_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the insert-only history into a new table with one row per version."""
    table = Warehouse.scratch(spark, "log_compaction").table("dim_customer_resolved")
    return compact_log(
        spark, read_table(spark, data_dir, "dim_customer_hist"), table, CUSTOMER_SPEC
    )


def history_as_known_earlier(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 2, 1)
) -> DataFrame:
    """Return the history before the first load with a version dated on or after ``cutoff_date``."""
    history_log = read_table(spark, data_dir, "dim_customer_hist")
    cutoff_load_seq = history_log.filter(F.col("effective_from") >= cutoff_date).agg(
        F.min("load_seq")
    )
    return resolve_log_before_load(history_log, CUSTOMER_SPEC, cutoff_load_seq.scalar())
