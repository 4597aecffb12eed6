"""Exact and approximate data distribution profiles for the postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.dates import whole_seconds_between
from dimflow.operators import profiling, salting, sampling, sketches
from dimflow.queries.bank import ACCOUNT_KEYS, POSTING_SPEC, read_table
from dimflow.sources.catalog import Warehouse
from dimflow.sources.tables import overwrite_table


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of posting rows and flag those far above the typical share."""
    return profiling.profile_key_skew(
        read_table(spark, data_dir, "postings"), ACCOUNT_KEYS
    )


def partition_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition sizes by business date, attributing skew to a hot key or overall volume."""
    postings = read_table(spark, data_dir, "postings")
    return profiling.profile_partition_skew(postings, ACCOUNT_KEYS, POSTING_SPEC.day)


def recurring_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that reach 5% of any day's postings and report how often they do."""
    postings = read_table(spark, data_dir, "postings")
    return profiling.find_recurring_hot_keys(postings, ACCOUNT_KEYS, POSTING_SPEC.day)


def salt_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salt buckets each hot account needs and the dimension rows salting would add."""
    plan = salting.build_salt_plan(
        read_table(spark, data_dir, "postings"), ACCOUNT_KEYS
    )
    return salting.with_salt_cost(
        plan, read_table(spark, data_dir, "dim_customer"), ACCOUNT_KEYS
    )


def shuffle_balance(
    spark: SparkSession,
    data_dir: str,
    tasks: int = salting.DEFAULT_TASKS,
    max_salts: int = salting.DEFAULT_MAX_SALTS,
) -> DataFrame:
    """Compare the largest shuffle partition of a join on account, with and without salting."""
    postings = read_table(spark, data_dir, "postings")
    return profiling.profile_shuffle_balance(postings, ACCOUNT_KEYS, tasks, max_salts)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for each posting column to help choose keys."""
    return profiling.profile_columns(read_table(spark, data_dir, "postings"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find accounts with roughly 1% or more of the posting rows."""
    return sketches.approx_hot_keys(
        read_table(spark, data_dir, "postings"), "account_id"
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with postings per day, per month and overall."""
    postings = read_table(spark, data_dir, "postings")
    estimates = sketches.approx_key_cardinality(
        postings, "account_id", POSTING_SPEC.day
    )
    return estimates.withColumnRenamed("estimated_keys", "estimated_accounts")


def approx_arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles, in seconds, for each source system's original postings."""
    original_postings = read_table(spark, data_dir, "postings").filter(
        (F.col("revision") == 0) & F.isnotnull("posted_at")
    )
    lags = original_postings.withColumn(
        "seconds", whole_seconds_between("posted_at", "received_at")
    )
    return sketches.approx_percentiles(lags, ["source_system"], "seconds")


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the output row count of joining postings to each dimension table on account."""
    table_names = ["dim_customer", "dim_customer_hist", "dim_customer_active"]
    dimensions = {name: read_table(spark, data_dir, name) for name in table_names}
    cardinalities = profiling.compute_join_cardinalities(
        read_table(spark, data_dir, "postings"), dimensions, ACCOUNT_KEYS
    )
    return cardinalities.withColumnRenamed("n_pairs", "estimated_pairs")


def balanced_key_ranges(
    spark: SparkSession, data_dir: str, n_ranges: int = 32
) -> DataFrame:
    """Find account ID boundaries that split the postings into ranges of roughly equal size."""
    postings = read_table(spark, data_dir, "postings")
    return sketches.balanced_key_ranges(postings, "account_id", n_ranges)


def skew_preserving_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Write a 1-in-``one_in`` sample of distinct posting rows, preserving each account's share."""
    postings = read_table(spark, data_dir, "postings")
    id_columns = [*POSTING_SPEC.keys, POSTING_SPEC.revision]
    sample = sampling.skew_preserving_sample(postings, ACCOUNT_KEYS, id_columns, one_in)
    stored_sample = overwrite_table(
        sample, Warehouse.scratch(spark, "sample").table("postings_sample")
    )
    return stored_sample.select(
        *id_columns, "account_id", "business_date", "amount_cents"
    )
