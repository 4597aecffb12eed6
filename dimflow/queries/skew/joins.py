"""Joins on skewed postings, where a single account can hold a large share of the rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import joins
from dimflow.operators.dedup import union_by_name
from dimflow.operators.rollups import totals_by, with_running_total
from dimflow.operators.salting import DEFAULT_MAX_SALTS, DEFAULT_TASKS
from dimflow.operators.temporal import active_rows
from dimflow.plans.reports import write_reports
from dimflow.queries.bank import (
    ACCOUNT_KEYS,
    CUSTOMER_SPEC,
    JOINED_POSTING_COLUMNS,
    POSTING_SPEC,
    current_postings,
    read_table,
)
from dimflow.sources.catalog import Warehouse
from dimflow.sources.tables import overwrite_table


def small_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source system name and business line, using a broadcast join to avoid a shuffle."""
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "revision", "source_system", "amount_cents"
    )
    systems = read_table(spark, data_dir, "source_systems")
    joined = joins.broadcast_join(postings, systems, ["source_system"], "left")
    return joined.select(*postings.columns, "system_name", "business_line")


def large_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join postings to customers with a shuffle join, never broadcasting the dimension."""
    attributes = ["customer_name", "city", "segment"]
    customers = _read_customers(spark, data_dir, *attributes)
    joined = joins.shuffle_join(
        _read_postings(spark, data_dir), customers, ACCOUNT_KEYS, "inner"
    )
    return joined.select(*JOINED_POSTING_COLUMNS, *attributes)


def salted_inner_join(
    spark: SparkSession, data_dir: str, n_salts: int = DEFAULT_MAX_SALTS
) -> DataFrame:
    """Inner join postings to all matching active dimension rows, using ``n_salts`` salt buckets."""
    active_dim = active_rows(read_table(spark, data_dir, "dim_customer"), CUSTOMER_SPEC)
    joined = joins.salted_join(
        _read_postings(spark, data_dir), active_dim, ACCOUNT_KEYS, "inner", n_salts
    )
    return joined.select(*JOINED_POSTING_COLUMNS, "segment", "effective_from")


def salted_left_join(
    spark: SparkSession, data_dir: str, n_salts: int = DEFAULT_MAX_SALTS
) -> DataFrame:
    """Left join postings to the snapshot using ``n_salts`` salt buckets, keeping each row once."""
    customers = _read_customers(spark, data_dir, "segment").withColumn(
        "matched", F.lit(True)
    )
    joined = joins.salted_join(
        _read_postings(spark, data_dir), customers, ACCOUNT_KEYS, "left", n_salts
    )
    return joined.select(*JOINED_POSTING_COLUMNS, "matched", "segment").fillna(
        {"matched": False}
    )


def hot_key_join(
    spark: SparkSession,
    data_dir: str,
    tasks: int = DEFAULT_TASKS,
    max_salts: int = DEFAULT_MAX_SALTS,
) -> DataFrame:
    """Add the customer's city and segment to every posting row, salting only the hot keys."""
    postings = _read_postings(spark, data_dir)
    customers = _read_customers(spark, data_dir, "city", "segment")
    joined = joins.hot_key_join(
        postings, customers, ACCOUNT_KEYS, "left", tasks, max_salts
    )
    return joined.select(*JOINED_POSTING_COLUMNS, "n_salts", "city", "segment")


def size_adaptive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by business line and segment, choosing join strategies at runtime."""
    postings = read_table(spark, data_dir, "postings")
    systems = read_table(spark, data_dir, "source_systems").select(
        "source_system", "business_line"
    )
    pre_aggregated = totals_by(
        postings, ["account_id", "source_system"], POSTING_SPEC.measure
    )
    with_business_line = joins.adaptive_join(pre_aggregated, systems, ["source_system"])
    # Pre-aggregation leaves one row per account and system, so this join needs no skew handling.
    enriched = with_business_line.join(
        _read_customers(spark, data_dir, "segment"), "account_id", "left"
    )
    return enriched.groupBy("business_line", "segment").agg(*_group_totals("n_rows"))


def shared_join_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports of current postings by segment, city and product from one shared join."""
    warehouse = Warehouse.scratch(spark, "shared_reports")
    postings = current_postings(
        spark, data_dir, "account_id", "product", POSTING_SPEC.measure
    )
    pre_aggregated = totals_by(
        postings, ["account_id", "product"], POSTING_SPEC.measure
    )
    enriched = pre_aggregated.join(
        _read_customers(spark, data_dir, "segment", "city"), "account_id", "left"
    )

    def build_report(attribute: str, df: DataFrame) -> DataFrame:
        group_columns = [
            F.lit(attribute).alias("report"),
            F.col(attribute).alias("group_value"),
        ]
        return df.groupBy(group_columns).agg(*_group_totals("n_postings"))

    report_builders = {
        warehouse.table(f"postings_by_{attribute}"): partial(build_report, attribute)
        for attribute in ("segment", "city", "product")
    }
    return union_by_name(*write_reports(enriched, report_builders))


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current posting totals per account and day, removing skew for downstream queries."""
    grain = ["account_id", POSTING_SPEC.day]
    postings = current_postings(spark, data_dir, *grain, POSTING_SPEC.measure).dropna(
        subset=grain
    )
    daily_totals = totals_by(
        postings, grain, POSTING_SPEC.measure, count_as="n_postings"
    )
    running_totals = with_running_total(
        daily_totals,
        ACCOUNT_KEYS,
        POSTING_SPEC.day,
        POSTING_SPEC.measure,
        "running_cents",
    )
    return overwrite_table(
        running_totals, Warehouse.scratch(spark, "daily").table("account_daily_totals")
    )


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings").select(*JOINED_POSTING_COLUMNS)


def _read_customers(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_customer_active").select(
        *ACCOUNT_KEYS, *attributes
    )


def _group_totals(count_alias: str) -> list[Column]:
    return [
        F.sum("n_rows").alias(count_alias),
        F.count_distinct("account_id").alias("n_accounts"),
        F.sum("amount_cents").alias("amount_cents"),
    ]
