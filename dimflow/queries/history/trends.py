"""Trend queries for the customer base and dimension table growth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimflow.functions.rows import row_size_bytes
from dimflow.operators import history_trends
from dimflow.operators.sizing import BROADCAST_LIMIT_BYTES
from dimflow.queries.bank import CUSTOMER_SPEC, REPORTING_DATE, read_table

# An 8-byte account ID, two 4-byte dates and a 1-byte flag.
_FIXED_ROW_BYTES = 17


def month_end_segment_counts(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    n_months: int = 61,
) -> DataFrame:
    """Count accounts per segment at each month end."""
    dim = read_table(spark, data_dir, "dim_customer")
    counts = history_trends.month_end_counts(
        dim, CUSTOMER_SPEC, ["segment"], first_month, n_months
    )
    return counts.withColumnRenamed("n_members", "n_accounts")


def segment_migration_matrix(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 2, 25),
    end_date: date = REPORTING_DATE,
) -> DataFrame:
    """Count accounts that entered, left, stayed in or changed segments between two dates."""
    dim = read_table(spark, data_dir, "dim_customer")
    matrix = history_trends.migration_matrix(dim, CUSTOMER_SPEC, start_date, end_date)
    return matrix.withColumnRenamed("n_members", "n_accounts")


def history_change_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and changed accounts per load date. Month-end churn makes merges expensive."""
    churn = history_trends.change_churn(
        read_table(spark, data_dir, "dim_customer"), CUSTOMER_SPEC
    )
    return churn.withColumnRenamed("members_before", "accounts_before")


def dimension_growth(
    spark: SparkSession, data_dir: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Compare the dimension's cumulative size by month with the broadcast threshold."""
    dim = read_table(spark, data_dir, "dim_customer")
    row_bytes = row_size_bytes(_FIXED_ROW_BYTES, ["customer_name", "city", "segment"])
    return history_trends.dimension_growth(dim, CUSTOMER_SPEC, row_bytes, limit_bytes)


def dimension_growth_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 2, 1)
) -> DataFrame:
    """Forecast row counts per segment for the next 12 months from the preceding 24-month trend."""
    dim = read_table(spark, data_dir, "dim_customer")
    return history_trends.forecast_growth(
        dim, CUSTOMER_SPEC, ["segment"], first_month, months_seen=24, months_ahead=12
    )
