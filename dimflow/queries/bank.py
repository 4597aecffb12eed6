"""Table schemas, specs and helpers shared by all of the bank's queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators.dedup import latest_per_key
from dimflow.sources.catalog import Warehouse, register_table
from dimflow.sources.tables import overwrite_table, scan_parquet
from dimflow.spec import DimensionSpec, FactSpec

LOAD_DATE = date(2026, 2, 28)
REPORTING_DATE = date(2026, 2, 25)

ACCOUNT_KEYS = ("account_id",)
CUSTOMER_SPEC = DimensionSpec(
    keys=ACCOUNT_KEYS, tracked=["segment"], empty_is_null=True
)
# Existing reports treat the stored end date as exclusive although it is written as inclusive,
# so they do not match a version on its last day.
CUSTOMER_REPORTING_SPEC = replace(CUSTOMER_SPEC, end_style="exclusive")
POSTING_SPEC = FactSpec(
    keys=("posting_id",),
    revision="revision",
    day="business_date",
    measure="amount_cents",
)

# When an account has multiple records, the one with the highest id is the latest.
BATCH_ORDER = ("record_id",)
FEED_ORDER = ("feed_id",)

CUSTOMER_COLUMNS = ("account_id", "customer_name", "city", "segment")
JOINED_POSTING_COLUMNS = ("posting_id", "revision", "account_id", "amount_cents")

_CUSTOMER_SCHEMA = (
    "account_id BIGINT, customer_name STRING, city STRING, segment STRING"
)
_VERSION_SCHEMA = (
    f"{_CUSTOMER_SCHEMA}, effective_from DATE, effective_to DATE, is_active STRING"
)

SCHEMAS = {
    "customer_batch": (
        f"record_id BIGINT, {_CUSTOMER_SCHEMA}, source_system STRING, risk_grade INT, "
        "credit_limit STRING, customer_since STRING, is_resident BOOLEAN"
    ),
    "customer_extracts": f"record_id BIGINT, extract_id BIGINT, {_CUSTOMER_SCHEMA}",
    "customer_feed": (
        f"feed_id BIGINT, {_CUSTOMER_SCHEMA}, source_system STRING, extract_date DATE, "
        "received_at TIMESTAMP_NTZ"
    ),
    "customer_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_text STRING",
    "dim_customer": _VERSION_SCHEMA,
    "dim_customer_active": _VERSION_SCHEMA,
    "dim_customer_hist": f"{_VERSION_SCHEMA}, load_seq BIGINT",
    "extract_manifest": "extract_id BIGINT, extract_date DATE, extract_kind STRING",
    "ledger_entries": (
        "entry_id BIGINT, posting_id BIGINT, account_id BIGINT, business_date DATE, "
        "amount_cents BIGINT, source_system STRING, booked_at TIMESTAMP_NTZ"
    ),
    "load_runs": (
        "run_id BIGINT, job_name STRING, target_table STRING, source_system STRING, "
        "business_date DATE, attempt INT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, "
        "status STRING, input_rows BIGINT, input_files BIGINT, top_key_rows BIGINT"
    ),
    "postings": (
        "posting_id BIGINT, revision INT, account_id BIGINT, business_date DATE, "
        "amount_cents BIGINT, status STRING, product STRING, source_system STRING, "
        "posted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, narrative STRING"
    ),
    "source_systems": (
        "source_system STRING, system_name STRING, business_line STRING, sla_minutes INT"
    ),
    "table_files": (
        "file_id BIGINT, table_name STRING, partition_value STRING, size_bytes BIGINT, "
        "row_count BIGINT, min_account_id BIGINT, max_account_id BIGINT, "
        "added_at TIMESTAMP_NTZ, removed_at TIMESTAMP_NTZ"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def register_source_table(warehouse: Warehouse, data_dir: str, name: str) -> str:
    """Register a table in the catalog without copying it, for jobs that fully overwrite it.

    The replacement is written inside the warehouse, so the original files are not modified.
    """
    table = warehouse.table(name)
    register_table(warehouse.spark, table, table_path(data_dir, name), SCHEMAS[name])
    return table


def copy_table(
    warehouse: Warehouse, data_dir: str, name: str, *partition_by: str
) -> str:
    """Copy a table into the warehouse, for jobs that append to it or partially update it."""
    table = warehouse.table(name)
    overwrite_table(
        read_table(warehouse.spark, data_dir, name), table, partition_by=partition_by
    )
    return table


def current_postings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Deduplicate postings, keeping the highest revision of each.

    Returns the id, revision and ``columns``, or all columns if none are given.
    """
    postings = read_table(spark, data_dir, "postings")
    if columns:
        postings = postings.select(*POSTING_SPEC.keys, POSTING_SPEC.revision, *columns)
    return latest_per_key(postings, POSTING_SPEC.keys, [POSTING_SPEC.revision])


def latest_batch_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the key and ``columns`` of each account's latest record in the customer batch."""
    batch = read_table(spark, data_dir, "customer_batch").filter(
        CUSTOMER_SPEC.has_key()
    )
    projected = batch.select(*ACCOUNT_KEYS, *columns, *BATCH_ORDER)
    return latest_per_key(projected, ACCOUNT_KEYS, BATCH_ORDER).drop(*BATCH_ORDER)
