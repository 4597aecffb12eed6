"""Pre-load customer batch validation and reconciliation of postings with the general ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.text import is_blank
from dimflow.operators import reconcile
from dimflow.operators.validation import (
    REASONS,
    flag_duplicate_keys,
    flag_unknown,
    is_accepted,
)
from dimflow.plans.controls import validate_and_store_batch, publish_released_days
from dimflow.queries.bank import (
    ACCOUNT_KEYS,
    POSTING_SPEC,
    SCHEMAS,
    current_postings,
    read_table,
    table_path,
)
from dimflow.schema import require_schema
from dimflow.sources.catalog import Warehouse
from dimflow.sources.quarantine import quarantine_missing_keys
from dimflow.sources.tables import overwrite_table, scan_parquet

_DAY_AND_SYSTEM = ("business_date", "source_system")
_RECONCILIATION_ALIASES = {
    "left_rows": "n_postings",
    "left_amount_cents": "posting_cents",
    "right_rows": "n_entries",
    "right_amount_cents": "ledger_cents",
}


def validate_customer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct batch record, returning its accepted flag and all failed rules."""
    batch = scan_parquet(spark, table_path(data_dir, "customer_batch"))
    require_schema(batch, SCHEMAS["customer_batch"])
    systems = read_table(spark, data_dir, "source_systems")
    records = flag_unknown(batch, systems, ["source_system"], "_is_unknown").distinct()
    records = flag_duplicate_keys(records, ACCOUNT_KEYS, "_is_duplicate")
    rules = {
        "missing_key": F.isnull("account_id"),
        "duplicate_key": F.col("_is_duplicate"),
        "blank_name": is_blank("customer_name"),
        "blank_segment": is_blank("segment"),
        "bad_grade": ~F.col("risk_grade").between(1, 10),
        "unknown_source": F.col("_is_unknown"),
    }
    table = Warehouse.scratch(spark, "validation").table("customer_batch")
    validated = validate_and_store_batch(records, rules, table, batch.columns)
    return validated.select(
        "record_id", "account_id", is_accepted().alias("accepted"), REASONS
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and sums of current postings with the ledger, per day and source system."""
    postings = current_postings(spark, data_dir, *_DAY_AND_SYSTEM, POSTING_SPEC.measure)
    ledger = read_table(spark, data_dir, "ledger_entries")
    totals = reconcile.reconcile_totals(
        postings, ledger, _DAY_AND_SYSTEM, [POSTING_SPEC.measure]
    )
    report = totals.withColumnsRenamed(_RECONCILIATION_ALIASES).select(
        *_DAY_AND_SYSTEM,
        *_RECONCILIATION_ALIASES.values(),
        (F.col("posting_cents") - F.col("ledger_cents")).alias("difference_cents"),
        "balanced",
    )
    return overwrite_table(
        report, Warehouse.scratch(spark, "reconciliation").table("totals")
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breaks per posting: missing, orphaned, duplicate or mismatched ledger entries."""
    table = Warehouse.scratch(spark, "reconciliation").table("breaks")
    compare_columns = ["account_id", "amount_cents", "business_date"]
    postings = current_postings(spark, data_dir, *compare_columns)
    ledger = quarantine_missing_keys(
        read_table(spark, data_dir, "ledger_entries"), POSTING_SPEC.keys, table
    )
    breaks = reconcile.reconcile_rows(
        postings, ledger, POSTING_SPEC.keys, compare_columns, [POSTING_SPEC.measure]
    )
    return overwrite_table(breaks.withColumnsRenamed(_RECONCILIATION_ALIASES), table)


def reconciliation_lag(
    spark: SparkSession, data_dir: str, limit_seconds: int = 86_400
) -> DataFrame:
    """Report the lag between postings and their ledger entries, per day and source system."""
    lag = reconcile.reconciliation_lag(
        current_postings(spark, data_dir, *_DAY_AND_SYSTEM, "posted_at"),
        read_table(spark, data_dir, "ledger_entries"),
        POSTING_SPEC.keys,
        _DAY_AND_SYSTEM,
        sent_at="posted_at",
        matched_at="booked_at",
        limit_seconds=limit_seconds,
    )
    return lag.withColumnRenamed("n_items", "n_postings")


def submission_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish postings for days that pass the controls and return every day's control results."""
    successful_ingests = read_table(spark, data_dir, "load_runs").filter(
        (F.col("job_name") == "ingest") & (F.col("status") == "SUCCEEDED")
    )
    control_results = publish_released_days(
        read_table(spark, data_dir, "postings"),
        read_table(spark, data_dir, "ledger_entries"),
        successful_ingests,
        Warehouse.scratch(spark, "submission").table("submission"),
        POSTING_SPEC,
    )
    return control_results.withColumnsRenamed(
        {"n_facts": "n_postings", "difference": "difference_cents"}
    )
