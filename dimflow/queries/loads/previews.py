"""Dry-run queries that preview the customer batch's changes to the dimension."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import changes, scd2
from dimflow.operators.temporal import active_rows
from dimflow.queries.bank import (
    CUSTOMER_SPEC,
    LOAD_DATE,
    latest_batch_records,
    read_table,
)

_ATTRIBUTES = ("customer_name", "city", "segment")


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's segment hash and its all-attribute hashes in both encodings."""
    records = read_table(spark, data_dir, "customer_batch")
    for hash_column, columns, encoding in [
        ("hash_val", CUSTOMER_SPEC.tracked, "concat"),
        ("joined_hash", _ATTRIBUTES, "concat"),
        ("safe_hash", _ATTRIBUTES, "json"),
    ]:
        records = changes.add_row_fingerprint(records, columns, encoding, hash_column)
    return records.select(
        "record_id", "account_id", "hash_val", "joined_hash", "safe_hash"
    )


def fingerprint_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batch changes by type and how many a hash of ``||``-delimited values would miss."""
    spec = replace(CUSTOMER_SPEC, tracked=_ATTRIBUTES, empty_is_null=False)
    records = latest_batch_records(spark, data_dir, *_ATTRIBUTES)
    return changes.count_changes_missed_by_digest(
        records, _active(spark, data_dir), spec
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct batch record by comparing it with its account's active rows."""
    batch = read_table(spark, data_dir, "customer_batch")
    records = batch.select("record_id", "account_id", "segment")
    return changes.classify_changes(
        records, _active(spark, data_dir), CUSTOMER_SPEC
    ).distinct()


def new_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial versions the load would insert for accounts without an active row."""
    records = latest_batch_records(spark, data_dir, *_ATTRIBUTES)
    new_records = changes.get_new_records(
        records, _active(spark, data_dir), CUSTOMER_SPEC
    )
    return scd2.open_versions(new_records, CUSTOMER_SPEC, LOAD_DATE)


def changed_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions the load would insert for accounts whose segment changed."""
    return scd2.open_versions(
        _changed(spark, data_dir, *_ATTRIBUTES), CUSTOMER_SPEC, LOAD_DATE
    )


def expiring_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active rows the load would expire, with their post-load values."""
    changed_records = _changed(spark, data_dir, *CUSTOMER_SPEC.tracked)
    superseded = changes.get_superseded_records(
        _active(spark, data_dir), changed_records, CUSTOMER_SPEC
    )
    return scd2.close_versions(superseded, CUSTOMER_SPEC, LOAD_DATE)


def carried_over_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active rows the load would not change, including accounts absent from the batch."""
    changed_records = _changed(spark, data_dir, *CUSTOMER_SPEC.tracked)
    return changes.get_unchanged_records(
        _active(spark, data_dir), changed_records, CUSTOMER_SPEC
    )


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_rows(read_table(spark, data_dir, "dim_customer"), CUSTOMER_SPEC)


def _changed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    records = latest_batch_records(spark, data_dir, *columns)
    return changes.get_changed_records(records, _active(spark, data_dir), CUSTOMER_SPEC)
