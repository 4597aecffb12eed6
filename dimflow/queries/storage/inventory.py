"""Table maintenance planning based on the catalog's data file inventory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import file_inventory
from dimflow.operators.changes import get_pending_records
from dimflow.operators.temporal import active_rows
from dimflow.queries.bank import CUSTOMER_SPEC, latest_batch_records, read_table

_PARTITION_KEYS = ("table_name", "partition_value")


def small_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, total bytes and small file count for each table partition."""
    return file_inventory.profile_small_files(
        _read_live_files(spark, data_dir), _PARTITION_KEYS
    )


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack small files in fragmented partitions into groups near the target file size."""
    files = _read_live_files(spark, data_dir).select(
        "file_id", *_PARTITION_KEYS, "size_bytes"
    )
    return file_inventory.plan_compaction(files, _PARTITION_KEYS, "file_id")


def table_storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily storage per table for live files and replaced files not yet deleted."""
    files = read_table(spark, data_dir, "table_files")
    return file_inventory.storage_growth(
        files, ["table_name"], "added_at", "removed_at"
    )


def reclaimable_storage(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2026, 3, 11)
) -> DataFrame:
    """Report reclaimable storage per table if replaced files are retained for 1, 7 or 30 days."""
    files = read_table(spark, data_dir, "table_files")
    return file_inventory.reclaimable_storage(
        files, ["table_name"], "removed_at", as_of_date, retention_days=[1, 7, 30]
    )


def merge_rewrite_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many changed accounts would cause a merge to rewrite each dimension file."""
    active_dim = active_rows(read_table(spark, data_dir, "dim_customer"), CUSTOMER_SPEC)
    records = latest_batch_records(spark, data_dir, *CUSTOMER_SPEC.tracked)
    changed_records = get_pending_records(
        records, active_dim, CUSTOMER_SPEC, add_new_keys=False
    )
    files = _read_live_files(spark, data_dir).filter(
        F.col("table_name") == "dim_customer"
    )
    return file_inventory.estimate_merge_rewrite(
        files, changed_records, "account_id", "file_id"
    )


def _read_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_files").filter(F.isnull("removed_at"))
