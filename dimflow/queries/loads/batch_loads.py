"""Apply the month-end customer batch with each dimension load strategy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.dedup import union_by_name
from dimflow.plans.daily_close import daily_close
from dimflow.plans.dimension_loads import (
    append_only_load,
    correct_in_place,
    merge_load,
    snapshot_load,
    upsert_load,
)
from dimflow.plans.reports import measure_load
from dimflow.queries.bank import (
    ACCOUNT_KEYS,
    BATCH_ORDER,
    CUSTOMER_SPEC,
    CUSTOMER_REPORTING_SPEC,
    CUSTOMER_COLUMNS,
    LOAD_DATE,
    POSTING_SPEC,
    register_source_table,
    copy_table,
    read_table,
    table_path,
)
from dimflow.session import run_concurrently
from dimflow.sources.catalog import Warehouse
from dimflow.sources.tables import overwrite_table
from dimflow.spec import DimensionSpec


def scd2_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an SCD2 merge that expires changed rows and inserts new versions and new accounts."""
    dim_table = register_source_table(
        Warehouse.scratch(spark, "merge_load"), data_dir, "dim_customer"
    )
    return _load_batch(merge_load, spark, data_dir, dim_table)


def scd2_merge_known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an SCD2 merge only for accounts that are already active in the dimension."""
    dim_table = register_source_table(
        Warehouse.scratch(spark, "merge_known"), data_dir, "dim_customer"
    )
    return _load_batch(merge_load, spark, data_dir, dim_table, add_new_keys=False)


def scd2_multi_tracked(
    spark: SparkSession,
    data_dir: str,
    tracked_columns: Sequence[str] = ("customer_name", "city", "segment"),
) -> DataFrame:
    """Run an SCD2 merge that creates a new version when any of ``tracked_columns`` changes."""
    dim_table = register_source_table(
        Warehouse.scratch(spark, "multi_tracked"), data_dir, "dim_customer"
    )
    spec = replace(CUSTOMER_SPEC, tracked=tracked_columns, empty_is_null=False)
    return _load_batch(merge_load, spark, data_dir, dim_table, spec)


def scd2_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an SCD2 merge that adds ``risk_grade``. The new column alone creates no new versions."""
    dim_table = copy_table(
        Warehouse.scratch(spark, "schema_evolution"), data_dir, "dim_customer"
    )
    return _load_batch(
        merge_load, spark, data_dir, dim_table, new_columns=["risk_grade"]
    )


def scd2_append_only_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append closing rows and new versions to the insert-only history and return those rows."""
    history_table = copy_table(
        Warehouse.scratch(spark, "append_only"), data_dir, "dim_customer_hist"
    )
    return _load_batch(append_only_load, spark, data_dir, history_table)


def active_snapshot_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot with the batch applied, keeping one row per account."""
    snapshot_table = register_source_table(
        Warehouse.scratch(spark, "snapshot"), data_dir, "dim_customer_active"
    )
    return _load_batch(snapshot_load, spark, data_dir, snapshot_table)


def active_snapshot_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch to a snapshot partitioned by segment and summarize each partition."""
    warehouse = Warehouse.scratch(spark, "snapshot_by_segment")
    snapshot_table = copy_table(warehouse, data_dir, "dim_customer_active", "segment")
    snapshot = _load_batch(snapshot_load, spark, data_dir, snapshot_table)
    return snapshot.groupBy("segment").agg(
        F.count("*").alias("n_accounts"),
        F.count_if(F.col("effective_from") == LOAD_DATE).alias("n_loaded"),
        F.min("effective_from").alias("earliest_from"),
    )


def merge_update_untracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update names and cities in place on active dimension rows, without creating new versions."""
    dim_table = register_source_table(
        Warehouse.scratch(spark, "update_untracked"), data_dir, "dim_customer"
    )
    return _load_batch(
        correct_in_place, spark, data_dir, dim_table, columns=["customer_name", "city"]
    )


def merge_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into an SCD1 customer table and return each row with its ``action``."""
    customers_table = Warehouse.scratch(spark, "upsert").table("customers")
    snapshot = read_table(spark, data_dir, "dim_customer_active")
    overwrite_table(snapshot.select(*CUSTOMER_COLUMNS), customers_table)
    batch_path = table_path(data_dir, "customer_batch")
    return upsert_load(
        spark,
        batch_path,
        customers_table,
        ACCOUNT_KEYS,
        LOAD_DATE,
        order_by=BATCH_ORDER,
    )


def history_snapshot_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily close and report postings by segment using both the snapshot and history."""
    warehouse = Warehouse.scratch(spark, "daily_close")
    return daily_close(
        spark,
        table_path(data_dir, "customer_batch"),
        copy_table(warehouse, data_dir, "dim_customer_hist"),
        register_source_table(warehouse, data_dir, "dim_customer_active"),
        CUSTOMER_SPEC,
        LOAD_DATE,
        facts=read_table(spark, data_dir, "postings"),
        measure=POSTING_SPEC.measure,
        report=warehouse.table("postings_by_segment"),
        order_by=BATCH_ORDER,
        read_as=CUSTOMER_REPORTING_SPEC,
    )


def load_write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the files, bytes and rows that each load ``strategy`` writes for the same batch."""
    warehouse = Warehouse.scratch(spark, "write_amplification")

    def measure_strategy(
        strategy: str, table_name: str, job: Callable[..., DataFrame]
    ) -> DataFrame:
        table = copy_table(warehouse, data_dir, table_name)
        run_load = partial(_load_batch, job, spark, data_dir, table)
        write_metrics = measure_load(
            spark, table, run_load, F.col("effective_from") == LOAD_DATE
        )
        return write_metrics.select(F.lit(strategy).alias("strategy"), "*")

    reports = run_concurrently(
        spark,
        partial(measure_strategy, "merge", "dim_customer", merge_load),
        partial(measure_strategy, "append_only", "dim_customer_hist", append_only_load),
        partial(
            measure_strategy, "snapshot_rebuild", "dim_customer_active", snapshot_load
        ),
    )
    return union_by_name(*reports)


def _load_batch(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    table: str,
    spec: DimensionSpec = CUSTOMER_SPEC,
    **options: object,
) -> DataFrame:
    batch_path = table_path(data_dir, "customer_batch")
    return job(
        spark, batch_path, table, spec, LOAD_DATE, order_by=BATCH_ORDER, **options
    )
