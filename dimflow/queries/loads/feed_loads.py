"""Build and correct SCD2 history from the multi-day customer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.plans.catch_up import catch_up, load_extracts
from dimflow.plans.concurrent_loads import BatchLoad, load_concurrently
from dimflow.plans.history_jobs import backfill, correct_history
from dimflow.queries.bank import (
    BATCH_ORDER,
    CUSTOMER_SPEC,
    FEED_ORDER,
    LOAD_DATE,
    register_source_table,
    copy_table,
    read_table,
)
from dimflow.sources.catalog import Warehouse
from dimflow.spec import DimensionSpec

PER_SYSTEM_SPEC = DimensionSpec(
    keys=["source_system", "account_id"],
    tracked=["city", "segment"],
    end_style="exclusive",
)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full customer history in one run, using the feed's extract dates."""
    table = Warehouse.scratch(spark, "backfill").table("dim_customer")
    feed = read_table(spark, data_dir, "customer_feed")
    untracked_columns = ["customer_name", "city"]
    return backfill(
        spark, feed, table, CUSTOMER_SPEC, "extract_date", FEED_ORDER, untracked_columns
    )


def scd2_backfill_composite_key(
    spark: SparkSession, data_dir: str, spec: DimensionSpec = PER_SYSTEM_SPEC
) -> DataFrame:
    """Backfill history keyed by source system and account, with exclusive end dates."""
    table = Warehouse.scratch(spark, "backfill_per_system").table("dim_system_customer")
    feed = read_table(spark, data_dir, "customer_feed")
    history = backfill(spark, feed, table, spec, "extract_date", FEED_ORDER)
    return history.select(*spec.keys, *spec.tracked, *spec.control_columns)


def scd2_daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dimension with one resumable merge load per feed arrival date."""
    dim_table = copy_table(
        Warehouse.scratch(spark, "catch_up"),
        data_dir,
        "dim_customer",
        CUSTOMER_SPEC.flag,
    )
    feed = read_table(spark, data_dir, "customer_feed")
    return catch_up(spark, feed, dim_table, CUSTOMER_SPEC, "received_at", FEED_ORDER)


def scd2_full_extract_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts in the manifest, expiring accounts that are missing from a full extract."""
    dim_table = copy_table(
        Warehouse.scratch(spark, "extracts"),
        data_dir,
        "dim_customer",
        CUSTOMER_SPEC.flag,
    )
    extracts = read_table(spark, data_dir, "customer_extracts")
    manifest = read_table(spark, data_dir, "extract_manifest")
    return load_extracts(
        spark, extracts, manifest, dim_table, CUSTOMER_SPEC, BATCH_ORDER
    )


def scd2_backdated_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history by extract date, splitting past versions as needed."""
    table = Warehouse.scratch(spark, "corrections").table("dim_customer")
    history_log = read_table(spark, data_dir, "dim_customer_hist")
    feed = read_table(spark, data_dir, "customer_feed")
    return correct_history(
        spark, history_log, feed, table, CUSTOMER_SPEC, "extract_date", FEED_ORDER
    )


def concurrent_dimension_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch and the feed into the dimension concurrently.

    The feed's load date is its latest arrival date, but at least one day after the batch. Feed
    records for accounts changed by the batch are re-evaluated to prevent lost updates.
    """
    table = register_source_table(
        Warehouse.scratch(spark, "concurrent_loads"), data_dir, "dim_customer"
    )
    feed = read_table(spark, data_dir, "customer_feed")
    feed_load_date = F.greatest(
        F.to_date(F.max("received_at")), F.date_add(F.lit(LOAD_DATE), 1)
    )
    loads = [
        BatchLoad(
            "batch",
            read_table(spark, data_dir, "customer_batch"),
            LOAD_DATE,
            BATCH_ORDER,
        ),
        BatchLoad(
            "feed",
            feed,
            feed.agg(feed_load_date).first()[0],
            ["extract_date", *FEED_ORDER],
        ),
    ]
    return load_concurrently(spark, table, CUSTOMER_SPEC, loads)
