"""Customer history maintenance: rollback, archival, migration and restatement of postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.dedup import union_by_name
from dimflow.operators.history_log import resolve_log
from dimflow.operators.sizing import tasks_sized_for
from dimflow.operators.temporal import join_point_in_time
from dimflow.plans.fact_tables import restate_facts
from dimflow.plans.history_upkeep import archive_versions, cut_over, roll_back_load
from dimflow.queries.bank import (
    CUSTOMER_SPEC,
    FEED_ORDER,
    POSTING_SPEC,
    SCHEMAS,
    register_source_table,
    copy_table,
    current_postings,
    read_table,
)
from dimflow.schema import as_struct
from dimflow.sources.catalog import Warehouse
from dimflow.sources.tables import rebalance_by_partition, overwrite_table, scan_table


def history_load_rollback(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 1, 31)
) -> DataFrame:
    """Return rollback rows for the first load with a version dated on or after ``cutoff_date``."""
    table = copy_table(
        Warehouse.scratch(spark, "rollback"), data_dir, "dim_customer_hist"
    )
    candidate_rows = scan_table(spark, table).filter(
        F.col(CUSTOMER_SPEC.start) >= cutoff_date
    )
    (faulty_load_seq,) = candidate_rows.agg(F.min(CUSTOMER_SPEC.load_seq)).first()
    return (
        candidate_rows
        if faulty_load_seq is None
        else roll_back_load(spark, table, CUSTOMER_SPEC, faulty_load_seq)
    )


def dimension_retention_archive(
    spark: SparkSession, data_dir: str, retention_date: date = date(2026, 2, 1)
) -> DataFrame:
    """Archive expired versions that no posting references and return the dimension and archive."""
    warehouse = Warehouse.scratch(spark, "retention")
    dim_table = register_source_table(warehouse, data_dir, "dim_customer")
    archive_table = warehouse.table("archive")
    postings = read_table(spark, data_dir, "postings")
    archive_versions(
        spark,
        dim_table,
        postings,
        archive_table,
        CUSTOMER_SPEC,
        POSTING_SPEC.day,
        retention_date,
    )
    return _union_labelled_tables(spark, dimension=dim_table, archive=archive_table)


def catalog_history_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the dimension into existing ORC tables: an insert-only history and a snapshot."""
    warehouse = Warehouse.scratch(spark, "cutover")
    history_table = warehouse.table("history")
    snapshot_table = warehouse.table("snapshot")
    spark.catalog.createTable(
        history_table, source="orc", schema=as_struct(SCHEMAS["dim_customer_hist"])
    )
    stale_snapshot = rebalance_by_partition(
        read_table(spark, data_dir, "dim_customer_active"), ["segment"]
    )
    stale_snapshot.write.saveAsTable(
        snapshot_table, format="orc", partitionBy="segment"
    )
    cut_over(
        spark,
        read_table(spark, data_dir, "dim_customer"),
        history_table,
        snapshot_table,
        CUSTOMER_SPEC,
    )
    combined = _union_labelled_tables(
        spark, history=history_table, snapshot=snapshot_table
    )
    return combined.select("stored_in", *combined.drop("stored_in").columns)


def late_dimension_fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving customer records and return the stored postings whose segment changed."""
    table = Warehouse.scratch(spark, "fact_repair").table("postings")
    history_log = read_table(spark, data_dir, "dim_customer_hist")
    postings = read_table(spark, data_dir, "postings")
    with tasks_sized_for(postings, history_log):
        enriched = join_point_in_time(
            current_postings(spark, data_dir),
            resolve_log(history_log.drop("customer_name", "city"), CUSTOMER_SPEC),
            CUSTOMER_SPEC,
            POSTING_SPEC.day,
            CUSTOMER_SPEC.tracked,
            profile=postings,
        )
        overwrite_table(enriched, table, partition_by=[POSTING_SPEC.day])
    feed = read_table(spark, data_dir, "customer_feed")
    restated = restate_facts(
        spark,
        table,
        POSTING_SPEC,
        history_log,
        feed,
        CUSTOMER_SPEC,
        "extract_date",
        FEED_ORDER,
    )
    segment_columns = {
        f"{side}_segment": F.col(f"{side}.segment") for side in ("old", "new")
    }
    return restated.withColumns(segment_columns).drop("old", "new")


def _union_labelled_tables(spark: SparkSession, **tables: str) -> DataFrame:
    return union_by_name(
        *[
            scan_table(spark, table).withColumn("stored_in", F.lit(label))
            for label, table in tables.items()
        ]
    )
