"""Queries that replay stored data through a streaming job and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.queries.bank import (
    ACCOUNT_KEYS,
    CUSTOMER_SPEC,
    CUSTOMER_COLUMNS,
    FEED_ORDER,
    POSTING_SPEC,
    read_table,
)
from dimflow.queries.files.exchange import CSV_FIELDS, CSV_FOLDER
from dimflow.sources.catalog import Warehouse
from dimflow.sources.delimited import CsvTree
from dimflow.sources.file_tree import FILE_PATH, unpack_files
from dimflow.sources.filesystem import make_folder
from dimflow.sources.tables import scan_table
from dimflow.streaming.ingest import stream_csv_files, stream_ingest
from dimflow.streaming.keyed_table import KeyedTable
from dimflow.streaming.monitors import OPENED_MONTH, monitor_hot_keys, track_open_items
from dimflow.streaming.replay import replay_as_stream
from dimflow.streaming.runner import AVAILABLE_NOW
from dimflow.streaming.upserts import stream_history, stream_merge, stream_totals

N_BATCHES = 3


class _ReplayContext:
    """The scratch table, checkpoint and input streams of one replayed job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, n_batches: int
    ) -> None:
        self.warehouse = Warehouse.scratch(spark, name)
        self.table = self.warehouse.table(name)
        self.checkpoint = self.warehouse.folder("checkpoint")
        self._data_dir = data_dir
        self._n_batches = n_batches

    def stream(self, name: str, arrival_col: str, *columns: str) -> DataFrame:
        """Stream a table's ``columns`` (all by default) in approximate ``arrival_col`` order."""
        source_df = read_table(self.warehouse.spark, self._data_dir, name)
        columns = columns or source_df.columns
        selected_df = source_df.select(*dict.fromkeys([*columns, arrival_col]))
        stream_df = replay_as_stream(
            selected_df,
            self.warehouse.folder(f"{name}_inbox"),
            [arrival_col],
            self._n_batches,
        )
        return stream_df.select(*columns)

    def result(self) -> DataFrame:
        """Read the current contents of the job's output table."""
        return scan_table(self.warehouse.spark, self.table)


def stream_ingest_postings(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Ingest all posting rows into a bronze table and aggregate by ingest date and source system."""
    ctx = _ReplayContext(spark, data_dir, "bronze_postings", n_batches)
    postings_df = ctx.stream("postings", "received_at")
    bronze_df = postings_df.withColumn("ingest_date", F.to_date("received_at"))
    stream_ingest(
        bronze_df,
        ctx.table,
        ctx.checkpoint,
        ["ingest_date"],
        compact_at=2,
        interval=AVAILABLE_NOW,
    )
    return (
        ctx.result()
        .groupBy("ingest_date", "source_system")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("posting_id").alias("n_postings"),
            total("amount_cents").alias("amount_cents"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def stream_merge_postings(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Upsert postings and corrections as they arrive and return each posting's latest revision."""
    ctx = _ReplayContext(spark, data_dir, "current_postings", n_batches)
    columns = [
        "posting_id",
        "revision",
        "account_id",
        "business_date",
        "amount_cents",
        "status",
    ]
    postings_df = ctx.stream("postings", "received_at", *columns)
    target = KeyedTable(ctx.table, POSTING_SPEC.keys)
    stream_merge(
        postings_df,
        target,
        ctx.checkpoint,
        [POSTING_SPEC.revision],
        interval=AVAILABLE_NOW,
    )
    return ctx.result()


def stream_current_customers(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Upsert the feed into the customer snapshot. Older records never overwrite newer ones."""
    ctx = _ReplayContext(spark, data_dir, "current_customers", n_batches)
    feed_df = ctx.stream(
        "customer_feed", "received_at", *CUSTOMER_COLUMNS, "extract_date", "feed_id"
    )
    snapshot_df = read_table(spark, data_dir, "dim_customer_active").withColumns(
        {"as_of_date": F.col("effective_from"), "feed_id": F.lit(None).cast("bigint")}
    )
    stream_merge(
        feed_df.withColumnRenamed("extract_date", "as_of_date"),
        KeyedTable(ctx.table, ACCOUNT_KEYS),
        ctx.checkpoint,
        ["as_of_date", *FEED_ORDER],
        initial=snapshot_df,
        interval=AVAILABLE_NOW,
    )
    return ctx.result()


def stream_scd2_history(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Build the SCD2 customer history from the feed, including late and backdated records."""
    ctx = _ReplayContext(spark, data_dir, "customer_history", n_batches)
    feed_df = ctx.stream(
        "customer_feed", "received_at", *CUSTOMER_COLUMNS, "extract_date", "feed_id"
    )
    stream_history(
        feed_df,
        ctx.table,
        ctx.checkpoint,
        CUSTOMER_SPEC,
        "extract_date",
        FEED_ORDER,
        interval=AVAILABLE_NOW,
    )
    return ctx.result()


def stream_layered_totals(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Compute daily totals by segment, retracting the previous amount on each correction."""
    ctx = _ReplayContext(spark, data_dir, "daily_totals", n_batches)
    columns = ["posting_id", "revision", "account_id", "business_date", "amount_cents"]
    postings_df = ctx.stream("postings", "received_at", *columns)
    snapshot_df = read_table(spark, data_dir, "dim_customer_active")
    stream_totals(
        postings_df,
        ctx.table,
        ctx.checkpoint,
        POSTING_SPEC,
        snapshot_df,
        CUSTOMER_SPEC,
        interval=AVAILABLE_NOW,
    )
    return ctx.result().withColumnRenamed("n_facts", "n_postings")


def stream_hot_key_monitor(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Detect hot account keys in each hour of the posting stream."""
    ctx = _ReplayContext(spark, data_dir, "hot_accounts", n_batches)
    postings_df = ctx.stream("postings", "received_at", "account_id", "received_at")
    monitor_hot_keys(
        postings_df,
        ctx.table,
        ctx.checkpoint,
        ACCOUNT_KEYS,
        "received_at",
        interval=AVAILABLE_NOW,
    )
    return ctx.result().withColumnRenamed("period_rows", "hour_rows")


def stream_reconcile_open_items(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Reconcile the posting and ledger streams to find unbooked, unknown or late-booked postings."""
    ctx = _ReplayContext(spark, data_dir, "open_items", n_batches)
    track_open_items(
        ctx.stream("postings", "received_at", "posting_id", "received_at"),
        ctx.stream("ledger_entries", "booked_at", "posting_id", "booked_at"),
        ctx.table,
        ctx.checkpoint,
        POSTING_SPEC.keys,
        "received_at",
        "booked_at",
        interval=AVAILABLE_NOW,
    )
    return ctx.result().drop(OPENED_MONTH)


def stream_csv_landing(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Ingest the customer CSV files, restarting the streaming job for each batch of files."""
    ctx = _ReplayContext(spark, data_dir, "customer_records", n_batches)
    tree = CsvTree(ctx.warehouse.folder("inbox"), CSV_FIELDS, CSV_FOLDER)
    make_folder(spark, f"{tree.root}/{CSV_FOLDER}")
    archive_df = read_table(spark, data_dir, "customer_files")
    epoch_day = F.unix_date(F.to_date("modified_at"))
    start_day, end_day = archive_df.agg(F.min(epoch_day), F.max(epoch_day) + 1).first()
    batch_bucket = F.width_bucket(
        epoch_day, F.lit(start_day), F.lit(end_day), n_batches
    )
    for batch_number in range(1, n_batches + 1):
        batch_df = archive_df.filter(batch_bucket == batch_number)
        unpack_files(batch_df.select(FILE_PATH, "file_text"), tree.root)
        stream_csv_files(spark, tree, ctx.table, ctx.checkpoint, interval=AVAILABLE_NOW)
    return ctx.result().select(F.col(FILE_PATH).alias("source_file"), *CSV_FIELDS)
