"""Update partitions or the file layout of the postings table without affecting other data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.functions.dates import is_month_end
from dimflow.operators.dedup import latest_per_key, filter_latest_per_key, union_by_name
from dimflow.operators.file_inventory import TARGET_FILE_BYTES
from dimflow.operators.rollups import totals_by
from dimflow.plans.fact_tables import merge_revisions, migrate_to_partitioned
from dimflow.queries.bank import POSTING_SPEC, copy_table, read_table
from dimflow.session import create_local_df
from dimflow.sources.catalog import Warehouse
from dimflow.sources.layout import compact, partition_sizes, write_round_robin
from dimflow.sources.partitions import (
    OverwriteRefusedError,
    guarded_overwrite,
    in_partitions,
    overwrite_partitions,
    collect_partitions,
)
from dimflow.sources.tables import overwrite_table, scan_table, write_without_shuffle

DAY_PARTITION_COLUMNS = (POSTING_SPEC.day,)


def partition_restatement(
    spark: SparkSession, data_dir: str, month: date = date(2026, 2, 1)
) -> DataFrame:
    """Restate one month with only the latest revisions and return the table's daily totals."""
    table = copy_table(
        Warehouse.scratch(spark, "restatement"),
        data_dir,
        "postings",
        *DAY_PARTITION_COLUMNS,
    )
    in_month = F.col(POSTING_SPEC.day).between(
        month.replace(day=1), F.last_day(F.lit(month))
    )
    postings = read_table(spark, data_dir, "postings")
    latest_revisions = filter_latest_per_key(
        postings, POSTING_SPEC.keys, POSTING_SPEC.revision, in_month
    )
    replaced_partitions = overwrite_partitions(
        latest_revisions, table, DAY_PARTITION_COLUMNS
    )
    return totals_by(
        scan_table(spark, table), DAY_PARTITION_COLUMNS, POSTING_SPEC.measure
    ).select(
        *DAY_PARTITION_COLUMNS,
        in_partitions(DAY_PARTITION_COLUMNS, replaced_partitions).alias("replaced"),
        "n_rows",
        POSTING_SPEC.measure,
    )


def guarded_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overwrite guard outcomes for a few partitions, too many and an unpartitioned table."""
    warehouse = Warehouse.scratch(spark, "guarded_overwrite")
    postings = read_table(spark, data_dir, "postings")
    partitioned_table = copy_table(
        warehouse, data_dir, "postings", *DAY_PARTITION_COLUMNS
    )
    unpartitioned_table = warehouse.table("flat")
    overwrite_table(postings, unpartitioned_table)
    booked_postings = postings.filter(F.col("status") == "BOOKED")
    month_end_postings = booked_postings.filter(is_month_end(POSTING_SPEC.day))

    def try_overwrite(request_name: str, df: DataFrame, target_table: str) -> tuple:
        outcome = "written"
        try:
            guarded_overwrite(
                df, target_table, DAY_PARTITION_COLUMNS, max_fraction=0.25
            )
        except OverwriteRefusedError as exc:
            outcome = f"refused_{exc.reason}"
        totals_after = totals_by(
            scan_table(spark, target_table), [], POSTING_SPEC.measure
        ).first()
        return (
            request_name,
            outcome,
            len(collect_partitions(df, DAY_PARTITION_COLUMNS)),
            *totals_after,
        )

    return create_local_df(
        spark,
        [
            try_overwrite("month_end", month_end_postings, partitioned_table),
            try_overwrite("all_booked", booked_postings, partitioned_table),
            try_overwrite("flat_target", month_end_postings, unpartitioned_table),
        ],
        "request STRING, outcome STRING, n_partitions BIGINT, rows_after BIGINT, "
        "amount_cents_after BIGINT",
    )


def incremental_partition_merge(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 3, 1)
) -> DataFrame:
    """Merge recently received postings and report rows added, rows removed and totals per day."""
    table = Warehouse.scratch(spark, "partition_merge").table("postings")
    postings = read_table(spark, data_dir, "postings")
    is_recent = F.to_date("received_at") >= cutoff_date
    existing_postings = latest_per_key(
        postings.filter(~is_recent), POSTING_SPEC.keys, [POSTING_SPEC.revision]
    )
    overwrite_table(existing_postings, table, partition_by=DAY_PARTITION_COLUMNS)
    changes = merge_revisions(spark, postings.filter(is_recent), table, POSTING_SPEC)
    return _combine_daily_metrics(
        changes.added.groupBy(*DAY_PARTITION_COLUMNS).agg(
            F.count("*").alias("n_added")
        ),
        changes.removed.groupBy(*DAY_PARTITION_COLUMNS).agg(
            F.count("*").alias("n_removed")
        ),
        totals_by(
            scan_table(spark, table),
            DAY_PARTITION_COLUMNS,
            POSTING_SPEC.measure,
            count_as="n_postings",
        ),
    )


def threshold_compaction(
    spark: SparkSession, data_dir: str, min_files: int = 5
) -> DataFrame:
    """Compact partitions fragmented by daily appends and report file counts before and after."""
    table = Warehouse.scratch(spark, "compaction").table("postings")
    _store_as_daily_appends(read_table(spark, data_dir, "postings"), table)
    stats_before = compact(spark, table, min_files).withColumnRenamed(
        "n_files", "files_before"
    )
    stored_postings = scan_table(spark, table)
    daily_metrics = _combine_daily_metrics(
        stats_before.select(
            *DAY_PARTITION_COLUMNS, "files_before", F.col("compacted").cast("int")
        ),
        partition_sizes(spark, table).select(
            *DAY_PARTITION_COLUMNS, F.col("n_files").alias("files_after")
        ),
        totals_by(stored_postings, DAY_PARTITION_COLUMNS, POSTING_SPEC.measure),
    )
    return daily_metrics.withColumn("compacted", F.col("compacted") == 1)


def sized_partitioned_migration(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Migrate postings to a date-partitioned table and report totals and file counts per day."""
    table = Warehouse.scratch(spark, "migration").table("postings")
    postings = read_table(spark, data_dir, "postings")
    stored_postings = migrate_to_partitioned(
        spark,
        postings,
        table,
        DAY_PARTITION_COLUMNS,
        [POSTING_SPEC.measure],
        target_bytes,
    )
    daily_totals = stored_postings.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("posting_id").alias("n_postings"),
        total("amount_cents").alias("amount_cents"),
        total(F.octet_length("narrative")).alias("narrative_bytes"),
    )
    return _combine_daily_metrics(
        daily_totals, partition_sizes(spark, table).drop("total_bytes")
    )


def rebalanced_write(
    spark: SparkSession, data_dir: str, n_partitions: int = 200
) -> DataFrame:
    """Write postings to even round-robin partitions and report each one's row count and amount."""
    table = Warehouse.scratch(spark, "rebalanced").table("postings")
    stored_postings = write_round_robin(
        read_table(spark, data_dir, "postings"), table, n_partitions
    )
    return totals_by(stored_postings, ["slice_no"], POSTING_SPEC.measure)


def _store_as_daily_appends(postings: DataFrame, table: str) -> None:
    """Simulate daily appends in one job by writing a file per business date and arrival date."""
    arrival_date = F.to_date("received_at")
    distinct_dates = sorted(
        day for (day,) in postings.select(arrival_date).distinct().collect()
    )
    n_partitions = max(
        len(distinct_dates), postings.sparkSession.sparkContext.defaultParallelism
    )
    date_index = F.array_position(
        F.lit(distinct_dates).cast("array<date>"), arrival_date
    )
    partition_id = F.pmod(
        F.hash(*DAY_PARTITION_COLUMNS) + date_index, F.lit(n_partitions)
    ).cast("int")
    write_without_shuffle(
        postings.repartitionById(n_partitions, partition_id),
        table,
        DAY_PARTITION_COLUMNS,
    )


def _combine_daily_metrics(*daily_metrics: DataFrame) -> DataFrame:
    """Combine metrics by business date. Null dates form one group, and missing metrics are 0."""
    combined = union_by_name(*daily_metrics)
    agg_exprs = [
        total(name).alias(name)
        for name in combined.columns
        if name not in DAY_PARTITION_COLUMNS
    ]
    return combined.groupBy(*DAY_PARTITION_COLUMNS).agg(*agg_exprs)
