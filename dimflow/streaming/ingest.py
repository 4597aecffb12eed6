"""Exactly-once streaming ingestion of rows and files into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.operators.dedup import union_by_name
from dimflow.operators.file_inventory import SMALL_FILE_BYTES
from dimflow.session import shared
from dimflow.sources.append import append_table, open_for_update
from dimflow.sources.arrivals import FileArrivalTracker
from dimflow.sources.catalog import describe_table, set_table_properties, table_property
from dimflow.sources.delimited import (
    MALFORMED,
    CsvTree,
    discover_files,
    malformed_records,
    stream_file_tree,
)
from dimflow.sources.file_tree import FILE_PATH
from dimflow.sources.layout import compact
from dimflow.sources.quarantine import quarantine_table
from dimflow.sources.tables import rebalance_by_partition, ensure_table
from dimflow.streaming.runner import (
    AVAILABLE_NOW,
    FIVE_MINUTES,
    run_periodically,
    stream_to_table,
    run_micro_batches,
)

LANDED_ON = "landed_on"

_LAST_BATCH_PROPERTY = "dimflow.last_batch"
_LISTS_ARRIVALS_PROPERTY = "dimflow.lists_arrivals"


def stream_ingest(
    stream_df: DataFrame,
    table: str,
    checkpoint: str,
    partition_by: Sequence[str],
    *,
    compact_at: int = 24,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Append a stream to a partitioned table, compacting small files as they accumulate.

    A partition written by a batch is compacted once it has ``compact_at`` mostly small files.
    Spark's built-in file sink does not allow this because it tracks its files in a metadata log.
    Each append records its batch ID in a table property so that replayed batches are skipped.
    Transactional formats use their own sink and compaction instead.
    """
    ensure_table(stream_df.sparkSession, table, stream_df.schema, partition_by)
    if not describe_table(stream_df.sparkSession, table).file_format:
        return stream_to_table(stream_df, table, checkpoint, interval)
    open_for_update(stream_df.sparkSession, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_idempotently(batch_df, batch_id, table, partition_by, compact_at)

    return run_micro_batches(stream_df, process_batch, table, checkpoint, interval)


def stream_csv_files(
    spark: SparkSession,
    csv_tree: CsvTree,
    table: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    compact_at: int = 24,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Ingest new CSV files into daily partitions, storing ``file_path`` and the fields as strings.

    The checkpoint tracks ingested files. Malformed records go to the quarantine table. Both tables
    are partitioned by ``landed_on`` and compacted as in :func:`stream_ingest`. If ``interval`` is
    set, the returned query polls for new files at that interval and processes all that it finds.
    """

    def split_by_table(df: DataFrame) -> dict[str, DataFrame]:
        outputs = {
            quarantine_table(table): malformed_records(df),
            table: df.filter(F.isnull(MALFORMED)).drop(MALFORMED),
        }
        return {
            name: output_df.withColumn(LANDED_ON, F.current_date())
            for name, output_df in outputs.items()
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with shared(batch_df):
            for name, output_df in split_by_table(batch_df).items():
                _append_idempotently(output_df, batch_id, name, [LANDED_ON], compact_at)

    def ingest_new_files() -> StreamingQuery:
        discover_files(spark, csv_tree, tracker)
        return run_micro_batches(
            stream_df, process_batch, table, checkpoint, AVAILABLE_NOW
        )

    tracker = FileArrivalTracker(f"{checkpoint}/arrivals", files_per_batch)
    stream_df = stream_file_tree(spark, csv_tree, tracker)
    ingested_path_dfs = []
    for name, output_df in split_by_table(stream_df).items():
        ensure_table(spark, name, output_df.schema, [LANDED_ON])
        ingested_path_dfs.append(open_for_update(spark, name).select(FILE_PATH))
    if not table_property(spark, table, _LISTS_ARRIVALS_PROPERTY):
        # Backfill the tracker for streams started without it, so that files are not re-ingested.
        if table_property(spark, table, _LAST_BATCH_PROPERTY):
            tracker.note(union_by_name(*ingested_path_dfs).distinct(), is_due=False)
        set_table_properties(spark, table, {_LISTS_ARRIVALS_PROPERTY: "true"})
    return (
        ingest_new_files()
        if interval is AVAILABLE_NOW
        else run_periodically(spark, ingest_new_files, f"{checkpoint}/clock", interval)
    )


def _append_idempotently(
    batch_df: DataFrame,
    batch_id: int,
    table: str,
    partition_by: Sequence[str],
    compact_at: int,
) -> None:
    spark = batch_df.sparkSession
    if table_property(spark, table, _LAST_BATCH_PROPERTY) != str(batch_id):
        rebalanced_df = rebalance_by_partition(batch_df, partition_by)
        if written_partitions := append_table(
            rebalanced_df, table, record={_LAST_BATCH_PROPERTY: str(batch_id)}
        ):
            compact(
                spark,
                table,
                compact_at,
                small_bytes=SMALL_FILE_BYTES,
                partitions=written_partitions,
            )
