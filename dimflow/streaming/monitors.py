"""Streaming monitors for hourly hot keys and unmatched items."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.functions.dates import hour_start, seconds_between
from dimflow.functions.rows import all_not_null
from dimflow.operators.dedup import union_by_name
from dimflow.operators.profiling import find_dominant_keys
from dimflow.sources.partitions import rewrite_partitions
from dimflow.sources.tables import ensure_table, overwrite_table, scan_table
from dimflow.streaming.keyed_table import REPLACED, KeyedTable
from dimflow.streaming.runner import FIVE_MINUTES, run_micro_batches

HOUR_START = "hour_start"
OPENED_MONTH = "opened_month"


def monitor_hot_keys(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    arrived_at: str,
    *,
    min_share: Fraction = Fraction(1, 20),
    min_rows: int = 5,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Maintain a table of keys that reach both ``min_share`` and ``min_rows`` in a clock hour.

    Counts per hour and key are stored in ``<table>_counts``. Alerts are recomputed for every hour
    a batch affects, so an alert raised on an incomplete hour can later be retracted.
    An hour has at most ``1 / min_share`` alerts, so the alert table is small enough to overwrite.
    """
    spark = stream.sparkSession
    row_count = F.lit(1).cast("bigint").alias("n_rows")
    arrivals_df = stream.select(
        hour_start(arrived_at).alias(HOUR_START), *keys, row_count
    )

    def compute_alerts(hourly_counts_df: DataFrame) -> DataFrame:
        return find_dominant_keys(hourly_counts_df, keys, HOUR_START, min_share).filter(
            F.col("n_rows") >= min_rows
        )

    counts_table = KeyedTable(f"{table}_counts", [HOUR_START, *keys])
    counts_table.create(spark, arrivals_df.schema)
    ensure_table(spark, table, compute_alerts(spark.table(counts_table.name)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours_df = (
            counts_table.add(batch_df, batch_id).select(HOUR_START).distinct()
        )
        unchanged_alerts_df = scan_table(batch_df.sparkSession, table).join(
            affected_hours_df, HOUR_START, "left_anti"
        )
        updated_alerts_df = compute_alerts(
            counts_table.rows_after(batch_id, like=affected_hours_df)
        )
        overwrite_table(updated_alerts_df.unionByName(unchanged_alerts_df), table)

    return run_micro_batches(
        arrivals_df, process_batch, counts_table.changes, checkpoint, interval
    )


def track_open_items(
    items_df: DataFrame,
    matches_df: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    received_at: str,
    booked_at: str,
    *,
    limit_seconds: int = 86_400,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Reconcile two streams by key and maintain a table of unmatched and late items.

    ``item_state`` is ``unbooked`` (no match yet), ``unknown`` (a match without an item) or
    ``late`` (first matched more than ``limit_seconds`` after it was first received). An item is
    removed once it has an on-time match, however late that match arrives in the stream. The
    earliest received and booked times per key are stored in ``<table>_times``, so duplicates are
    never joined to each other. The table is partitioned by ``opened_month``, so a batch scans only
    the months it changes.
    """
    spark = items_df.sparkSession
    first_received = f"first_{received_at}"
    first_booked = f"first_{booked_at}"
    events_df = union_by_name(
        items_df.select(*keys, F.col(received_at).alias(first_received)),
        matches_df.select(*keys, F.col(booked_at).alias(first_booked)),
    ).filter(all_not_null(keys))
    state = (
        F.when(F.isnull(first_booked), "unbooked")
        .when(F.isnull(first_received), "unknown")
        .when(seconds_between(first_received, first_booked) > limit_seconds, "late")
    )

    def select_open_items(df: DataFrame) -> DataFrame:
        opened_month = F.trunc(
            F.to_date(F.least(first_received, first_booked)), "month"
        )
        return df.filter(state.isNotNull()).select(
            *keys,
            state.alias("item_state"),
            first_received,
            first_booked,
            opened_month.alias(OPENED_MONTH),
        )

    times_table = KeyedTable(f"{table}_times", keys)
    times_table.create(spark, events_df.schema)
    ensure_table(spark, table, select_open_items(events_df).schema, [OPENED_MONTH])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = times_table.keep_least(batch_df, batch_id)
        previous_df = select_open_items(updated_df.select(*keys, f"{REPLACED}.*"))
        current_df = select_open_items(updated_df)
        # A replayed batch may already have written its rows, so delete those as well.
        rewrite_partitions(table, current_df, previous_df.union(current_df), on=keys)

    return run_micro_batches(
        events_df, process_batch, times_table.changes, checkpoint, interval
    )
