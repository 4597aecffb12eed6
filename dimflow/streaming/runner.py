"""Helpers for starting micro-batch streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField

from dimflow.sources.catalog import set_table_properties, table_property

BATCH_ID_FIELD = StructField("batch_id", LongType())
FIVE_MINUTES = "5 minutes"
AVAILABLE_NOW = None

_STREAM_ID_PROPERTY = "dimflow.stream_id"


def run_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch ID.

    With a trigger ``interval``, the query keeps running in the background. With ``AVAILABLE_NOW``,
    it processes all available data, and the call blocks until the query terminates.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        _bind_table_to_checkpoint(batch_df.sparkSession, table)
        process_batch(batch_df, batch_id)

    writer = _configure_writer(stream, checkpoint, interval)
    return _start_query(writer.foreachBatch(handle_batch).start(), interval)


def stream_to_table(
    stream: DataFrame, table: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Like :func:`run_micro_batches`, but append using the table format's native streaming sink."""
    return _start_query(
        _configure_writer(stream, checkpoint, interval).toTable(table), interval
    )


def run_periodically(
    spark: SparkSession, action: Callable[[], object], checkpoint: str, interval: str
) -> StreamingQuery:
    """Call ``action`` immediately and then every ``interval``. The query fails if it raises."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return (
        _configure_writer(rate_stream, checkpoint, interval)
        .foreachBatch(lambda *_: action())
        .start()
    )


def _configure_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def _start_query(query: StreamingQuery, interval: str | None) -> StreamingQuery:
    if interval is AVAILABLE_NOW:
        query.awaitTermination()
    return query


def _bind_table_to_checkpoint(spark: SparkSession, table: str) -> None:
    """Bind a table to one checkpoint; another would restart batch IDs at 0 and overwrite data."""
    stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    bound_stream_id = table_property(spark, table, _STREAM_ID_PROPERTY)
    if bound_stream_id is None:
        set_table_properties(spark, table, {_STREAM_ID_PROPERTY: stream_id})
    elif bound_stream_id != stream_id:
        raise RuntimeError(f"{table} is written by a stream with another checkpoint")
