"""Replay stored rows as a stream to backfill or test a streaming job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimflow.functions.rows import row_distribution_hash
from dimflow.operators.sizing import KIB, MIB, scanned_bytes

_MIN_FILE_BYTES = 256 * KIB
_MAX_FILE_BYTES = 256 * MIB


def replay_as_stream(
    df: DataFrame, output_dir: str, arrival_cols: Sequence[str], n_batches: int
) -> DataFrame:
    """Write ``df`` to a new ``output_dir`` and stream it back in ``n_batches`` micro-batches.

    Files are range-partitioned by ``arrival_cols``. The stream reads files in the order their
    writes completed, so rows can arrive out of order, as they do in production.
    """
    spark = df.sparkSession
    batch_bytes = scanned_bytes(df) / n_batches
    parallelism = min(
        spark.sparkContext.defaultParallelism, batch_bytes / _MIN_FILE_BYTES
    )
    files_per_batch = math.ceil(max(1, parallelism, batch_bytes / _MAX_FILE_BYTES))
    # Salt with a row hash to spread rows with the same arrival time across multiple files.
    partitioned_df = df.withColumn(
        "_token", row_distribution_hash(df)
    ).repartitionByRange(n_batches * files_per_batch, *arrival_cols, "_token")
    partitioned_df.drop("_token").write.parquet(output_dir)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(output_dir)
