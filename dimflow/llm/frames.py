"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dimflow.llm.arrays import SLICE_BYTES, slice_bounds
from dimflow.operators.sizing import MIB, scanned_bytes
from dimflow.schema import as_struct
from dimflow.session import materialize, session_settings

_STAGE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_MAX_TASKS = 1 << 22


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, clean up its shuffle files, and read it back.

    Staging an aggregate before joining it back to its input also lets Spark split skewed join
    partitions, which it cannot do while the join shares a shuffle with the aggregate.
    """
    with session_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code, since executors may not have this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def estimate_task_count(df: DataFrame, bytes_per_task: int = 32 * MIB) -> int:
    """Estimate shuffle partitions from the size of ``df``, or use the session value if unknown."""
    spark = df.sparkSession
    n_tasks = math.ceil(scanned_bytes(df) / bytes_per_task)
    if n_tasks > _MAX_TASKS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def text_udf(
    func: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on slices sized by its first (text) column."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[start:end] for column in columns)).cast(arrow_type)
            for start, end in slice_bounds(columns[0], slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_slices, spark_type)


def with_text_fields(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``fields`` that ``func`` computes from each text. Only ``text`` leaves the JVM."""
    result = text_udf(func, fields, slice_bytes)(F.col("text").cast("string"))
    return docs.withColumns({name: result[name] for name in as_struct(fields).names})


def row_key() -> Column:
    """Build a non-null composite join key from the document ID and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")
    )


def attach(docs: DataFrame, join_key: Column, facts: DataFrame) -> DataFrame:
    """Nest each input row in a ``doc`` struct and left-join ``facts`` on its ``key`` column.

    Nesting prevents name collisions between the caller's columns and the operator's.
    """
    return docs.select(F.struct("*").alias("doc"), join_key.alias("key")).join(
        facts, "key", "left"
    )


def unwrap(joined: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the :func:`attach` struct and append ``result_cols``, replacing same-name columns."""
    names = joined.schema["doc"].dataType.names
    doc_cols = [
        F.col("doc")[name].alias(name)
        for name in names
        if name.lower() not in result_cols
    ]
    return joined.select(*doc_cols, *result_cols)
