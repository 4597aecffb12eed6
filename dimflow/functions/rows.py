"""Row-level expressions over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.schema import comparable_columns


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(operator.and_, [F.isnotnull(c) for c in columns])


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def row_size_bytes(fixed_bytes: int, text_columns: Sequence[str]) -> Column:
    """Return the uncompressed row size: ``fixed_bytes`` plus the text columns' UTF-8 lengths."""
    lengths = [F.coalesce(F.octet_length(c), F.lit(0)) for c in text_columns]
    return reduce(operator.add, lengths, F.lit(fixed_bytes).cast("bigint"))


def row_distribution_hash(df: DataFrame) -> Column:
    """Return a deterministic per-row hash for distributing rows evenly across buckets.

    A retried task computes the same hashes, which ``rand()`` does not guarantee, so executor
    loss cannot drop or duplicate rows. Rows read directly from Parquet are hashed by file path
    and row index, which separates even exact duplicates. Other rows are hashed by content.
    """
    if not df.is_cached:
        try:
            metadata = df.metadataColumn("_metadata")
        except AnalysisException:
            metadata = None
        if (
            metadata is not None
            and "row_index" in df.select(metadata).schema[0].dataType.names
        ):
            return F.xxhash64(metadata["file_path"], metadata["row_index"])
    return F.xxhash64(*comparable_columns(df))
