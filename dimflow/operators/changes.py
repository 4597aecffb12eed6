"""Change detection: compare an incoming batch with a dimension's active rows.

A key may have multiple active rows after a faulty load. It counts as changed if any of them
differs from the batch, so the next load that updates it leaves exactly one active row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.hashing import joined_digest, json_digest
from dimflow.functions.rows import matching_condition_names
from dimflow.operators.joins import adaptive_join
from dimflow.operators.sizing import fits_broadcast
from dimflow.spec import DimensionSpec

CHANGE_TYPE = "change_type"
NO_KEY = "no_key"
NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

_DIGESTS = {"json": json_digest, "concat": joined_digest}


def add_row_fingerprint(
    df: DataFrame,
    tracked_cols: Sequence[str],
    encoding: Literal["json", "concat"] = "json",
    output_col: str = "hash_val",
) -> DataFrame:
    """Add a SHA-256 digest of the tracked columns, for systems that compare a single value.

    ``"json"`` is unambiguous. ``"concat"`` reproduces digests of values joined by ``||``.
    """
    if encoding not in _DIGESTS:
        raise ValueError(f"encoding must be one of {list(_DIGESTS)}, not {encoding!r}")
    return df.withColumn(output_col, _DIGESTS[encoding](tracked_cols))


def classify_changes(
    batch: DataFrame, active: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Classify each batch row independently as ``new``, ``changed``, ``unchanged`` or ``no_key``.

    Adds ``n_active_rows`` and ``change_type``. The batch may contain duplicate keys.
    """
    change_type = (
        F.when(~spec.has_key(), NO_KEY)
        .when(F.isnull("_n_active"), NEW)
        .when(_matches_active_rows(batch, spec), UNCHANGED)
        .otherwise(CHANGED)
    )
    return adaptive_join(batch, _summarize_active_rows(active, spec), spec.keys).select(
        *batch.columns,
        F.zeroifnull("_n_active").alias("n_active_rows"),
        change_type.alias(CHANGE_TYPE),
    )


def get_pending_records(
    records: DataFrame,
    active: DataFrame,
    spec: DimensionSpec,
    add_new_keys: bool = True,
) -> DataFrame:
    """Return the records that need a new version: changed ones, plus new ones if ``add_new_keys``.

    Expects one record per key. When the batch is small and the dimension is large, the batch's keys
    are broadcast to pre-filter the dimension and minimize the shuffle.
    """
    keys = list(spec.keys)
    if not fits_broadcast(active) and fits_broadcast(records):
        active = active.join(F.broadcast(records.select(keys)), keys, "left_semi")
    summary = _summarize_active_rows(active, spec).withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )
    key_conditions = [F.col(key) == F.col(f"_{key}") for key in keys]
    if add_new_keys:
        return records.join(
            summary, [*key_conditions, _matches_active_rows(records, spec)], "left_anti"
        )
    return records.join(
        summary, [*key_conditions, ~_matches_active_rows(records, spec)], "left_semi"
    )


def get_new_records(
    batch: DataFrame, active: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return batch rows whose key has no active version."""
    active_keys = active.select(*spec.keys).distinct()
    return adaptive_join(
        batch.filter(spec.has_key()), active_keys, spec.keys, "left_anti"
    ).select(batch.columns)


def get_changed_records(
    batch: DataFrame, active: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return batch rows whose tracked values differ from an active version of their key."""
    classified = classify_changes(batch, active, spec)
    return classified.filter(F.col(CHANGE_TYPE) == CHANGED).select(batch.columns)


def count_changes_missed_by_digest(
    records: DataFrame, active: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Count the changes that a load would miss by comparing ``concat`` digests.

    Each active row is compared with the single record for its key. For each combination of
    ``changed_columns``, returns ``n_changed`` and ``n_hidden`` (changes whose digests collide).
    """

    def select_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        digest = joined_digest(spec.tracked).alias(f"{alias}_digest")
        return df.select(*spec.keys, spec.tracked_value(df).alias(alias), digest)

    changed_cols = matching_condition_names(
        {c: ~F.equal_null(f"stored.{c}", f"sent.{c}") for c in spec.tracked}
    )
    return (
        adaptive_join(
            select_for_comparison(active, "stored"),
            select_for_comparison(records, "sent"),
            spec.keys,
            "inner",
        )
        .filter(F.col("stored") != F.col("sent"))
        .groupBy(changed_cols.alias("changed_columns"))
        .agg(
            F.count("*").alias("n_changed"),
            F.count_if(F.col("stored_digest") == F.col("sent_digest")).alias(
                "n_hidden"
            ),
        )
    )


def get_superseded_records(
    active: DataFrame, changed: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return active rows that the ``changed`` records will expire."""
    matched = adaptive_join(
        active, changed.select(*spec.keys).distinct(), spec.keys, "left_semi"
    )
    return matched.select(active.columns)


def get_unchanged_records(
    active: DataFrame, changed: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return active rows that remain unchanged, including those whose key is not in the batch."""
    unchanged = adaptive_join(
        active, changed.select(*spec.keys).distinct(), spec.keys, "left_anti"
    )
    return unchanged.select(active.columns)


def _summarize_active_rows(active: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Aggregate the active row count and the min and max tracked value per key.

    All of a key's active rows equal a value if and only if both the min and the max do.
    """
    spec.check(active)
    value = spec.tracked_value(active)
    return active.groupBy(*spec.keys).agg(
        F.count("*").alias("_n_active"),
        F.min(value).alias("_least"),
        F.max(value).alias("_most"),
    )


def _matches_active_rows(batch: DataFrame, spec: DimensionSpec) -> Column:
    """Check whether a batch row, joined to its key's summary, matches all the key's active rows."""
    spec.check(batch)
    value = spec.tracked_value(batch)
    return (value == F.col("_least")) & (value == F.col("_most"))
