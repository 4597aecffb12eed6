"""SQL MERGE semantics, implemented as joins that work on any table format.

The source must have one row per key; use :func:`dimflow.operators.dedup.ensure_unique_keys` to
guarantee this.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key
from dimflow.operators.joins import adaptive_join

ACTION = "action"


class RowChanges(NamedTuple):
    """Rows to insert into and delete from a table."""

    added: DataFrame
    removed: DataFrame


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
    *,
    unique_target: bool = False,
) -> DataFrame:
    """Update the target rows that meet ``condition`` and whose key is in ``source``.

    Assignments can reference the matching source row as ``source.<column>``. Rows that fail the
    condition bypass the join and are never shuffled. The row count does not change.
    Set ``unique_target`` when the keys in ``target`` are unique to skip hot key detection.
    """
    join = DataFrame.join if unique_target else adaptive_join
    source_rows = source.select(*keys, F.struct(*source.columns).alias("source"))
    updated = join(
        target.filter(condition), source_rows, list(keys), "left"
    ).withColumns(
        {
            name: F.when(F.isnotnull("source"), value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )
    return target.filter(~condition.eqNullSafe(True)).unionByName(
        updated.drop("source")
    )


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, which must have one row per key.

    Columns present on both sides are overwritten, even with nulls; other columns are preserved.
    ``action`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a key that is not in
    the source.
    """
    attributes = [c for c in target.columns if c not in (*keys, ACTION)]
    update_cols = [c for c in attributes if c in source.columns]
    joined = target.withColumn("_old", F.struct(*update_cols)).join(
        source.select(*keys, F.struct(*update_cols).alias("_new")), list(keys), "full"
    )
    action = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.isnull("_new"), "kept")
        .when(F.col("_old") == F.col("_new"), "unchanged")
        .otherwise("updated")
    )
    values = F.coalesce("_new", "_old")
    return joined.select(
        *keys,
        *[values[c].alias(c) if c in update_cols else c for c in attributes],
        action.alias(ACTION),
    )


def compute_revision_changes(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], revision_col: str
) -> RowChanges:
    """Compute the rows to add and remove so each key's highest revision replaces lower ones.

    Incoming revisions that are stale or already stored are ignored. ``existing`` only needs the
    keys, the revision and any columns the caller wants on the removed rows.
    """
    latest = latest_per_key(incoming, keys, [revision_col])
    max_revisions = incoming.groupBy(*keys).agg(F.max(revision_col).alias("_offered"))
    matched = existing.join(max_revisions, list(keys))
    is_outdated = F.col(revision_col) < F.col("_offered")
    added = latest.join(
        matched.filter(~is_outdated).select(*keys), list(keys), "left_anti"
    )
    return RowChanges(added, matched.filter(is_outdated).drop("_offered"))
