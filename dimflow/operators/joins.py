"""Join a large, skewed fact table to a dimension.

All strategies return the rows of ``fact.join(dim, keys, how)`` and differ only in how the work is
distributed. Use :func:`adaptive_join` by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.rows import row_distribution_hash
from dimflow.operators.salting import (
    DEFAULT_MAX_SALTS,
    DEFAULT_TASKS,
    N_SALTS,
    SALT,
    HotKeys,
    explode_salts,
)
from dimflow.operators.sizing import BROADCAST_LIMIT_BYTES, fits_broadcast

# Salting replicates dimension rows, so a join that preserves unmatched ones would duplicate them.
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def adaptive_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join without a hint, so that the strategy adapts to the input sizes on each run.

    Uses a plain join if either side is small enough to broadcast. Otherwise hot keys are salted,
    because Spark's skew handling does not apply when the other side is an aggregate or window
    result. ``profile`` is a table with the key distribution of ``fact`` that is cheaper to count.
    """
    _require_saltable(how)
    profile = fact if profile is None else profile
    if fits_broadcast(profile) or fits_broadcast(dim):
        return fact.join(dim, list(keys), how)
    hot_keys = HotKeys(profile, keys)
    return _join_on_salt(hot_keys.deal(fact), hot_keys.copy(dim), keys, how)


def broadcast_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Broadcast a small ``dim`` to avoid shuffling the fact table.

    Checks the size on each run and falls back to a shuffle join if ``dim`` exceeds the limit.
    """
    _require_saltable(how)
    if fits_broadcast(dim, limit_bytes):
        return fact.join(F.broadcast(dim), list(keys), how)
    return shuffle_join(fact, dim, keys, how)


def shuffle_join(
    fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join with hot keys salted; no process ever holds the whole dimension."""
    hot_keys = HotKeys(fact, keys)
    return _join_on_salt(
        hot_keys.deal(fact), hot_keys.copy(dim).hint("merge"), keys, how
    )


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_salts: int = DEFAULT_MAX_SALTS,
) -> DataFrame:
    """Join with every key salted into ``n_salts`` buckets and the dimension replicated to each.

    Avoids a pass to detect hot keys, at the cost of ``n_salts`` copies of the dimension. Only the
    dimension is replicated, so a left join keeps each unmatched fact exactly once.
    """
    if n_salts < 1:
        raise ValueError("n_salts must be at least 1")
    salted_fact = fact.withColumn(
        SALT, F.pmod(row_distribution_hash(fact), F.lit(n_salts))
    )
    replicated_dim = dim.withColumn(SALT, explode_salts(F.lit(n_salts)))
    return _join_on_salt(salted_fact, replicated_dim.hint("merge"), keys, how)


def hot_key_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    tasks: int = DEFAULT_TASKS,
    max_salts: int = DEFAULT_MAX_SALTS,
) -> DataFrame:
    """Join, salting only the keys that account for more than ``1 / tasks`` of the rows.

    Adds ``n_salts``, the number of salt buckets for each row's key, which is 1 for a non-hot key.
    """
    hot_keys = HotKeys(fact, keys, tasks, max_salts)
    return _join_on_salt(
        hot_keys.deal(fact, count_as=N_SALTS),
        hot_keys.copy(dim).hint("merge"),
        keys,
        how,
    )


def _join_on_salt(
    salted_fact: DataFrame, replicated_dim: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    _require_saltable(how)
    return salted_fact.join(replicated_dim, [*keys, SALT], how).drop(SALT)


def _require_saltable(how: str) -> None:
    if how not in SALTABLE_JOINS:
        raise ValueError(f"how must be one of {SALTABLE_JOINS}, not {how!r}")
