"""Test data sampling that preserves production skew, which small, uniform samples hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.running import with_running_aggregates, sum_preceding
from dimflow.operators.salting import build_salt_plan

_KEY_GROUPS = 16_384
_TASKS = 2_048
_SLICE_BITS = 10


def skew_preserving_sample(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Take a systematic sample of one in ``one_in`` distinct rows, stratified by key.

    Rows are ordered by key, then by hash within each key, and every n-th row is selected. Each
    key's count, and the total, differs from its exact share by less than one row. Rows are
    deduplicated on ``identity``. The sample is deterministic for a given input and ``seed``.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_KEY_GROUPS)).alias("_group")
    row_hash = F.xxhash64(F.lit(seed), *identity).alias("_lot")
    population = (
        df.select(*dict.fromkeys([*keys, *identity]))
        .distinct()
        .select("*", bucket, row_hash)
    )
    # Keys are ordered by hash bucket. Buckets with a hot key (fewer than _TASKS) are split further.
    hot_buckets = build_salt_plan(df.select(bucket), ["_group"], _TASKS).select(
        "_group", "n_salts"
    )
    sub_bucket = F.when(
        F.isnotnull("n_salts"), F.struct(*keys, F.shiftright("_lot", 64 - _SLICE_BITS))
    )
    numbered = with_running_aggregates(
        population.join(F.broadcast(hot_buckets), "_group", "left"),
        [],
        [F.col("_group"), sub_bucket],
        [*keys, "_lot", *identity],
        _position=sum_preceding(F.lit(1)),
    )
    sampled_ids = numbered.filter((F.col("_position") + seed) % one_in == 0).select(
        *identity
    )
    sample = df.drop_duplicates(list(identity)).join(
        sampled_ids, list(identity), "left_semi"
    )
    return sample.select(df.columns)
