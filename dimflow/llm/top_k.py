"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Each
dimension is a list sorted by value and only accessed sequentially. Weights may be negative, so
lists are scanned from both ends. An unseen component lies between the last values scanned, which
gives lower and upper bounds on each candidate's score. A query terminates when no upper bound
outside the top k reaches the k-th best lower bound; further scanning resolves only the top-k scores.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A task
searches one shard for one block, and Spark merges the per-shard results. For dense,
high-dimensional vectors the bounds converge late, so most of each list is scanned; skewed vectors
terminate early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.arrays import concat_aranges
from dimflow.llm.frames import stage

# Cumulative fraction of every list scanned at each comparison of the bounds.
_SCAN_FRACTIONS = (1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
_QUERY_BATCH_SIZE = 64
_MAX_TASKS = 200_000
_MAX_ABSOLUTE_SUM = 2.0**62
_MATCH_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Returns ``vec_id`` and ``vector``. Drops rows with a null id or vector, vectors with a null or
    non-finite component, and vectors large enough for a score to overflow 64 bits.
    """
    limit = F.sqrt(F.lit(_MAX_ABSOLUTE_SUM) / F.greatest(F.size("embedding"), F.lit(1)))
    is_valid = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < limit)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs use the output format of :func:`quantize`. Ties go to the smaller ``vec_id``. A
    candidate with the query's own id is excluded, rows are deduplicated, and shorter vectors are
    zero-padded. Distinct queries that share an id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        stage(df.select("vec_id", "vector").distinct()) for df in (queries, candidates)
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        assigned = df.select("*", shard.alias("shard"), block.alias("block"))
        n_tasks = min(2 * n_shards * n_blocks, _MAX_TASKS)
        return assigned.repartition(n_tasks, "shard", "block").groupBy("shard", "block")

    hashed_queries = queries.withColumn("query_hash", F.xxhash64("vector"))
    matches = (
        group_by_tile(
            hashed_queries, _explode_partitions(n_shards), _assigned_partition(n_blocks)
        )
        .cogroup(
            group_by_tile(
                candidates, _assigned_partition(n_shards), _explode_partitions(n_blocks)
            )
        )
        .applyInArrow(lambda block, shard: _search_tile(block, shard, k), _MATCH_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """A shard stored as one sorted list per dimension, with scan state shared by all queries."""

    def __init__(self, vectors: np.ndarray):
        self.n_rows = len(vectors)
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._known = np.zeros_like(vectors)
        self._met = np.zeros(vectors.shape, bool)
        self._ranges: list[np.ndarray] = []
        self.depth = 0

    def readings(self) -> Iterator[np.ndarray]:
        """Yield every row's component bounds (lower, then upper) after each scan step."""
        for step, fraction in enumerate(_SCAN_FRACTIONS):
            if step == len(self._ranges):
                self._ranges.append(
                    self._read_to(math.ceil(self.n_rows * fraction / 2))
                )
            yield self._ranges[step]

    def _read_to(self, depth: int) -> np.ndarray:
        for entries in (
            slice(self.depth, depth),
            slice(-depth, self.n_rows - self.depth),
        ):
            np.put_along_axis(
                self._known, self._rows[entries], self._values[entries], axis=0
            )
            np.put_along_axis(self._met, self._rows[entries], True, axis=0)
        self.depth = depth
        last_read = self._values[depth - 1], self._values[-depth]
        return np.hstack(
            [np.where(self._met, self._known, bound) for bound in last_read]
        )


def find_top_k_pairs(
    lists: SortedLists, queries: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k``; ties go to the earlier row."""
    min_score = -np.inf if queries.dtype.kind == "f" else np.iinfo(np.int64).min
    pending_queries = np.arange(len(queries))
    candidates = np.arange(lists.n_rows)
    results = []
    for bounds in lists.readings():
        weights = np.vstack(_bound_weights(queries[pending_queries]))
        lower, upper = np.split(weights @ bounds.take(candidates, axis=0).T, 2)
        lower[excluded] = min_score
        kth = max(len(candidates) - k, 0)
        may_qualify = (upper >= np.partition(lower, kth, axis=1)[:, [kth]]) & ~excluded
        # More than k candidates remain at the end only on ties, when their bounds have converged.
        resolved = (may_qualify.sum(axis=1) <= k) | ~(
            may_qualify & (lower < upper)
        ).any(axis=1)

        query_idx, candidate_idx = np.nonzero(may_qualify[resolved])
        order = np.lexsort(
            (candidate_idx, -lower[resolved][query_idx, candidate_idx], query_idx)
        )
        top_idx = order[concat_aranges(np.bincount(query_idx)) < k]
        results.append(
            (
                pending_queries[resolved][query_idx[top_idx]],
                candidates[candidate_idx[top_idx]],
            )
        )
        if resolved.all():
            break
        candidate_mask = may_qualify[~resolved].any(axis=0)
        pending_queries = pending_queries[~resolved]
        candidates = candidates[candidate_mask]
        excluded = excluded[~resolved].compress(candidate_mask, axis=1)
    query_idx, row_idx = zip(*results)
    return np.concatenate(query_idx), np.concatenate(row_idx)


def resolve_scores(
    lists: SortedLists, queries: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the exact score of each query-row pair by scanning until its bounds converge."""
    for bounds in lists.readings():
        lower, upper = (
            np.einsum("ij,ij->i", w, bounds[row_idx]) for w in _bound_weights(queries)
        )
        if np.array_equal(lower, upper):
            break
    return lower.astype(np.int64)


def _bound_weights(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights that map a row's component bounds to its lower and upper score bounds."""
    positive = np.maximum(queries, 0)
    negative = np.minimum(queries, 0)
    return np.hstack([positive, negative]), np.hstack([negative, positive])


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    matches = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        queries, vectors = np.split(
            _exact_matrix(block["vector"], shard["vector"]), [len(block)]
        )
        lists = SortedLists(vectors)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, row_idx = find_top_k_pairs(
                lists, queries[batch], query_ids[batch, None] == vec_ids, k
            )
            matches.append(
                [
                    start + query_idx,
                    row_idx,
                    resolve_scores(lists, queries[batch][query_idx], row_idx),
                ]
            )
    query_idx, row_idx, scores = np.hstack(matches)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_hash": block["query_hash"].take(query_idx),
            "vec_id": vec_ids[row_idx],
            "score": scores,
        }
    )


def _exact_matrix(*columns: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, in the fastest dtype that keeps inner products exact."""
    vectors = pa.concat_arrays([column.combine_chunks() for column in columns])
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_abs_sum = int(np.abs(matrix).max()) ** 2 * matrix.shape[1]
    if max_abs_sum < 1 << 24:
        return matrix.astype(np.float32)
    return matrix.astype(np.float64) if max_abs_sum < 1 << 53 else matrix


def _assigned_partition(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_partitions)).cast("int")


def _explode_partitions(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
