"""Distributed connected components for graphs too large for a single machine.

The large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014), never increase the edge count and converge in a polylogarithmic number of passes.
Before each pass, every task contracts its partition's edges locally, which saves most passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.frames import stage


def connected_components(id_pairs: DataFrame, task_edges: int = 1 << 20) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the lowest ID in its component.

    Root nodes have no row of their own. Each task contracts about ``task_edges`` edges at a time.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _coalesce_batches(batches, task_edges))

    edges = stage(id_pairs.toDF("node", "root"))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / task_edges))
        edges = stage(
            edges.coalesce(n_tasks).mapInArrow(
                contract_partition, "node long, root long"
            )
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = stage(_small_star(stage(_large_star(edges))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no ID has multiple roots or appears as both ``node`` and ``root``."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract each component to a star by hooking trees to smaller roots and pointer jumping."""
    ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_leaf], "root": ids[roots[is_leaf]]})
