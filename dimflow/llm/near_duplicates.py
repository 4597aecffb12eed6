"""Group near-duplicate documents using MinHash LSH, odd-sketch filtering and exact Jaccard checks.

Groups can be very large, so candidate pairs are never materialised as rows. Each task compares
texts within a tile of bounded size and returns only the edges that merge two components, so a tile
yields fewer edges than it has texts.

1. Documents with identical shingle sets are collapsed into one node.
2. The smallest node in an LSH bucket is its pivot. Buckets with the same pivot form a
   neighbourhood, so texts that collide in many bands are still compared only about once.
3. Each neighbourhood is one tile. An oversized one is split into several tiles with the pivot
   replicated to each, which connects most of a group at linear cost.
4. If a split neighbourhood still has multiple components, nodes outside the largest one are
   compared with all others, so no candidate is missed. Boilerplate can fill a bucket with unrelated
   texts; those that share too few shingles with other components are pruned before this step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import lengths_to_offsets, segment_sums
from dimflow.llm.components import connected_components
from dimflow.llm.frames import (
    attach,
    row_key,
    stage,
    text_udf,
    unwrap,
    with_text_fields,
)
from dimflow.llm.minhash import SIGNATURE_SCHEMA, MinHash

# Per-text overhead added to the shingle count, so the tile size also bounds the number of texts.
_TEXT_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityMatcher:
    """Matches texts by Jaccard similarity. ``tile_shingles`` affects task size but not recall."""

    min_percent: int = 75
    minhash: MinHash = MinHash()
    tile_shingles: int = 1 << 19

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Match queries (``asking``) to candidates (``asked``) and return edges between roots.

        Pairs that are already connected are skipped. Shingle sets are intersected only for pairs
        that pass the size and odd-sketch filters.
        """
        roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
        sketches = (
            tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        shingles = tile["shingles"].combine_chunks().flatten().dictionary_encode()
        sizes = tile["n_shingles"].to_numpy()
        is_candidate = np.array(tile["asked"])
        sets = np.split(shingles.indices.to_numpy(), np.cumsum(sizes)[:-1])
        min_estimate = self.minhash.least_estimate(self.min_percent / 100)
        query_mask = np.zeros(len(shingles.dictionary), np.int32)
        edges = []
        for query in np.flatnonzero(tile["asking"]):
            is_candidate[query] = False
            size_mask = self._reaches(
                np.minimum(sizes, sizes[query]), sizes + sizes[query]
            )
            candidates = np.flatnonzero(
                is_candidate & (labels != labels[query]) & size_mask
            )
            estimates = self.minhash.estimate(sketches[query], sketches[candidates])
            candidates = candidates[estimates >= min_estimate]
            if len(candidates):
                query_mask[sets[query]] = 1
                hits = query_mask.take(
                    np.concatenate([sets[i] for i in candidates.tolist()])
                )
                query_mask[sets[query]] = 0
                overlap = segment_sums(hits, lengths_to_offsets(sizes[candidates]))
                matches = candidates[
                    self._reaches(overlap, sizes[candidates] + sizes[query])
                ]
                matched_labels = np.unique(labels[matches])
                edges += [(labels[query], label) for label in matched_labels]
                labels[np.isin(labels, matched_labels)] = labels[query]
        return pa.table(
            list(roots[np.array(edges, np.int64).reshape(-1, 2).T]), ["a", "b"]
        )

    def _reaches(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (size_sum - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, matcher: SimilarityMatcher = SimilarityMatcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags the
    rows with that id. Null and empty texts have no shingles and match nothing. Null ids sort last,
    so a component's id is null only if all of its ids are. Duplicate rows get identical results.
    """
    is_representative = F.col("key.id").eqNullSafe(F.col("first.id"))
    return _assign_components(docs, matcher).select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, matcher: SimilarityMatcher = SimilarityMatcher()
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each :func:`find_near_duplicate_groups` component."""
    representatives_df = (
        _assign_components(docs, matcher).select(F.col("first").alias("key")).distinct()
    )
    flagged_df = attach(
        docs, row_key(), stage(representatives_df.withColumn("stays", F.lit(True)))
    )
    return unwrap(flagged_df.filter("stays").dropDuplicates(["key"]))


def _assign_components(docs: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and component representative key (``first``)."""
    texts_df = docs.select(row_key().alias("key"), "text")
    signatures_df = with_text_fields(
        texts_df, matcher.minhash.signatures, SIGNATURE_SCHEMA
    ).drop("text")
    # Materialise the generated ids immediately, so a recomputed task cannot change them.
    indexed_df = stage(signatures_df.withColumn("row", F.monotonically_increasing_id()))
    agg_exprs = [
        F.any_value(name).alias(name)
        for name in ("key", "n_shingles", "bands", "sketch")
    ]
    by_digest = indexed_df.dropna(subset="digest").groupBy("digest")
    nodes_df = stage(by_digest.agg(F.min("row").alias("node"), *agg_exprs))

    roots_df = nodes_df.select("digest", "node").join(
        _find_component_roots(nodes_df, texts_df, matcher), "node", "left"
    )
    joined_df = indexed_df.join(roots_df, "digest", "left")
    group_id = F.coalesce("root", "node", "row").alias("group")
    grouped_df = stage(joined_df.select("key", "n_shingles", group_id))
    nulls_last = F.struct(F.col("key.id").isNull(), "key")
    representatives_df = stage(
        grouped_df.groupBy("group").agg(F.min(nulls_last)["key"].alias("first"))
    )
    return grouped_df.join(representatives_df, "group")


def _find_component_roots(
    nodes_df: DataFrame, texts_df: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Return ``node`` and ``root`` for each node that is connected to a smaller one."""
    bands_df = nodes_df.select("node", F.explode("bands").alias("bucket"))
    buckets_df = bands_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    collisions_df = bands_df.join(stage(buckets_df.filter("size > 1")), "bucket")
    members_df = stage(collisions_df.select("pivot", "node").distinct())
    weight = F.col("n_shingles") + _TEXT_WEIGHT
    n_tiles = F.ceil(F.sum(weight) / matcher.tile_shingles).alias("n_tiles")
    layout_df = stage(members_df.join(nodes_df, "node").groupBy("pivot").agg(n_tiles))

    # Join the narrow tables first, so shingle sets are shuffled only when grouped into tiles.
    neighbourhoods = F.collect_list(F.struct("pivot", "n_tiles")).alias("homes")
    candidates_df = (
        members_df.join(layout_df, "pivot")
        .groupBy("node")
        .agg(neighbourhoods)
        .join(nodes_df, "node")
    )
    shingles_df = stage(
        _with_shingles(candidates_df.withColumn("weight", weight), texts_df, matcher)
    )
    tile_ids = F.when(
        F.col("node") == F.col("pivot"), _all_partitions("n_tiles")
    ).otherwise(_assigned_partition("n_tiles"))
    tiles_df = shingles_df.select("*", F.inline("homes")).withColumn(
        "tile", F.explode(tile_ids)
    )
    initial_cols = {"root": F.col("node"), "asking": F.lit(True), "asked": F.lit(True)}
    roots_df = connected_components(
        _compute_edges(tiles_df.withColumns(initial_cols), matcher)
    )

    if layout_df.filter("n_tiles > 1").count() == 0:
        return roots_df
    multi_tile_df = shingles_df.filter(F.array_max("homes.n_tiles") > 1).join(
        roots_df, "node", "left"
    )
    oversized_df = stage(multi_tile_df.withColumn("root", F.coalesce("root", "node")))
    new_edges_df = stage(
        _compute_edges(_build_cross_component_tiles(oversized_df, matcher), matcher)
    )
    return (
        connected_components(new_edges_df.union(roots_df))
        if new_edges_df.count()
        else roots_df
    )


def _with_shingles(
    nodes_df: DataFrame, texts_df: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in matcher.minhash.shingle_sets(batch)]
        )

    shingles = text_udf(compute_shingles, "array<long>")(F.col("text").cast("string"))
    joined_df = nodes_df.drop("digest", "bands").join(
        texts_df.dropDuplicates(["key"]), "key"
    )
    return joined_df.withColumn("shingles", shingles).drop("key", "text")


def _build_cross_component_tiles(
    oversized_df: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Tile each neighbourhood to compare nodes outside its largest component with all its nodes."""
    candidates_df = stage(
        oversized_df.join(
            _filter_link_candidates(oversized_df, matcher), "node", "left_semi"
        )
    )
    members_df = candidates_df.select("*", F.inline("homes")).filter("n_tiles > 1")
    components_df = members_df.groupBy("pivot", "root").agg(
        F.sum("weight").alias("weight")
    )
    layout_df = components_df.groupBy("pivot").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / matcher.tile_shingles).alias(
            "n_rows"
        ),
        F.ceil(F.sum("weight") / matcher.tile_shingles).alias("n_columns"),
    )
    joined_df = members_df.join(stage(layout_df.filter("n_rows > 0")), "pivot")
    is_query = F.col("asking")
    return (
        joined_df.withColumn("asking", F.explode(F.lit([True, False])))
        .filter(~is_query | (F.col("root") != F.col("largest")))
        .withColumn(
            "row",
            F.explode(
                F.when(is_query, _assigned_partition("n_rows")).otherwise(
                    _all_partitions("n_rows")
                )
            ),
        )
        .withColumn(
            "column",
            F.explode(
                F.when(is_query, _all_partitions("n_columns")).otherwise(
                    _assigned_partition("n_columns")
                )
            ),
        )
        .withColumns({"tile": F.struct("row", "column"), "asked": ~is_query})
    )


def _filter_link_candidates(
    oversized_df: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match."""
    shingles_df = oversized_df.withColumn("shingle", F.explode("shingles"))
    flagged_df = shingles_df.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("spread")
    )
    shared_df = shingles_df.join(stage(flagged_df.filter("spread")), "shingle")
    counts_df = shared_df.groupBy("node", "n_shingles").count()
    meets_threshold = 100 * F.col("count") >= matcher.min_percent * F.col("n_shingles")
    return counts_df.filter(meets_threshold).select("node")


def _compute_edges(tiles_df: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    projected_df = tiles_df.select(
        "pivot", "tile", "root", "asking", "asked", "n_shingles", "sketch", "shingles"
    )
    return projected_df.groupBy("pivot", "tile").applyInArrow(
        lambda tile: matcher.link_tile(tile), "a long, b long"
    )


def _assigned_partition(n_partitions_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("pivot", "node"), n_partitions_col))


def _all_partitions(n_partitions_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n_partitions_col) - 1)
