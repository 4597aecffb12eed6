"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

Planning reads one narrow row per document and produces one row per source. The plan is applied
with a join, so the texts are never sorted, and are shuffled only if there are too many sources for
a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.frames import attach, stage, unwrap
from dimflow.operators.running import with_running_aggregates, sum_preceding

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a staged table of ``doc_id``, ``source`` and word count ``size`` (0 for null text)."""
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return stage(docs.select("doc_id", "source", size.alias("size")))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources, in code point order, nulls last."""
    source = F.col("source")
    block_keys = [source.isNull(), source.substr(1, 3)]
    ranked_df = with_running_aggregates(
        docs.select(source).distinct(),
        [],
        block_keys,
        ["source"],
        rank=sum_preceding(F.lit(1)),
    )
    weight = F.lit([float(w) for w in cycle])[(F.col("rank") % len(cycle)).cast("int")]
    return ranked_df.select(source, weight.alias("weight"))


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Allocate ``total_share`` of all words to sources by weight, capped at ``max_epochs`` each.

    ``sizes_df`` comes from :func:`compute_document_sizes`; ``weights_df`` has ``source`` and
    ``weight``. The result has one row per source with ``source_size``, ``target``, the
    ``whole_epochs`` applied to every document, and the ``seed`` and hash cutoff ``last_draw`` that
    sample documents for the fractional epoch. Documents are taken in seeded hash order until the
    total is within half a document of the target.

    Null is treated as a regular source. A source with no words or no positive weight has target 0,
    and multiple weights for a source are summed. If the total exceeds the combined caps, every
    weighted source is set to its cap. Rows with the same ``doc_id`` are sampled together.
    """
    join_key = F.struct("source").alias("key")
    totals_df = sizes_df.groupBy(join_key).agg(F.sum("size").alias("source_size"))
    weighted_df = totals_df.join(
        weights_df.groupBy(join_key).agg(F.sum("weight").alias("weight")), "key", "left"
    )
    sources_df = stage(
        weighted_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    size = F.col("source_size")
    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources_df, cap, total_share)
    )
    whole_epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    allocations_df = sources_df.withColumns(
        {
            "target": target,
            "whole_epochs": whole_epochs,
            "remainder": target - whole_epochs * size,
        }
    )
    plan_df = allocations_df.join(
        _compute_sampling_cutoffs(sizes_df, allocations_df, seed), "key", "left"
    )
    columns = ["key.source", "source_size", "target", "whole_epochs", "last_draw"]
    return stage(plan_df.select(*columns, F.lit(seed).cast("long").alias("seed")))


def assign_copies(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, and the document's number of ``copies``.

    Documents whose source is missing from the plan get zero copies.
    """
    joined_df = attach(
        docs, F.struct("source"), plan_df.withColumn("key", F.struct("source"))
    )
    is_sampled = _sampling_hash(F.col("doc.doc_id"), F.col("seed")) <= F.col(
        "last_draw"
    )
    copies = F.zeroifnull("whole_epochs") + F.when(is_sampled, 1).otherwise(0)
    return unwrap(
        joined_df.withColumn("copies", copies), ["source_size", "target", "copies"]
    )


def repeat_documents(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Build the mix by emitting each row of ``docs``, unchanged, once per planned copy."""
    copies_df = assign_copies(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan_df
    )
    return copies_df.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _solve_words_per_weight(
    sources_df: DataFrame, cap: Column, total_share: float
) -> float:
    """Solve for words per unit of weight, redistributing the excess until no cap is exceeded."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (total_share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(
    sizes_df: DataFrame, allocations_df: DataFrame, seed: int
) -> DataFrame:
    """Return the largest sampling hash included in each source's fractional epoch.

    The running total is partitioned by hash prefix, so no task sorts over 1/65,536 of a source.
    """
    sampling_hash = _sampling_hash(F.col("doc_id"), F.lit(seed)).alias("draw")
    hashed_df = sizes_df.groupBy("source", sampling_hash).agg(
        F.sum("size").alias("size")
    )
    block_keys = [F.shiftright("draw", 56), F.shiftright("draw", 48)]
    cumulative_df = with_running_aggregates(
        hashed_df, ["source"], block_keys, ["draw"], before=sum_preceding(F.col("size"))
    )
    return (
        cumulative_df.withColumn("key", F.struct("source"))
        .join(allocations_df.select("key", "remainder"), "key")
        .filter(F.col("before") + F.col("size") / 2 < F.col("remainder"))
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )


def _sampling_hash(doc_id: Column, seed: Column) -> Column:
    return F.xxhash64(seed.cast("long"), doc_id.cast("long"))
