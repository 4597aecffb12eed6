"""Shared classifier utilities: fold assignment, size-limited training samples and softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.frames import row_key, stage

# Oversample so that random variation rarely leaves the sample below its target size.
_OVERSAMPLING_FACTOR = 1.25
# Labels rarer than this fraction of a balanced class share are upweighted to that fraction.
_RARE_LABEL_SHARE = 0.2


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits on the labelled texts used to fit a model.

    Texts larger than ``max_text_bytes`` are excluded, as a few of them would fill the sample.
    """

    max_rows: int = 8000
    max_bytes: int = 12 << 20
    max_text_bytes: int = 1 << 20


def assign_fold(n_folds: int) -> Column:
    """Return the fold: CRC-32 of ``doc_id`` as a string, modulo ``n_folds``; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def training_sample(
    docs: DataFrame, labels: DataFrame | Column, limits: SampleLimits, seed: int
) -> tuple[pa.Array, list]:
    """Return full texts and their labels, sampled and ordered by a seeded hash, within ``limits``.

    ``labels`` is a column of ``docs``, or a table of ``doc_id, label``. Null labels are skipped,
    rows are deduplicated, and a text with two labels yields one example per label. Sampling uses
    ids and sizes, and is independent of partitioning.
    """
    size = F.zeroifnull(F.octet_length("text")).alias("size")
    if isinstance(labels, DataFrame):
        distinct_labels = labels.select("doc_id", "label").distinct()
        metadata = docs.select("doc_id", row_key().alias("key"), size).join(
            distinct_labels, "doc_id"
        )
    else:
        metadata = docs.select(row_key().alias("key"), size, labels.alias("label"))
    is_eligible = F.col("label").isNotNull() & (F.col("size") <= limits.max_text_bytes)
    examples = stage(
        metadata.filter(is_eligible).select("key", "size", "label").distinct()
    )
    counts = dict(examples.groupBy("label").count().collect())
    if not counts:
        return pa.array([], pa.string()), []

    total = sum(counts.values())
    rates = [
        max(1 / total, _RARE_LABEL_SHARE / len(counts) / n) for n in counts.values()
    ]
    rate = (
        F.map_from_arrays(F.lit(list(counts)), F.lit(rates))[F.col("label")]
        * limits.max_rows
    )
    uniform = F.shiftrightunsigned(F.xxhash64("key", "label", F.lit(seed)), 11) / float(
        1 << 53
    )
    oversampled = examples.withColumn("draw", uniform / rate).filter(
        F.col("draw") < _OVERSAMPLING_FACTOR
    )
    selected = (
        oversampled.orderBy("draw")
        .limit(limits.max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("draw")))
        .filter(F.col("bytes_so_far") <= limits.max_bytes)
    )
    texts = docs.select(row_key().alias("key"), F.col("text").cast("string"))
    sampled_docs = texts.join(F.broadcast(stage(selected)), "key").dropDuplicates(
        ["key", "label"]
    )
    sample = sampled_docs.select("draw", "text", "label").toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_pylist()


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
