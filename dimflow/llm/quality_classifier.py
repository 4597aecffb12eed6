"""A fastText-style quality classifier on averaged subword embeddings.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017): words, word
bigrams and character n-grams are hashed to learned embeddings, which are mean-pooled per text and
passed to a softmax layer. Each feature type is weighted equally in the mean; otherwise the more
numerous character n-grams would dominate the words. The model has a fixed size and is trained by
stochastic gradient descent (SGD) on a bounded sample. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import (
    GOLDEN_RATIO,
    HashedFeatures,
    as_strings,
    character_ngrams,
    count_features,
    record,
    iter_slices,
    split_words,
)
from dimflow.llm.frames import with_text_fields
from dimflow.llm.training import SampleLimits, softmax, training_sample


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: the character n-gram orders and the hash bits per feature type."""

    orders: tuple[int, ...] = (3, 4)
    bits: int = 17

    @property
    def n_kinds(self) -> int:
        """The number of feature types, each of which has its own hash space."""
        return 2 + len(self.orders)

    def features(self, texts: pa.Array) -> Iterator[HashedFeatures]:
        """Yield hashed words, word bigrams and character n-grams, preserving case."""
        words = split_words(texts)
        hashes = words.hashes()
        yield HashedFeatures(words.owners, self._buckets(hashes))
        # Bigrams use the difference of their word hashes, so all doubled words share an embedding.
        same_doc = words.owners[1:] == words.owners[:-1]
        yield HashedFeatures(
            words.owners[1:][same_doc], self._buckets(np.diff(hashes)[same_doc])
        )
        yield from character_ngrams(as_strings(texts), self.orders, self.bits)

    def shares(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's embedding indices and their pooling weights."""
        bags = [
            count_features([features], len(texts), self.bits)
            for features in self.features(texts)
        ]
        for rows_by_type in zip(*(bag.rows() for bag in bags)):
            indices = [
                i << self.bits | buckets for i, (buckets, _) in enumerate(rows_by_type)
            ]
            weights = [
                counts / max(counts.sum(), 1) / self.n_kinds
                for _, counts in rows_by_type
            ]
            yield np.concatenate(indices), np.concatenate(weights)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * GOLDEN_RATIO >> 64 - self.bits).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """One embedding per feature type and hash bucket, plus a softmax layer over labels 0 and 1."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    subwords: SubwordConfig = SubwordConfig(),
    embedding_dim: int = 8,
    steps: int = 15_000,
    learning_rate: float = 0.1,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of ``labels_df`` (``doc_id``, ``quality`` 0 or 1) within ``limits``.

    Runs ``steps`` SGD steps of one text each, with the learning rate decaying linearly to zero.
    Null or invalid labels, and labels with no matching document, are ignored. If no labels remain,
    all scores are 0.5.
    """
    int_labels_df = labels_df.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    texts, targets = training_sample(
        docs, int_labels_df.filter(F.col("label").isin(0, 1)), limits, seed
    )
    examples = [
        example for chunk in iter_slices(texts) for example in subwords.shares(chunk)
    ]
    rng = np.random.default_rng(seed)
    model = QualityModel(
        subwords,
        embeddings=np.zeros(
            (subwords.n_kinds << subwords.bits, embedding_dim), np.float32
        ),
        output=rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
            np.float32
        ),
        bias=np.zeros(2, np.float32),
    )
    if not examples:
        return model
    # Mean pooling dampens embedding updates, so scale up their learning rate to compensate.
    lr_scale = 1 / max(
        float(np.median([weights @ weights for _, weights in examples])), 1e-4
    )
    epoch_orders = [
        rng.permutation(len(examples)) for _ in range(-(-steps // len(examples)))
    ]
    for step, i in enumerate(np.concatenate(epoch_orders)[:steps]):
        _apply_sgd_step(
            model,
            *examples[i],
            targets[i],
            learning_rate * (1 - step / steps),
            lr_scale,
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Only the text is used. Null and empty texts have no features and are scored by the bias alone.
    """
    subwords = model.subwords
    bias = float(model.bias[1] - model.bias[0])
    # Mean pooling and the output layer are both linear, so each embedding is projected only once.
    projected = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    margins = docs.sparkSession.sparkContext.broadcast(
        projected.reshape(subwords.n_kinds, -1)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        means = [
            np.bincount(doc_indices, margin.take(buckets), len(texts))
            / np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
            for margin, (doc_indices, buckets) in zip(
                margins.value, subwords.features(texts)
            )
        ]
        return record(score=np.exp(-np.logaddexp(0, -np.mean(means, axis=0) - bias)))

    scored_df = with_text_fields(docs, score_batch, "score double")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _apply_sgd_step(
    model: QualityModel,
    indices: np.ndarray,
    weights: np.ndarray,
    label: int,
    learning_rate: float,
    lr_scale: float,
) -> None:
    """Update the model in place with one SGD step on a single text's cross-entropy loss."""
    embeddings = model.embeddings.take(indices, axis=0)
    pooled = weights @ embeddings
    error = softmax(pooled @ model.output + model.bias)
    error[label] -= 1
    embeddings -= np.outer(weights, learning_rate * lr_scale * (model.output @ error))
    model.embeddings[indices] = embeddings
    model.output[:] -= learning_rate / max(1, pooled @ pooled) * np.outer(pooled, error)
    model.bias[:] -= learning_rate * error
