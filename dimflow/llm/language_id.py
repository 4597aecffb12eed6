"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample using follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad
click prediction: a view from the trenches", 2013). A fifth of the sample is held out for
temperature scaling, so that scores can be interpreted as probabilities (Guo et al., "On
calibration of modern neural networks", 2017). Prediction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import (
    SparseRows,
    as_strings,
    character_ngrams,
    count_features,
    record,
    iter_slices,
    segment_sums,
)
from dimflow.llm.frames import broadcast_object, with_text_fields
from dimflow.llm.training import SampleLimits, softmax, training_sample

UNDETERMINED = "und"

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class NgramConfig:
    """Feature hashing settings: the character n-gram orders and the number of hash bits."""

    orders: tuple[int, ...] = (1, 2, 3)
    bits: int = 17

    def counts(self, texts: list[str]) -> SparseRows:
        """Count the n-grams of each lower-cased text by hash bucket."""
        features = character_ngrams(
            [text.lower() for text in texts], self.orders, self.bits
        )
        return count_features(features, len(texts), self.bits)

    def tf_idf(self, texts: list[str], idf: np.ndarray) -> SparseRows:
        """Return L2-normalised TF-IDF vectors with sublinear term frequencies."""
        offsets, buckets, counts = self.counts(texts)
        values = (1 + np.log(counts)) * idf.take(buckets)
        norms = np.sqrt(segment_sums(values * values, offsets))
        return SparseRows(offsets, buckets, values / np.repeat(norms, np.diff(offsets)))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Per-weight learning rates are ``alpha / (beta + sqrt(sum(grad²)))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, rows: list[tuple], targets: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a bucket-by-class weight matrix to sparse feature rows and their class labels."""
        z, sq_grads = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs):
            for (buckets, values), target in zip(rows, targets):
                active_z = z.take(buckets, 0)
                active_sq_grads = sq_grads.take(buckets, 0)
                weights = self._leader(active_z, active_sq_grads)
                error = softmax(values @ weights)
                error[target] -= 1
                gradient = np.outer(values, error)
                sq_grads[buckets] = new_sq_grads = active_sq_grads + gradient * gradient
                sigma = (np.sqrt(new_sq_grads) - np.sqrt(active_sq_grads)) / self.alpha
                z[buckets] = active_z + gradient - sigma * weights
        return self._leader(z, sq_grads)

    def _leader(self, z: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far; 0 where ``|z| <= l1``."""
        curvature = (self.beta + np.sqrt(sq_grads)) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / curvature


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has a row per hash bucket and a column per language."""

    ngrams: NgramConfig
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        strings = as_strings(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(strings) if any(map(str.isalpha, text))
        ]
        if self.languages and valid_indices:
            rows = self.ngrams.tf_idf(
                [strings[i] for i in valid_indices], self.idf
            ).rows()
            probs = softmax(_compute_logits(rows, self.weights) / self.temperature)
            predictions[valid_indices] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1)
        return record(lang_pred=pa.array(predictions, pa.string()), score=scores)


def train_language_model(
    docs: DataFrame,
    ngrams: NgramConfig = NgramConfig(),
    optimizer: FtrlConfig = FtrlConfig(),
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> LanguageModel:
    """Train on rows with a non-null ``lang``, fitting the weights on a sample within ``limits``."""
    labelled_df = docs.filter(F.col("lang").isNotNull())
    idf = inverse_document_frequencies(labelled_df, ngrams)
    texts, labels = training_sample(
        labelled_df, F.col("lang").cast("string"), limits, seed
    )
    languages = sorted(set(labels))
    targets = np.array([languages.index(label) for label in labels], np.int64)
    rows = [
        row
        for chunk in iter_slices(texts)
        for row in ngrams.tf_idf(as_strings(chunk), idf).rows()
    ]

    is_holdout = np.zeros(len(rows), bool)
    for language in range(len(languages)):
        class_indices = np.flatnonzero(targets == language)
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    train_rows = [rows[i] for i in np.flatnonzero(~is_holdout)]
    weights = optimizer.fit(
        train_rows, targets[~is_holdout], (len(idf), len(languages))
    )
    holdout_logits = _compute_logits(
        (rows[i] for i in np.flatnonzero(is_holdout)), weights
    )
    temperature = fit_temperature(holdout_logits, targets[is_holdout])
    return LanguageModel(ngrams, languages, idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the text.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with
    score 0, as does every text if the model was trained without labels.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return with_text_fields(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def inverse_document_frequencies(docs: DataFrame, ngrams: NgramConfig) -> np.ndarray:
    """Compute each bucket's smoothed IDF, ``1 + ln((1 + n_docs) / (1 + doc_freq))``."""
    n_buckets = 1 << ngrams.bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra bucket at the end holds the total document count.
        doc_freqs = np.zeros(n_buckets + 1, np.int64)
        for batch in batches:
            doc_freqs[n_buckets] += len(batch)
            for chunk in iter_slices(batch["text"]):
                np.add.at(doc_freqs, ngrams.counts(as_strings(chunk)).buckets, 1)
        buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"bucket": buckets, "n": doc_freqs[buckets]})

    partial_df = docs.select(F.col("text").cast("string")).mapInArrow(
        count_doc_freqs, "bucket long, n long"
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets + 1
    )
    return (
        1 + np.log((1 + doc_freqs[n_buckets]) / (1 + doc_freqs[:n_buckets]))
    ).astype(np.float32)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy.

    Returns 1 if there are no examples or fewer than two classes. Label smoothing allows for one
    unseen error; otherwise a perfectly classified sample would push the probabilities to 1.
    """
    if not len(targets) or logits.shape[1] < 2:
        return 1.0
    smoothing = 1 / (len(targets) + 2)
    soft_targets = np.full(logits.shape, smoothing / (logits.shape[1] - 1))
    soft_targets[np.arange(len(targets)), targets] = 1 - smoothing

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (soft_targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))


def _compute_logits(rows: Iterator[tuple], weights: np.ndarray) -> np.ndarray:
    return np.array(
        [values @ weights.take(buckets, 0) for buckets, values in rows], np.float64
    )
