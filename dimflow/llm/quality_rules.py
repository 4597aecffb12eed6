"""Rule-based quality filtering using word statistics and compression ratio bands.

The compression ratio of prose depends mostly on its length. A ratio far below the expected band
indicates repetitive text; one above it indicates noise, such as encoded binary data. Fixed-size
chunks are also checked against the band for their own length, which catches texts whose
repetitive and noisy parts average out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import TokenizedTexts, as_binary, record, split_words
from dimflow.llm.frames import with_text_fields

SYMBOLS = b"#*$%&|<>"

# (length in bytes, minimum compression ratio, maximum compression ratio) expected for prose.
PROSE_LIMITS = (
    (64, 0.50, 1.30),
    (256, 0.36, 0.92),
    (1024, 0.27, 0.74),
    (4096, 0.20, 0.68),
    (16384, 0.15, 0.64),
    (65536, 0.12, 0.62),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, "
    "compression_fault string"
)


@dataclass(frozen=True)
class CompressionBands:
    """Compression ratio limits by text length, and the allowed fraction of outlier chunks.

    Limits are interpolated over log length and clamped outside the listed range of lengths.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.4
    level: int = 3

    def at(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratios for texts of the given lengths."""
        lengths, lows, highs = zip(*self.limits)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, lows), np.interp(
            log_bytes, log_lengths, highs
        )


def apply_quality_rules(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, in one pass without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``ratio``: zstandard size over UTF-8 size. ``n_chunks`` full chunks cover the text, the last
      one overlapping; ``n_repetitive_chunks`` and ``n_incompressible_chunks`` count the chunks
      below and above their band.
    - ``compression_fault``: ``repetitive``, ``incompressible``, ``chunks`` or null.

    A text is kept if it passes both the word and compression checks; limits are inclusive. Null
    and empty texts have zero counts, a null ratio and no compression fault, and fail the minimum
    word count.
    """
    metrics_df = with_text_fields(
        docs, partial(_compute_quality_metrics, bands=bands), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & F.col("compression_fault").isNull()}
    )


def _compute_quality_metrics(texts: pa.Array, bands: CompressionBands) -> pa.Array:
    words = split_words(texts)
    encoded = as_binary(texts).to_pylist()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return record(
        n_words=np.bincount(words.owners, minlength=len(texts)),
        word_chars=np.bincount(words.owners, word_lengths, len(texts)),
        n_symbols=[len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        n_dup_lines=[_count_duplicate_lines(text) for text in encoded],
        n_repeat_words=np.bincount(
            words.owners[_in_repeated_window(words)], minlength=len(texts)
        ),
        **_compute_compression_metrics(encoded, bands),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts, width: int = 3) -> np.ndarray:
    """Flag words in repeated n-grams. N-gram ids are built word by word to avoid collisions."""
    starts = np.flatnonzero(words.owners[: 1 - width] == words.owners[width - 1 :])
    ngram_ids = words.owners[starts]
    for offset in range(width):
        keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.owners), bool)
    mask[starts[:, None] + np.arange(width)] = True
    return mask


def _compute_compression_metrics(
    texts: list[bytes], bands: CompressionBands
) -> dict[str, np.ndarray | pa.Array]:
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    chunk_size = bands.chunk_bytes
    sizes = np.array([len(text) for text in texts])
    ratios = np.array(
        [len(compress(text)) / len(text) if text else np.nan for text in texts]
    )
    n_chunks = np.where(sizes >= chunk_size, -(-sizes // chunk_size), 0)
    chunks = (
        text[min(start, len(text) - chunk_size) : start + chunk_size]
        for text, n in zip(texts, n_chunks)
        for start in range(0, n * chunk_size, chunk_size)
    )
    chunk_ratios = np.array([len(compress(chunk)) / chunk_size for chunk in chunks])
    text_idx = np.repeat(np.arange(len(texts)), n_chunks)
    (low, high), (chunk_low, chunk_high) = bands.at(sizes), bands.at(chunk_size)
    n_low = np.bincount(text_idx[chunk_ratios < chunk_low], minlength=len(texts))
    n_high = np.bincount(text_idx[chunk_ratios > chunk_high], minlength=len(texts))
    failure_reasons = np.select(
        [ratios < low, ratios > high, n_low + n_high > bands.max_odd_chunks * n_chunks],
        ["repetitive", "incompressible", "chunks"],
        "",
    )
    return {
        "ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_low,
        "n_incompressible_chunks": n_high,
        "compression_fault": pa.array(failure_reasons, mask=failure_reasons == ""),
    }
