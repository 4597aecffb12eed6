"""Vectorised views of a batch of texts: bytes, words, n-grams and their hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order, with each word's text index and ``vocabulary`` index."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        data, offsets = flatten_to_bytes(self.vocabulary)
        positions = concat_aranges(np.diff(offsets)).astype(np.uint64)
        return mix_hash64(
            np.add.reduceat(mix_hash64(positions << 8 | data), offsets[:-1])
        )[self.codes]


class HashedFeatures(NamedTuple):
    """The text index and hash bucket of each feature occurrence."""

    owners: np.ndarray
    buckets: np.ndarray


class SparseRows(NamedTuple):
    """CSR matrix: text ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the buckets and values of each text."""
        return (
            (self.buckets[a:b], self.values[a:b]) for a, b in pairwise(self.offsets)
        )


def record(**fields: Sequence | np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def as_binary(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [data.decode("utf-8", "replace") for data in as_binary(texts).to_pylist()]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = as_binary(texts)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data = texts.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64, 1, texts.offset * 8)[0]
    return np.frombuffer(data, np.uint8, offsets[-1], start_offset), offsets


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``values``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def enable_memory_reuse() -> None:
    """Make temporary arrays reuse memory, avoiding new page faults for every slice.

    After freeing a large block, glibc stops returning blocks up to that size to the OS.
    """
    np.empty(24 << 20, np.uint8)


def slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of at most ``max_bytes``, not counting the last text in each range."""
    enable_memory_reuse()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes))
    return pairwise([*starts.tolist(), len(texts)])


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over the slices of ``texts`` defined by :func:`slice_bounds`."""
    return (texts[start:end] for start, end in slice_bounds(texts, max_bytes))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``0, 1, ..., length - 1`` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, giving 0 for empty ones. ``offsets`` must span all of ``values``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixing function."""
    values = values + GOLDEN_RATIO
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return TokenizedTexts(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def character_ngrams(
    texts: list[str], orders: Sequence[int], bits: int
) -> Iterator[HashedFeatures]:
    """Hash the n-grams of each order into ``2 ** bits`` buckets, space-padding non-empty texts."""
    padded = [f" {text} " if text else "" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[order - 1 :]) * np.uint32(
            0x9E3779B1
        )
        if order in orders:
            within_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
            yield HashedFeatures(
                text_indices[order - 1 :][within_text], hashes[within_text] >> 32 - bits
            )


def count_features(
    features: Iterable[HashedFeatures], n_texts: int, bits: int
) -> SparseRows:
    """Count feature occurrences per text and hash bucket."""
    dtype = np.uint32 if n_texts << bits < 1 << 32 else np.uint64
    keys = np.concatenate(
        [f.owners.astype(dtype) << bits | f.buckets for f in features]
    )
    keys.sort()
    starts = np.flatnonzero(run_starts(keys))
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    keys = keys[starts]
    offsets = np.searchsorted(keys, np.arange(n_texts + 1, dtype=dtype) << bits)
    return SparseRows(offsets, (keys & (1 << bits) - 1).astype(np.int32), counts)


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def outside(text: Sequence, ranges: Sequence[tuple[int, int]]) -> list:
    """Return the segments of ``text`` before, between and after the sorted, disjoint ranges."""
    bounds = [0, *(bound for span in ranges for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
