"""Shingle sets, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014) flips one bit per MinHash sample. Samples shared by two texts cancel out in the XOR
of their sketches, so the remaining bits reflect only their differences. The estimate gets more
precise as similarity increases, and the sketch is an eighth of the size of the samples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dimflow.llm.arrays import GOLDEN_RATIO, record, run_starts, mix_hash64, split_words

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)

_SAMPLE_BATCH_SIZE = 512
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash signature generator with configurable shingle length, LSH banding and sketch size.

    Texts with Jaccard similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``.
    With the defaults, that is about one in a million at 0.75 and two in a billion at 0.8.
    """

    shingle_words: int = 5
    bands: int = 50
    rows: int = 5
    sketch_words: int = 16
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lower-casing.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        n_words = len(words.owners)
        pad_width = self.shingle_words - 1
        hashes = np.pad(words.hashes(), (0, pad_width))
        doc_indices = np.pad(words.owners, (0, pad_width), constant_values=-1)
        shingles = np.zeros(n_words, np.uint64)
        for i in range(self.shingle_words):
            same_doc = doc_indices[i : i + n_words] == words.owners
            shingles = (shingles ^ shingles >> 29) * GOLDEN_RATIO + hashes[
                i : i + n_words
            ] * same_doc
        is_shingle_start = same_doc | run_starts(words.owners)
        split_points = np.searchsorted(
            words.owners[is_shingle_start], np.arange(1, len(texts))
        )
        sorted_shingles = map(
            np.sort, np.split(mix_hash64(shingles[is_shingle_start]), split_points)
        )
        return [
            doc_shingles.compress(run_starts(doc_shingles))
            for doc_shingles in sorted_shingles
        ]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SIGNATURE_SCHEMA`` struct for each text.

        Identical shingle sets have the same digest, and empty sets have a null digest.
        """
        sets = self.shingle_sets(texts)
        salts = np.arange(self.bands * self.rows, dtype=np.uint64) << 32
        multipliers = mix_hash64(salts + np.uint64(self.seed)).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(sets), len(salts)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SAMPLE_BATCH_SIZE):
                batch = (
                    shingles[start : start + _SAMPLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(
                    row, np.multiply.outer(multipliers, batch).min(axis=1), out=row
                )

        samples = mix_hash64(min_hashes + salts)
        bands = samples.reshape(len(sets), self.bands, self.rows).sum(axis=2)
        n_bits = 64 * self.sketch_words
        bit_indices = (samples >> 32).astype(np.int64) % n_bits + n_bits * np.arange(
            len(sets)
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(sets) * n_bits).astype(
                np.uint8
            )
            & 1
        )
        digests = [
            xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            for hashes in sets
        ]
        return record(
            n_shingles=[len(hashes) for hashes in sets],
            digest=pa.array(digests, pa.binary()),
            bands=_to_list_array(bands, len(sets)),
            sketch=_to_list_array(np.packbits(parity), len(sets)),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between odd sketches."""
        n_bits = 64 * self.sketch_words
        n_samples = self.bands * self.rows
        distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
        return 1 + n_bits / (4 * n_samples) * np.log(
            np.maximum(1 - 2 * distance / n_bits, 1 / n_bits)
        )

    def least_estimate(self, similarity: float) -> float:
        """Return a lower confidence bound on the estimate for a given true ``similarity``.

        About one in a million pairs with that similarity falls below the bound.
        """
        n_bits = 64 * self.sketch_words
        n_samples = self.bands * self.rows
        load = 8 * n_samples * (1 - similarity) / n_bits
        sampling_var = similarity * (1 - similarity) / n_samples
        sketch_var = n_bits * (math.expm1(load) - load) / (4 * n_samples) ** 2
        return (
            similarity
            - _STANDARD_ERRORS * math.sqrt(sampling_var + sketch_var)
            - 1 / n_samples
        )


def _to_list_array(values: np.ndarray, n_rows: int) -> pa.Array:
    flat = values.ravel().view(np.int64)
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * (len(flat) // n_rows), flat)
