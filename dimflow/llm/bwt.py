"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). It
derives longest common prefix (LCP) lengths from the passes and skips resolved rows as in Egidi and
Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). Those algorithms advance
one symbol per pass; this one uses prefix doubling, so a depth of 400 takes ten passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from dimflow.llm.arrays import lengths_to_offsets, run_starts

END_MARKER = 0


class Interleave(NamedTuple):
    """The merged suffix order of several shards, sorted by prefix up to a maximum depth.

    ``rows`` maps each merged position to a row of the concatenated shard BWTs.
    ``common`` holds each suffix's LCP length with its predecessor, capped at the maximum depth
    and otherwise rounded down to the depth of a pass (0, 1, 2, 4, ...).
    """

    rows: np.ndarray
    common: np.ndarray


def to_terminated_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each byte as its value plus one and append ``END_MARKER`` to every string."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END_MARKER)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard."""
    bits = (len(symbols) + 256).bit_length()
    ranks_per_key = 63 // bits - 1
    if ranks_per_key < 2:
        raise ValueError("a shard holds at most two million symbols")
    rank = _with_unique_end_markers(symbols)
    suffix_array = np.arange(len(symbols))
    tied_rows = np.arange(len(symbols))
    depth = 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        key = rank[suffixes]
        for step in range(1, ranks_per_key):
            key = key << bits | rank.take(suffixes + step * depth, mode="clip")
        key = np.sort(key << bits | suffixes)
        suffixes = key & (1 << bits) - 1
        is_block_start = run_starts(key >> bits)
        suffix_array[tied_rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_block_start)
        tied_rows = tied_rows.compress(_is_non_singleton(is_block_start))
        depth *= ranks_per_key
    return symbols[suffix_array - 1], suffix_array


def merge(transforms: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave shards until their suffixes are sorted by their first ``depth`` symbols.

    Reads only the BWTs, not the original strings. Each pass splits blocks of suffixes that share
    a prefix by the rank of the suffix following that prefix. Shards are already sorted, so a pass
    only merges one run per shard. Singleton blocks are skipped in later passes.
    """
    last_column = np.concatenate(transforms)
    n = len(last_column)
    shard_offsets = lengths_to_offsets([len(shard) for shard in transforms])
    # Invert the last-to-first (LF) mapping to map each suffix to the next shorter one.
    successor = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(shard_offsets, transforms)
        ]
    )
    key = _with_unique_end_markers(last_column[successor])

    result = Interleave(np.empty(n, np.int64), np.zeros(n, np.int32))
    rank = np.empty(n, np.int64)
    rows = positions = final_successor = np.arange(n)
    final_step = depth - (1 << depth.bit_length() - 1)
    prefix_len = 1
    while True:
        # The stable sort detects each shard's sorted run, so it only has to merge them.
        sort_order = np.argsort(key, kind="stable")
        merged_rows = rows[sort_order]
        is_block_start = run_starts(key[sort_order])
        result.rows[positions] = merged_rows
        result.common[positions.compress(~is_block_start)] = prefix_len
        if prefix_len == depth or is_block_start.all():
            return result
        rank[merged_rows] = np.maximum.accumulate(positions * is_block_start)
        is_tied_position = _is_non_singleton(is_block_start)
        is_tied_row = np.empty(len(rows), bool)
        is_tied_row[sort_order] = is_tied_position
        rows = rows.compress(is_tied_row)
        positions = positions.compress(is_tied_position)
        if 2 * prefix_len > depth:
            key = rank[rows] * n + rank[final_successor[rows]]
            prefix_len = depth
            continue
        key = rank[rows] * n + rank[successor[rows]]
        if final_step & prefix_len:
            final_successor = successor[final_successor]
        successor = successor[successor]
        prefix_len = 2 * prefix_len


def _with_unique_end_markers(symbols: np.ndarray) -> np.ndarray:
    """Rank end markers sequentially, below all other symbols, so no match spans two strings."""
    end_positions = np.flatnonzero(symbols == END_MARKER)
    ranks = symbols.astype(np.int64) + (len(end_positions) - 1)
    ranks[end_positions] = np.arange(len(end_positions))
    return ranks


def _is_non_singleton(is_block_start: np.ndarray) -> np.ndarray:
    return ~(is_block_start & np.append(is_block_start[1:], True))
