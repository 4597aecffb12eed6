"""An inverted trigram index, and translation of regular expressions into Boolean trigram queries.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are extracted from
UTF-8 bytes with A-Z lowercased, so one index serves case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dimflow.llm.arrays import flatten_to_bytes, run_starts

# Subpatterns matching more strings than this fall back to a broader query, so no match is lost.
_MAX_EXACT_STRINGS = 16
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset


MATCH_ALL = Query(True, frozenset())


class TrigramIndex:
    """Inverted index from each trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.uint32)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
        trigrams = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
        entries = (trigrams.astype(np.int64) << 32 | text_idx[2:])[
            text_idx[:-2] == text_idx[2:]
        ]
        entries.sort()
        self._entries = entries.compress(run_starts(entries))
        self._n_texts = len(texts)

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the indices of the texts that contain ``trigram``."""
        base = int.from_bytes(trigram, "big") << 32
        start, end = self._entries.searchsorted([base, base + self._n_texts])
        return self._entries[start:end] - base

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``; an empty AND matches all."""
        if isinstance(query, bytes):
            return self.postings(query)
        if not query.needs_all:
            return reduce(np.union1d, map(self.candidates, query.terms))
        matches = np.arange(self._n_texts)
        for term in query.terms:
            if len(matches):
                matches = np.intersect1d(
                    matches, self.candidates(term), assume_unique=True
                )
        return matches


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of ``pattern`` in ASCII mode."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build a query requiring the trigrams of each run of nodes whose matches can be enumerated."""
    clauses, run_strings = [], {b""}
    for node in nodes:
        node_strings = _exact_strings(*node)
        extended = _concat_string_sets(run_strings, node_strings)
        if extended is None:
            clauses += [
                _exact_strings_query(run_strings),
                MATCH_ALL if node_strings else _inner_query(*node),
            ]
        run_strings = extended or node_strings or {b""}
    return _all_of([*clauses, _exact_strings_query(run_strings)])


def _inner_query(opcode, value) -> Query:
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _sequence_query(value[3])
    if opcode is syntax.BRANCH:
        return _any_of([_sequence_query(branch) for branch in value[1]])
    if opcode in _REPEAT_OPCODES:
        return _sequence_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _exact_strings(opcode, value) -> set[bytes] | None:
    """Return all case-folded strings a node can match, or None if too many or unknown."""
    if opcode is syntax.LITERAL:
        return {chr(value).encode("utf-8", "surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        return _union_string_sets(
            [_exact_strings(syntax.LITERAL, c) for c in range(value[0], value[1] + 1)]
        )
    if opcode is syntax.IN:
        return _union_string_sets([_exact_strings(*member) for member in value])
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _sequence_exact_strings(value[3])
    if opcode is syntax.BRANCH:
        return _union_string_sets(
            [_sequence_exact_strings(branch) for branch in value[1]]
        )
    if opcode in _REPEAT_OPCODES and value[1] <= 3:
        min_count, max_count, body = value
        return _union_string_sets(
            [
                _sequence_exact_strings(list(body) * n)
                for n in range(min_count, max_count + 1)
            ]
        )
    return None


def _sequence_exact_strings(nodes: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_string_sets, (_exact_strings(*node) for node in nodes), {b""})


def _concat_string_sets(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(string_sets: list[set[bytes] | None]) -> set[bytes] | None:
    if None in string_sets:
        return None
    merged = set().union(*string_sets)
    return merged if len(merged) <= _MAX_EXACT_STRINGS else None


def _exact_strings_query(strings: set[bytes]) -> Query:
    return _any_of(
        [
            Query(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
            for s in strings
        ]
    )


def _any_of(clauses: list[Query]) -> Query:
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return clauses[0] if len(clauses) == 1 else Query(False, frozenset(clauses))


def _all_of(clauses: list[Query]) -> Query:
    return Query(
        True, frozenset().union(*(c.terms if c.needs_all else {c} for c in clauses))
    )
