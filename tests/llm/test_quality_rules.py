import base64
import random
import re
from collections import Counter

import zstandard

from dimflow.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_prose, words

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return [
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    ]


def generate_noise(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def test_quality_metrics_match_brute_force(frame):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é<", "#", "\n", "\r\n", "\t", " ", "\x1c", "c\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [
        "a b",
        "c a b c",
        generate_prose(0, 49),
        generate_prose(0, 50),
        generate_prose(1, 90_000),
    ]
    results = apply_quality_rules(
        frame(DOCS_SCHEMA, *enumerate(texts), *EDGE_CASE_ROWS)
    ).collect()
    assert len(results) == len(texts) + len(EDGE_CASE_ROWS)
    for row in results:
        assert [row[name] for name in METRIC_COLUMNS] == brute_force_quality_metrics(
            row.text
        )
        assert row.kept == (not row.base_failed and row.compression_fault is None)
        data = (row.text or "").encode()
        assert row.ratio == (
            len(zstandard.compress(data, 3)) / len(data) if data else None
        )


def test_compression_bounds_reject_repetition_and_noise_but_accept_prose(frame):
    # Deliberately corrupted test inputs that the word-level rules do not catch.
    template = " ".join(f"item-number-of-the-list-{i}" for i in range(300))
    cases = [(generate_prose(n, n), None) for n in (60, 300, 3000, 40_000)] + [
        (template, "repetitive"),
        (generate_noise(200), "incompressible"),
        (template + generate_noise(250), "chunks"),
    ]
    for row in apply_quality_rules(
        frame("text string, expected string", *cases)
    ).collect():
        assert not row.base_failed
        assert (row.compression_fault, row.kept) == (row.expected, row.expected is None)
