"""Find and redact credentials, using a trigram index to select candidate texts for each rule.

The index is partitioned by document, as in a search engine: a task indexes one batch of its texts
at a time, intersects the posting lists for each rule's trigram query, and verifies the candidates
with the rule's regex. Texts and postings are never shuffled, so a trigram that occurs in every
document does not become a hot key. A rule with no required trigrams is run on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from dimflow.llm.arrays import as_strings, merge_ranges, outside, record
from dimflow.llm.frames import with_text_fields
from dimflow.llm.trigrams import Query, TrigramIndex, trigram_query


@dataclass(frozen=True)
class Rule:
    """A detection rule. Matches need at least ``min_length`` characters in capture group ``group``.

    Patterns are Python regexes in ASCII mode: ``\\w`` and case folding cover ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules, plus the published formats of widely used keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{40,})*)",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    Rule("url_password", r"\b[a-z]{2,12}://[^\s:/@]+:[^\s/@]+@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``secrets``: kind, start and end of each full match, in code points, end exclusive.

    A rule's matches are leftmost and do not overlap each other, but may overlap another rule's.
    They are sorted by start offset, then by rule order. Null and empty texts get an empty list.
    """
    compiled = _compile_rules(rules)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return with_text_fields(
        docs,
        lambda texts: record(
            secrets=pa.array(_scan_texts(texts, compiled), pa.list_(span_type))
        ),
        "secrets array<struct<kind string, start long, end long>>",
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each merged range of matches in ``text`` with ``placeholder``.

    Nulls and texts without matches are unchanged.
    """
    compiled = _compile_rules(rules)

    def redact(texts: pa.Array) -> pa.Array:
        redacted = texts.cast(pa.binary()).to_pylist()
        for row, spans in enumerate(_scan_texts(texts, compiled)):
            if spans:
                text = redacted[row].decode("utf-8", "replace")
                ranges = merge_ranges((start, end) for _, start, end in spans)
                redacted[row] = placeholder.join(outside(text, ranges)).encode()
        return record(text=pa.array(redacted, pa.binary()).view(pa.string()))

    return with_text_fields(docs, redact, "text string")


def _compile_rules(rules: Sequence[Rule]) -> list[tuple[Rule, re.Pattern, Query]]:
    return [
        (r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules
    ]


def _scan_texts(
    texts: pa.Array, rules: list[tuple[Rule, re.Pattern, Query]]
) -> list[list[tuple]]:
    """Index a batch of texts, verify each rule's candidates, and return each text's match spans."""
    index = TrigramIndex(texts)
    strings = as_strings(texts)
    spans_by_text = [[] for _ in strings]
    for rule, regex, query in rules:
        for row in index.candidates(query).tolist():
            spans_by_text[row] += [
                (rule.kind, *match.span())
                for match in regex.finditer(strings[row])
                if len(match[rule.group] or "") >= rule.min_length
            ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]
