import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm.secret_scan import DEFAULT_RULES, find_secrets, redact_secrets
from dimflow.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_prose
from tests.support import as_multiset, get_executed_plan, rows

# All credentials in this module are fake test values.
FAKE_SECRETS = {
    "assign": "PassWord' :  \"not-a-real-one",
    "access": "AKIA" + "X" * 12,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "ftp://nobody:nothing@",
}

regex_atoms = st.sampled_from(r"a b ab Ba é [ab] [^a] [a-c] . \w \b $".split())
regex_patterns = st.recursive(
    regex_atoms,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])
        ),
        st.builds("({}{})".format, st.sampled_from(["?i:", "?=", "?!"]), inner),
    ),
    max_leaves=8,
)


def brute_force_secret_spans(text):
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@settings(max_examples=500)
@given(
    regex_patterns, st.lists(st.text("abABé ", max_size=10), min_size=10, max_size=30)
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    candidates = TrigramIndex(pa.array(texts)).candidates(trigram_query(pattern))
    assert {i for i, t in enumerate(texts) if re.search(pattern, t, re.ASCII)} <= set(
        candidates
    )


def test_trigram_index_intersects_postings_and_respects_document_boundaries():
    index = TrigramIndex(
        pa.array(["APIKEY", "api_key", "api and key", "api", "key", None])
    )
    assert index.candidates(trigram_query("(?i)api_?key")).tolist() == [0, 1]


def test_only_hex_rule_requires_full_scan():
    assert [r.kind for r in DEFAULT_RULES if trigram_query(r.pattern) == MATCH_ALL] == [
        "hex"
    ]


def test_detects_each_secret_kind_with_code_point_offsets(frame):
    texts = [(kind, f"é\U0001f600 {secret} .") for kind, secret in FAKE_SECRETS.items()]
    docs_df = frame("kind string, text string", *texts)
    for row in find_secrets(docs_df).collect():
        assert list(map(tuple, row.secrets)) == [
            (row.kind, 3, 3 + len(FAKE_SECRETS[row.kind]))
        ]


def test_find_secrets_matches_brute_force_without_shuffle(frame):
    # Fake credentials that exercise the boundary conditions of the rules.
    texts = [
        "token=short secret=12345678 toKen=12345678",
        f"api_key={FAKE_SECRETS['hex']} AKIA{'X' * 11} {FAKE_SECRETS['hex'][1:]}",
        generate_prose(1, 70_000) + " ".join(FAKE_SECRETS.values()),
        generate_prose(2, 300),
    ]
    result_df = find_secrets(frame(DOCS_SCHEMA, *enumerate(texts), *EDGE_CASE_ROWS))
    assert "Exchange" not in get_executed_plan(result_df)
    for row in result_df.collect():
        assert list(map(tuple, row.secrets)) == brute_force_secret_spans(row.text)


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(frame):
    # A fake token that matches two rules.
    docs_df = frame(
        DOCS_SCHEMA,
        (1, f"é token={FAKE_SECRETS['hex']}; {FAKE_SECRETS['access']}"),
        *EDGE_CASE_ROWS,
    )
    assert rows(redact_secrets(docs_df)) == as_multiset(
        (1, "é [REDACTED]; [REDACTED]"), *EDGE_CASE_ROWS
    )
