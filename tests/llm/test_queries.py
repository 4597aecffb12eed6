"""Tests for the built-in corpus queries on sample tables, edge-case rows and empty tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dimflow.llm import queries
from dimflow.llm.tokenizing import DEFAULT_TOKENIZER
from dimflow.queries import expected_sql
from tests.llm import test_packing, test_quality_rules, test_repeats
from tests.llm.corpus import EDGE_CASE_ROWS, words, write_corpus

PER_DOCUMENT_QUERIES = [
    "near_duplicate_components",
    "repeated_substrings",
    "secret_spans",
    "quality_scores",
    "source_mix",
    "predicted_languages",
    "token_file_round_trip",
    "quality_rule_verdicts",
    "packed_sequences",
]
ALL_QUERIES = [*PER_DOCUMENT_QUERIES, "nearest_vectors"]


def submit_all_queries(spark, data_dir):
    """Return a future of each query's rows. Queries run concurrently as each uses little CPU."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).collect(), getattr(queries, name)
            )
            for name in ALL_QUERIES
        }


@pytest.fixture(scope="module")
def sample(spark, small_tables):
    return submit_all_queries(spark, small_tables)


@pytest.fixture(scope="module")
def documents(small_tables):
    return (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def texts(documents):
    return {document["doc_id"]: document["text"] for document in documents}


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for i, t in texts.items()
    }


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def unusual(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), request.param)
    return request.param, submit_all_queries(spark, data_dir)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_edge_case_document(unusual, name):
    records, futures = unusual
    assert Counter(row.doc_id for row in futures[name].result()) == Counter(
        i for i, _ in records
    )


def test_nearest_vectors_excludes_invalid_vectors(unusual):
    records, futures = unusual
    assert futures["nearest_vectors"].result() == (
        [(0, 1, 1, 64 * 32)] if records else []
    )


@pytest.mark.parametrize("name", ["near_duplicate_components", "nearest_vectors"])
def test_query_matches_reference_sql(sample, small_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_tables}/{table}.parquet'"
            )
        expected = connection.sql(expected_sql(getattr(queries, name))).fetchall()
    assert Counter(map(tuple, sample[name].result())) == Counter(expected)


def test_repeated_substrings(sample, texts):
    expected = [
        (
            i,
            len(texts[i].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for i, spans, kept_bytes in test_repeats.brute_force_remove_repeats(
            list(texts.items()), 400
        )
    ]
    assert sorted(sample["repeated_substrings"].result()) == expected


def test_secret_spans(sample, texts):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    for row in sample["secret_spans"].result():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        assert row[1:4] == tuple(
            [rule_index for _, rule_index, _ in spans].count(n) for n in range(3)
        )
        assert row.base_sha256 == sha256(
            ",".join(span_str for *_, span_str in spans).encode()
        )
        assert {span_str for *_, span_str in spans} <= set(row.spans.split(","))


def test_quality_scores(sample, small_tables):
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    scores = {row.doc_id: row for row in sample["quality_scores"].result()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scores.items()
    )
    holdout = [label for label in labels if scores[label["doc_id"]].held_out]
    assert (
        np.mean(
            [scores[label["doc_id"]].predicted == label["quality"] for label in holdout]
        )
        > 0.9
    )


def test_predicted_languages(sample, documents):
    predictions = {row.doc_id: row for row in sample["predicted_languages"].result()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2)
        for i, row in predictions.items()
    )
    holdout = [
        document for document in documents if predictions[document["doc_id"]].held_out
    ]
    assert (
        np.mean([predictions[d["doc_id"]].lang_pred == d["lang"] for d in holdout])
        > 0.95
    )


def test_source_mix(sample, texts):
    results = sample["source_mix"].result()
    sampled_words = Counter()
    max_doc_size = Counter()
    for row in results:
        assert row.size == len(words(texts[row.doc_id])) and row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    targets = {row.source: row.target for row in results}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in results)
    )
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source] / 2
        for source in targets
    )


def test_token_file_round_trip(sample, token_ids):
    offsets = np.cumsum([0, *map(len, token_ids.values())]).tolist()
    assert sorted(sample["token_file_round_trip"].result()) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, (doc_id, ids) in zip(offsets, token_ids.items())
    ]


def test_quality_rule_verdicts(sample, texts):
    for row in sample["quality_rule_verdicts"].result():
        assert list(row[1:7]) == test_quality_rules.brute_force_quality_metrics(
            texts[row.doc_id]
        )


def test_packed_sequences(sample, token_ids):
    lengths = [(doc_id, len(ids)) for doc_id, ids in token_ids.items()]
    capacities = [512, 1024, 2048, 4096, 8192]
    test_packing.assert_valid_packing(
        sample["packed_sequences"].result(), lengths, capacities
    )
