from collections import Counter

import pytest

import corpus_pipeline
from dimflow.llm.frames import stage
from dimflow.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, write_corpus


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean_docs = [(i, generate_prose(i, 120)) for i in range(60)]
    # The spam and the credential are synthetic test data.
    spam_docs = [
        (i, generate_prose(i, 120).replace(" ", "$$$ ")) for i in range(100, 120)
    ]
    duplicates = [
        (200, clean_docs[0][1]),
        (201, clean_docs[1][1] + "more"),
        clean_docs[2],
    ]
    doc_with_secret = (300, generate_prose(300, 120) + "password: not-a-real-one")
    labels = [(i, 1) for i, _ in clean_docs[:40]] + [(i, 0) for i, _ in spam_docs[:12]]
    data_dir = write_corpus(
        tmp_path,
        [*clean_docs, *spam_docs, *duplicates, doc_with_secret, *EDGE_CASE_ROWS],
        labels,
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == read_table(spark, data_dir, "documents").columns
        docs_df = stage(apply_stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.filter("doc_id BETWEEN 0 AND 300").collect())
    classified, deduplicated, redacted, mixed, packed = (
        Counter(r.doc_id for r in s) for s in stage_outputs
    )
    assert classified == Counter(
        i for i, _ in [*clean_docs, *duplicates, doc_with_secret]
    )
    assert (
        deduplicated
        == redacted
        == Counter(i for i, _ in [*clean_docs, doc_with_secret])
    )
    assert {row[:2] for row in stage_outputs[2]} == {
        *clean_docs,
        (300, generate_prose(300, 120) + "[REDACTED]"),
    }
    assert all(row.n_chars == len(row.text) for row in stage_outputs[2])
    assert (
        mixed == packed
        and set(mixed.values()) == {1, 2}
        and mixed.keys() < redacted.keys()
    )
    assert mixed.total() == pytest.approx(1.5 * redacted.total(), abs=3)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
