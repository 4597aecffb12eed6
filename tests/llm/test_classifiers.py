from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm.language_id import (
    FtrlConfig,
    NgramConfig,
    fit_temperature,
    identify_language,
    inverse_document_frequencies,
    train_language_model,
)
from dimflow.llm.quality_classifier import score_quality, train_quality_model
from dimflow.llm.training import SampleLimits, softmax, training_sample
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_prose,
    words,
)
from tests.support import get_executed_plan

LABELS_SCHEMA = "doc_id long, quality int"
LANGUAGES = list(SYLLABLES)


def make_corrupted_text(seed):
    """Generate text with one of three corruption patterns, selected by ``seed``."""
    clean_words = words(generate_prose(seed, 60))
    corruptions = [
        "{}### ".format,
        lambda word: f"{word.upper()}!! ",
        lambda word: f"{word} " * 9,
    ]
    return "".join(map(corruptions[seed % 3], clean_words))


def make_labelled_docs(doc_ids):
    return [
        (i, generate_prose(i, 60) if i % 4 else make_corrupted_text(i), int(i % 4 > 0))
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def quality_model(frame):
    examples_df = frame(f"{DOCS_SCHEMA}, quality int", *make_labelled_docs(range(200)))
    edge_case_labels_df = frame(
        LABELS_SCHEMA,
        (1, 1),
        (2, None),
        (None, 0),
        (5, 7),
        (777, 0),
        (900, 0),
        (901, 1),
    )
    docs = examples_df.drop("quality").union(frame(DOCS_SCHEMA, *EDGE_CASE_ROWS))
    return train_quality_model(
        docs, examples_df.drop("text").union(edge_case_labels_df), steps=3000
    )


@pytest.fixture(scope="module")
def language_model(frame):
    examples = [
        (i, generate_prose(i, 40, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(150)
    ]
    edge_cases = [(*row, "aa") for row in EDGE_CASE_ROWS] + [(999, "unlabelled", None)]
    return train_language_model(
        frame(f"{DOCS_SCHEMA}, lang string", *examples, *edge_cases)
    )


def test_quality_model_classifies_held_out_texts(frame, quality_model):
    held_out_rows = [
        *make_labelled_docs(range(1000, 1100)),
        (2001, generate_prose(1, 80_000), 1),
    ]
    scored_df = score_quality(
        frame(f"{DOCS_SCHEMA}, quality int", *held_out_rows), quality_model
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert all(row.predicted == row.quality for row in scored_df.collect())


def test_quality_score_depends_only_on_text(frame, quality_model):
    docs = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS)
    single_partition_rows = score_quality(docs.coalesce(1), quality_model).collect()
    scores = {
        row.text: row.score for row in score_quality(docs, quality_model).collect()
    }
    assert (
        len(single_partition_rows) == len(EDGE_CASE_ROWS) and scores[None] == scores[""]
    )
    assert all(0 <= row.score == scores[row.text] <= 1 for row in single_partition_rows)
    assert all(row.predicted == (row.score >= 0.3) for row in single_partition_rows)


def test_quality_score_is_neutral_without_labels(frame):
    docs = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS)
    scored_df = score_quality(docs, train_quality_model(docs, frame(LABELS_SCHEMA)))
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(0.5, 1)}


def test_language_model_classifies_held_out_texts(frame, language_model):
    held_out_rows = [
        (i, generate_prose(i, 8, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(1000, 1090)
    ]
    held_out_rows += [(1, generate_prose(1, 80_000, "cc").upper(), "cc")]
    predictions_df = identify_language(
        frame(f"{DOCS_SCHEMA}, lang string", *held_out_rows), language_model
    )
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert all(
        row.lang_pred == row.lang and 1 / 3 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_language_is_undetermined_for_texts_without_letters(frame, language_model):
    docs = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS, (1, "12 + 3 = ½ \U0001f600"), (2, "漢"))
    for row in identify_language(docs, language_model).collect():
        if row.text is None or row.doc_id in (1, 901, 902):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in LANGUAGES


def test_language_model_handles_zero_or_one_class(frame):
    docs = frame(
        f"{DOCS_SCHEMA}, lang string", (1, "some words", None), (2, "more words", "aa")
    )
    for train_df, expected in [
        (docs.filter("doc_id = 1"), ("und", 0)),
        (docs, ("aa", 1)),
    ]:
        predictions_df = identify_language(docs, train_language_model(train_df))
        assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
            expected
        }


def test_idf_is_computed_over_all_documents(frame):
    texts = [generate_prose(i, 20) for i in range(50)] + ["", None]
    ngrams = NgramConfig(bits=10)
    doc_frequencies = Counter(
        b for text in texts for b in ngrams.counts([text or ""]).buckets.tolist()
    )
    expected = [
        1 + np.log(53 / (1 + doc_frequencies[bucket])) for bucket in range(1024)
    ]
    actual = inverse_document_frequencies(frame(DOCS_SCHEMA, *enumerate(texts)), ngrams)
    assert actual == pytest.approx(expected)


def test_l1_penalty_zeroes_uninformative_features():
    targets = np.arange(200) % 2
    rows = [(np.array([target, 2]), np.ones(2, np.float32)) for target in targets]
    weights = FtrlConfig(l1=1.0).fit(rows, targets, (3, 2))
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[2].any()


def test_fit_temperature_recovers_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4000, 3))
    targets = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_training_sample_is_bounded_deterministic_and_keeps_rare_labels(frame):
    labelled_rows = [
        (i, f"text {i:05}", "rare" if i < 4 else "common") for i in range(3000)
    ]
    docs = frame(f"{DOCS_SCHEMA}, lang string", *labelled_rows)
    label = F.col("lang")
    texts, labels = training_sample(docs, label, SampleLimits(max_rows=100), seed=1)
    assert 90 <= len(texts) <= 100 and labels.count("rare") == 4
    resampled_texts, _ = training_sample(
        docs.repartition(3), label, SampleLimits(100, max_bytes=205), seed=1
    )
    assert resampled_texts.to_pylist() == texts.to_pylist()[:20]
