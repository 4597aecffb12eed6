"""Operators accept extra input columns, even if they collide with output or internal columns."""

import pytest
from pyspark.sql import functions as F

from dimflow.llm.language_id import identify_language, train_language_model
from dimflow.llm.mixing import (
    cyclic_weights,
    compute_document_sizes,
    plan_mix,
    repeat_documents,
)
from dimflow.llm.near_duplicates import drop_near_duplicates
from dimflow.llm.packing import pack_sequences
from dimflow.llm.quality_classifier import score_quality, train_quality_model
from dimflow.llm.quality_rules import apply_quality_rules
from dimflow.llm.repeats import remove_repeats
from dimflow.llm.secret_scan import find_secrets
from dimflow.llm.tokenizing import count_tokens
from tests.llm.corpus import CLASHING_NAMES, DOCS_SCHEMA


def classify(docs):
    return score_quality(docs, train_quality_model(docs, docs, steps=10))


def identify(docs):
    return identify_language(docs, train_language_model(docs))


def mix(docs):
    return repeat_documents(
        docs, plan_mix(compute_document_sizes(docs), cyclic_weights(docs, [1]))
    )


@pytest.fixture(scope="module")
def docs(frame):
    df = frame(
        f"{DOCS_SCHEMA}, lang string, source string, quality int",
        (1, "two words", "aa", "x", 1),
    )
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (remove_repeats, {"spans"}),
        (find_secrets, {"secrets"}),
        (classify, {"SCORE", "predicted"}),
        (identify, {"SCORE"}),
        (mix, set()),
        (drop_near_duplicates, set()),
        (apply_quality_rules, {"kept", "n_words"}),
    ],
)
def test_extra_columns_pass_through_unless_overwritten_by_output(
    docs, operator, replaced
):
    result = operator(docs)
    (row,) = result.collect()
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert {name for name in result.columns if row[name] == "mine"} == {
        *CLASHING_NAMES
    } - replaced


def test_packing_uses_computed_token_counts(docs):
    assert [
        row.piece_tokens for row in pack_sequences(count_tokens(docs)).collect()
    ] == [3]
