from collections import Counter

import pytest

from dimflow.llm.mixing import (
    assign_copies,
    cyclic_weights,
    compute_document_sizes,
    plan_mix,
    repeat_documents,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, words
from tests.support import as_multiset, get_executed_plan, rows

SOURCE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def brute_force_targets(sizes, weights, budget_ratio, max_epochs):
    targets, remaining_budget = {}, budget_ratio * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in uncapped_sources)
        capped_targets = {
            s: max_epochs * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in uncapped_sources
        }
        remaining_budget -= sum(capped_targets.values())
    return targets


@pytest.fixture(scope="module")
def docs(frame):
    sources = ["hot"] * 9 + ["Zed", "Zed", "abc", "abcd", "é", "\U0001f600", "～", None]
    base_rows = [
        (i, "word " * (i * 7 % 23), sources[i % len(sources)]) for i in range(800)
    ]
    return frame(
        SOURCE_DOCS_SCHEMA,
        *base_rows,
        *[(*row, "odd") for row in EDGE_CASE_ROWS],
        (999, None, ""),
    )


def test_sources_reach_water_filling_targets(docs, nothing_is_small):
    source_sizes = Counter()
    for row in docs.collect():
        source_sizes[row.source] += len(words(row.text))
    sorted_sources = [
        *sorted(filter(lambda source: source is not None, source_sizes)),
        None,
    ]
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = brute_force_targets(source_sizes, weights, 1.5, 2)

    sizes_df = compute_document_sizes(docs)
    assert dict(cyclic_weights(sizes_df, (5, 2, 1)).collect()) == weights
    plan = plan_mix(sizes_df, cyclic_weights(sizes_df, (5, 2, 1)), 1.5)
    sampled_sizes = Counter()
    for row in assign_copies(sizes_df, plan).collect():
        assert row.source_size == source_sizes[row.source] and 0 <= row.copies <= 2
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 22 / 2
        for source in source_sizes
    )


def test_mix_depends_on_seed_not_partitioning(frame, docs):
    def build_mix(df, seed):
        weights_df = frame(WEIGHTS_SCHEMA, ("hot", 3.0), (None, 1.0))
        return repeat_documents(
            df, plan_mix(compute_document_sizes(df), weights_df, 0.5, seed=seed)
        )

    baseline_df = build_mix(docs, 1)
    assert baseline_df.columns == docs.columns and "Python" not in get_executed_plan(
        baseline_df
    )
    assert (
        rows(baseline_df)
        == rows(build_mix(docs.repartition(5), 1))
        != rows(build_mix(docs, 2))
    )
    assert {source for _, _, source in rows(baseline_df)} == {"hot", None}


def test_oversized_budget_caps_every_source_at_max_epochs(frame):
    docs = frame(SOURCE_DOCS_SCHEMA, (1, "a b", "x"), (2, "c", "y"))
    plan = plan_mix(
        compute_document_sizes(docs), cyclic_weights(docs, [1]), 10, max_epochs=3
    )
    assert rows(repeat_documents(docs, plan)) == as_multiset(
        *[(1, "a b", "x"), (2, "c", "y")] * 3
    )
