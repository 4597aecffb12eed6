import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm.top_k import (
    SortedLists,
    find_top_k_pairs,
    quantize,
    resolve_scores,
    top_k,
)
from tests.support import as_multiset, get_executed_plan, rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@settings(max_examples=300)
@given(
    st.integers(1, 70),
    st.integers(1, 5),
    st.integers(1, 9),
    st.sampled_from([1, 3, 500]),
)
def test_top_k_pairs_and_scores_match_brute_force(n, n_dims, k, spread):
    vectors = np.random.default_rng([n, n_dims, k]).integers(
        -spread, spread + 1, (n, n_dims)
    )
    sorted_lists = SortedLists(vectors)
    query_idx, row_idx = find_top_k_pairs(
        sorted_lists, vectors, np.eye(n, dtype=bool), k
    )
    records = list(enumerate(vectors.tolist()))
    expected = {
        (q, i, score) for q, _, i, score in brute_force_top_k(records, records, k)
    }
    assert (
        set(
            zip(
                query_idx,
                row_idx,
                resolve_scores(sorted_lists, vectors[query_idx], row_idx),
            )
        )
        == expected
    )


def test_search_terminates_early_once_top_k_is_determined():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 4))
    vectors[[10, 20]] = [90, -80, 70, 60], [50, -90, 90, 70]
    sorted_lists = SortedLists(vectors)
    _, row_idx = find_top_k_pairs(
        sorted_lists, np.array([[1, -1, 2, 1]]), np.zeros((1, 1000), bool), 2
    )
    assert sorted(row_idx) == [10, 20] and sorted_lists.depth < 100


@pytest.mark.parametrize("spread", [2, 10**5, 10**9])
def test_ranking_is_exact_across_shards_and_blocks(frame, spread):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (120, 3)).tolist()
    candidates = [
        *enumerate(vectors),
        *[(i, vectors[0]) for i in range(200, 260)],
        (-3, [1]),
        (-6, []),
    ]
    queries = [row for row in candidates if row[0] % 3 == 0]
    duplicated_dfs = frame(VECTORS_SCHEMA, *queries * 2), frame(
        VECTORS_SCHEMA, *candidates * 2
    )
    result_df = top_k(*duplicated_dfs, k=7, shard_rows=50, block_rows=25)
    assert rows(result_df) == as_multiset(*brute_force_top_k(queries, candidates, 7))
    assert "Join" not in get_executed_plan(
        result_df
    ) and "WindowGroupLimit" in get_executed_plan(result_df)


def test_returns_all_candidates_when_fewer_than_k(frame):
    vectors_df = frame(VECTORS_SCHEMA, (1, [2]), (2, [-3]))
    assert rows(top_k(vectors_df, vectors_df, 5, shard_rows=1)) == as_multiset(
        (1, 1, 2, -6), (2, 1, 1, -6)
    )
    assert not rows(top_k(vectors_df, frame(VECTORS_SCHEMA), 5)) and not rows(
        top_k(frame(VECTORS_SCHEMA), vectors_df, 5)
    )


def test_quantize_drops_invalid_vectors(frame):
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e30]]
    embeddings = [*enumerate(invalid_vectors), (None, [1.0]), (9, [0.5, -0.01, 0.0])]
    assert quantize(
        frame("vec_id long, embedding array<float>", *embeddings)
    ).collect() == [(9, [32, -1, 0])]
