"""Tests for point-in-time queries on histories with overlapping or nested versions and gaps.

Join results are compared with a brute-force reference implementation.
"""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from dimflow import DimensionSpec
from dimflow.operators.temporal import (
    join_point_in_time,
    rank_versions,
    build_timeline,
    valid_at,
)
from dimflow.session import materialize
from tests.support import OPEN_END_DATE, as_multiset, jan, get_executed_plan, rows

DIM_SPEC = DimensionSpec(keys=["id"], tracked=["segment"])
DIM_SCHEMA = "id bigint, effective_from date, effective_to date, segment string"
DAYS = st.integers(2, 20).map(jan)
VERSIONS = st.tuples(
    st.integers(0, 9), DAYS, DAYS | st.just(OPEN_END_DATE), st.sampled_from("ABC")
)
NESTED_VERSIONS = [
    (1, jan(2 + depth), jan(20 - 2 * depth), f"layer {depth}") for depth in range(6)
]


def test_timeline_resumes_enclosing_version_after_nested_version_ends(frame):
    dim_df = frame(
        DIM_SCHEMA, (1, jan(1), OPEN_END_DATE, "outer"), (1, jan(5), jan(9), "inner")
    )
    assert rows(build_timeline(dim_df, DIM_SPEC, ["segment"])) == as_multiset(
        (1, jan(1), jan(4), ("outer",)),
        (1, jan(5), jan(9), ("inner",)),
        (1, jan(10), OPEN_END_DATE, ("outer",)),
    )


@pytest.mark.parametrize("end_style", ["inclusive", "exclusive"])
@example(versions=NESTED_VERSIONS)
@given(versions=st.lists(VERSIONS, min_size=60))
def test_join_matches_facts_to_latest_valid_version(
    frame, nothing_is_small, end_style, versions
):
    def get_expected_segment(key, day):
        valid_versions = [
            (start, end, segment)
            for dim_key, start, end, segment in versions
            if day and dim_key == key and start <= day <= end
            if day < end or end_style == "inclusive"
        ]
        return max(valid_versions)[2] if valid_versions else None

    facts = [
        (key, day)
        for key in [None, *range(11)]
        for day in [None, *map(jan, range(1, 23))]
    ]
    spec = replace(DIM_SPEC, end_style=end_style)
    dim_df = frame(DIM_SCHEMA, *versions)
    joined_df = join_point_in_time(
        frame("id bigint, day date", *facts), dim_df, spec, "day", ["segment"]
    )
    assert rows(joined_df) == Counter(
        (key, day, get_expected_segment(key, day)) for key, day in facts
    )


def test_inner_join_drops_unmatched_facts(frame):
    facts_df = frame(
        "id bigint, day date", (1, jan(1)), (1, jan(2)), (2, jan(2)), (1, None)
    )
    joined_df = join_point_in_time(
        facts_df,
        frame(DIM_SCHEMA, *NESTED_VERSIONS),
        DIM_SPEC,
        "day",
        ["segment"],
        "inner",
    )
    assert rows(joined_df) == as_multiset((1, jan(2), "layer 0"))


def test_date_filter_is_pushed_down_to_scan(frame):
    plan = get_executed_plan(
        valid_at(materialize(frame(DIM_SCHEMA, *NESTED_VERSIONS)), DIM_SPEC, jan(5))
    )
    assert "LessThanOrEqual(effective_from" in plan.partition("PushedFilters")[2]


def test_version_ranks_are_consecutive_with_many_duplicates(frame):
    dim_df = frame(
        DIM_SCHEMA,
        (1, jan(1), jan(4), "old"),
        *[(1, jan(5), OPEN_END_DATE, "new")] * 25_000,
    )
    ranked_rows = sorted(
        rank_versions(dim_df, DIM_SPEC)
        .select("version_rank", "previous_segment")
        .collect()
    )
    assert ranked_rows == list(enumerate(["new"] * 24_999 + ["old", None], start=1))
