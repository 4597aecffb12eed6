"""Tests for joins, running aggregates, sketches and sampling on skewed data."""

from functools import partial
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimflow import DimensionSpec
from dimflow.functions.rows import row_distribution_hash
from dimflow.operators import joins, sketches
from dimflow.operators.profiling import profile_partition_skew, find_recurring_hot_keys
from dimflow.operators.running import (
    with_running_aggregates,
    integer_blocks,
    max_preceding,
    sum_preceding,
    sum_overall,
)
from dimflow.operators.sampling import skew_preserving_sample
from dimflow.operators.temporal import join_point_in_time, build_timeline
from dimflow.session import materialize, session_settings
from tests.support import OPEN_END_DATE, find_file_scans, jan, get_executed_plan, rows

JOIN_KEYS = ["key"]
JOIN_STRATEGIES = {
    "adaptive": joins.adaptive_join,
    "outgrown_broadcast": partial(joins.broadcast_join, limit_bytes=100),
    "shuffle": joins.shuffle_join,
    "salted": joins.salted_join,
    "hot_key": joins.hot_key_join,
}


@pytest.fixture(scope="module")
def fact(spark):
    """Return skewed facts: a third are exact duplicates with key 1, and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 1 WHEN id % 8 > 2 THEN id % 500 END")
    amount = F.expr("if(id % 3 = 0, 0, id)")
    return materialize(
        spark.range(6000).select(key.alias("key"), amount.alias("amount"))
    )


@pytest.fixture(scope="module")
def dim(frame):
    members = [(key, f"member {key}") for key in [None, 2, *range(400), 9999]]
    return materialize(frame("key bigint, name string", *members))


def largest_task_share(df):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(df.sparkSession, settings):
        row_counts = rows(df.select(F.spark_partition_id(), F.isnull(df.columns[-1])))
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_adaptive_join_scans_fact_table_only_twice(fact, dim, nothing_is_small, how):
    joined = joins.adaptive_join(fact, dim, JOIN_KEYS, how)
    joined.collect()
    assert len([scan for scan in find_file_scans(joined) if "name#" not in scan]) == 2


@pytest.mark.parametrize("how", joins.SALTABLE_JOINS)
@pytest.mark.parametrize("join", JOIN_STRATEGIES.values(), ids=JOIN_STRATEGIES)
def test_join_strategies_match_plain_join(fact, dim, nothing_is_small, join, how):
    assert rows(join(fact, dim, JOIN_KEYS, how).drop("n_salts")) == rows(
        fact.join(dim, JOIN_KEYS, how)
    )


@pytest.mark.parametrize("n_salts", [1, 7])
def test_salt_count_does_not_change_join_result(fact, dim, n_salts):
    salted = joins.salted_join(fact, dim, JOIN_KEYS, "left", n_salts)
    assert rows(salted) == rows(fact.join(dim, JOIN_KEYS, "left"))


@pytest.mark.parametrize("join", JOIN_STRATEGIES.values(), ids=JOIN_STRATEGIES)
def test_join_strategies_avoid_hot_key_and_null_key_skew(
    fact, dim, nothing_is_small, join
):
    assert largest_task_share(fact.join(dim, JOIN_KEYS, "left")) > 0.33
    assert largest_task_share(join(fact, dim, JOIN_KEYS, "left")) < 0.12


def test_point_in_time_join_avoids_hot_key_skew(fact, dim, nothing_is_small):
    dated_fact = fact.withColumn("day", F.lit(jan(5)))
    history = dim.withColumns(
        {"effective_from": F.lit(jan(1)), "effective_to": F.lit(OPEN_END_DATE)}
    )
    joined = join_point_in_time(
        dated_fact, history, DimensionSpec(JOIN_KEYS, ["name"]), "day", ["name"]
    )
    assert largest_task_share(joined) < 0.12


def test_build_timeline_distributes_history_across_partitions(dim):
    history = dim.withColumns(
        {"effective_from": F.lit(jan(1)), "effective_to": F.lit(OPEN_END_DATE)}
    )
    with session_settings(
        dim.sparkSession, {"spark.sql.files.maxPartitionBytes": "512"}
    ):
        timeline = build_timeline(history, DimensionSpec(JOIN_KEYS, ["name"]), ["name"])
        partition_sizes = rows(timeline.select(F.spark_partition_id()))
    assert partition_sizes.total() == 401
    assert max(partition_sizes.values()) < 100


@pytest.mark.parametrize("join", JOIN_STRATEGIES.values(), ids=JOIN_STRATEGIES)
def test_join_strategies_reject_full_outer_join(fact, dim, join):
    with pytest.raises(ValueError, match="how must be"):
        join(fact, dim, JOIN_KEYS, "full")


def test_row_distribution_hash_is_stable_across_partitioning(spark, fact):
    def collect_hashed_rows(df):
        return rows(df.select("*", row_distribution_hash(df)))

    baseline = collect_hashed_rows(fact)
    with session_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        assert collect_hashed_rows(fact) == baseline
    assert collect_hashed_rows(fact.distinct().repartition(3)) == collect_hashed_rows(
        fact.distinct().orderBy("amount")
    )


def test_broadcast_join_falls_back_to_sort_merge_above_size_limit(fact, dim):
    broadcast = joins.broadcast_join(fact, dim, JOIN_KEYS)
    assert "hashpartitioning" not in get_executed_plan(broadcast)
    assert rows(broadcast) == rows(fact.join(dim, JOIN_KEYS, "left"))
    assert "SortMergeJoin" in get_executed_plan(
        joins.broadcast_join(fact, dim, JOIN_KEYS, limit_bytes=100)
    )
    assert "SortMergeJoin" in get_executed_plan(
        joins.shuffle_join(fact, dim, JOIN_KEYS)
    )


def test_partition_profile_detects_key_skew(fact):
    profile = profile_partition_skew(fact.dropna().repartition(32, "key"), JOIN_KEYS)
    assert rows(
        profile.filter("diagnosis <> 'even'").select("top_key", "diagnosis")
    ) == {(1, "key_skew"): 1}


def test_recurring_hot_keys_applies_daily_top_n_before_shuffle(fact):
    dated_fact = fact.withColumn("day", F.date_from_unix_date("amount"))
    assert "row_number(), 20, Partial" in get_executed_plan(
        find_recurring_hot_keys(dated_fact, JOIN_KEYS, "day")
    )


@given(
    st.dictionaries(
        st.tuples(st.sampled_from([None, "a"]), st.integers(-(2**63), 2**63 - 1)),
        st.integers(-9, 9),
        min_size=50,
    )
)
def test_running_aggregates_match_reference_implementation(frame, values):
    records = sorted(
        [(*row_key, n) for row_key, n in values.items()],
        key=lambda r: (str(r[0]), r[1]),
    )
    expected = set()
    for _, group in groupby(records, key=lambda record: record[0]):
        group, running_sum, previous = list(group), 0, None
        for key, position, n in group:
            expected.add(
                (
                    key,
                    position,
                    n,
                    running_sum,
                    previous,
                    sum(record[2] for record in group),
                )
            )
            running_sum, previous = running_sum + n, position
    result = with_running_aggregates(
        frame("key string, at bigint, n int", *records),
        JOIN_KEYS,
        integer_blocks("at"),
        ["at"],
        before=sum_preceding(F.col("n")),
        previous=max_preceding(F.col("at")),
        overall=sum_overall(F.col("n")),
    )
    assert rows(result) == dict.fromkeys(expected, 1)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    n_rows, base = 1_000_000, 2**62
    key = (
        F.expr("CASE WHEN id >= 990000 THEN -1 WHEN id % 210 = 0 THEN -2 ELSE id END")
        + base
    )
    df = spark.range(n_rows).select(key.alias("key"), F.lit(jan(1)).alias("day"))
    [(hot_key, estimate)] = sketches.approx_hot_keys(df, "key").collect()
    assert hot_key == base - 1 and abs(estimate - 10_000) <= 2_500
    for row in sketches.approx_key_cardinality(df, "key", "day").collect():
        assert row.estimated_keys == pytest.approx(985_287, rel=0.05)
    [(_, median_key)] = sketches.balanced_key_ranges(df, "key", 2).collect()
    assert df.filter(F.col("key") == median_key).count() == 1
    assert df.filter(F.col("key") < median_key).count() == pytest.approx(
        n_rows / 2, abs=5_000
    )


def test_sketches_return_no_rows_for_all_null_column(frame):
    df = frame("key bigint", (None,))
    assert sketches.approx_hot_keys(df, "key").collect() == []
    assert sketches.balanced_key_ranges(df, "key", 4).collect() == []


def test_sample_is_order_independent_and_unbiased(spark):
    df = spark.range(20_000).select((F.col("id") % 4000).alias("key"), "id")
    take_sample = partial(
        skew_preserving_sample, keys=JOIN_KEYS, identity=["id"], one_in=10
    )
    sample = rows(take_sample(df))
    assert sample == rows(take_sample(df.union(df).orderBy(F.desc("id"))))
    assert sample.total() == 2000
    assert sum(row_id for _, row_id in sample) / 2000 == pytest.approx(10_000, rel=0.05)
