"""Validate approximate or loosely specified query results against brute force and error bounds."""

import hashlib
import math
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dimflow.queries import expected_sql
from dimflow.queries.bank import read_table
from dimflow.queries.controls.quality import reconcile_rows
from dimflow.queries.controls.runs import run_duration_model
from dimflow.queries.loads.batch_loads import (
    load_write_amplification,
    scd2_append_only_load,
)
from dimflow.queries.loads.previews import row_fingerprint
from dimflow.queries.skew import profiles
from dimflow.queries.storage.upkeep import rebalanced_write, sized_partitioned_migration
from tests.support import assert_matches_sql, rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetch_rows(tables, sql):
    return run_sql(tables, sql)[1]


def assert_rank(sorted_values, value, quantile):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert upper_rank > lower_rank
    assert lower_rank / len(sorted_values) <= quantile + 0.005
    assert upper_rank / len(sorted_values) >= quantile - 0.005


def test_row_fingerprint(spark, tables):
    def digest(*values):
        return hashlib.sha256(
            "||".join(v for v in values if v is not None).encode()
        ).hexdigest()

    records = fetch_rows(
        tables, "SELECT record_id, customer_name, city, segment FROM customer_batch"
    )
    attributes = {record[0]: record[1:] for record in records}
    results = row_fingerprint(spark, tables).collect()
    assert Counter(row.record_id for row in results) == Counter(
        record[0] for record in records
    )
    for row in results:
        assert row.hash_val == digest(attributes[row.record_id][2])
        assert row.joined_hash == digest(*attributes[row.record_id])
    pairs = {(attributes[row.record_id], row.safe_hash) for row in results}
    assert (
        len(pairs)
        == len(set(attributes.values()))
        == len({row.safe_hash for row in results})
    )


def test_approx_hot_keys(spark, tables):
    counts = dict(
        fetch_rows(
            tables, "SELECT account_id, count(account_id) FROM postings GROUP BY 1"
        )
    )
    n_rows = sum(counts.values())
    estimates = dict(profiles.approx_hot_keys(spark, tables).collect())
    assert estimates.keys() >= {
        account for account, n in counts.items() if n >= 0.01 * n_rows
    }
    for account, estimate in estimates.items():
        assert counts[account] >= 0.005 * n_rows
        assert abs(estimate - counts[account]) <= 0.005 * n_rows


def test_approx_key_cardinality(spark, tables):
    facts = fetch_rows(tables, "SELECT account_id, business_date FROM postings")
    facts = [fact for fact in facts if None not in fact]
    first_day = min(day for _, day in facts)
    accounts_by_period = defaultdict(list)
    for account, day in facts:
        for period in [("day", day), ("month", day.replace(day=1)), ("all", first_day)]:
            accounts_by_period[period].append(account)
    results = profiles.approx_key_cardinality(spark, tables).collect()
    assert sorted(row[:3] for row in results) == sorted(
        (*p, len(a)) for p, a in accounts_by_period.items()
    )
    for row in results:
        n_distinct = len(set(accounts_by_period[row[:2]]))
        assert abs(row.estimated_accounts - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_arrival_lag_percentiles(spark, tables):
    lags = defaultdict(list)
    for system, micros in fetch_rows(
        tables,
        "SELECT source_system, epoch_us(received_at) - epoch_us(posted_at) FROM postings "
        "WHERE revision = 0 AND posted_at IS NOT NULL ORDER BY 2",
    ):
        lags[system].append(micros // 1_000_000)
    results = profiles.approx_arrival_lag_percentiles(spark, tables).collect()
    assert {row[:3] for row in results} == {
        (s, len(lag), lag[-1]) for s, lag in lags.items()
    }
    for row in results:
        for percentile in (50, 95, 99):
            assert_rank(
                lags[row.source_system], row[f"p{percentile}_seconds"], percentile / 100
            )


def test_balanced_key_ranges(spark, tables):
    sql = "SELECT account_id FROM postings WHERE account_id IS NOT NULL ORDER BY 1"
    accounts = [account for (account,) in fetch_rows(tables, sql)]
    range_ids, bounds = zip(
        *sorted(profiles.balanced_key_ranges(spark, tables).collect())
    )
    assert range_ids == tuple(range(1, 32))
    assert list(bounds) == sorted(bounds)
    for range_id, bound in zip(range_ids, bounds):
        assert_rank(accounts, bound, range_id / 32)


def test_shuffle_balance(spark, tables):
    plain, salted = sorted(profiles.shuffle_balance(spark, tables, tasks=32).collect())
    postings_df = read_table(spark, tables, "postings").dropna(subset="account_id")
    partition_sizes = rows(
        postings_df.repartition(32, "account_id").selectExpr("spark_partition_id()")
    )
    assert plain[:4] == (
        "plain",
        partition_sizes.total(),
        len(partition_sizes),
        max(partition_sizes.values()),
    )
    assert salted.n_rows == plain.n_rows
    assert 1 <= salted.imbalance < plain.imbalance


def test_skew_preserving_sample(spark, tables):
    sample = rows(profiles.skew_preserving_sample(spark, tables))
    columns = "posting_id, revision, account_id, business_date, amount_cents"
    population = Counter(fetch_rows(tables, f"SELECT DISTINCT {columns} FROM postings"))
    assert sample <= population
    assert abs(sample.total() - population.total() / 10) < 1
    sample_counts = Counter(row[2] for row in sample)
    for account, n_rows in Counter(row[2] for row in population).items():
        assert sample_counts[account] in (
            math.floor(n_rows / 10),
            math.ceil(n_rows / 10),
        )


def test_sized_partitioned_migration(spark, tables):
    partition_stats = sized_partitioned_migration(spark, tables)
    assert_matches_sql(
        partition_stats.drop("largest_file_bytes"),
        tables,
        "SELECT business_date, count(*) AS n_rows, count(DISTINCT posting_id) AS n_postings, "
        "coalesce(sum(amount_cents), 0) AS amount_cents, "
        "coalesce(sum(strlen(narrative)), 0) AS narrative_bytes, 1 AS n_files "
        "FROM postings GROUP BY business_date",
    )
    assert all(row.largest_file_bytes > 0 for row in partition_stats.collect())


def test_rebalanced_write(spark, tables):
    [(n_rows, total_amount)] = fetch_rows(
        tables, "SELECT count(*), sum(amount_cents) FROM postings"
    )
    partition_ids, counts, amounts = zip(
        *sorted(rebalanced_write(spark, tables).collect())
    )
    assert partition_ids == tuple(range(200))
    assert (sum(counts), sum(amounts)) == (n_rows, total_amount)
    assert max(counts) - min(counts) <= 1


def test_run_duration_model(spark, tables):
    runs = fetch_rows(
        tables,
        "SELECT DISTINCT run_id, business_date > DATE '2026-02-25', "
        "CASE WHEN status = 'SUCCEEDED' AND finished_at > started_at "
        "THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END FROM load_runs",
    )
    holdout = {run_id: seconds for run_id, is_holdout, seconds in runs if is_holdout}
    predictions = run_duration_model(spark, tables).collect()
    assert sorted(row.run_id for row in predictions) == sorted(holdout)
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    eval_pairs = [
        (row.predicted_seconds, holdout[row.run_id])
        for row in predictions
        if holdout[row.run_id]
    ]
    if len(eval_pairs) >= 100:
        median = statistics.median(
            s for _, is_holdout, s in runs if s and not is_holdout
        )
        baseline_error = sum(abs(median - actual) for _, actual in eval_pairs)
        assert (
            sum(abs(predicted - actual) for predicted, actual in eval_pairs)
            <= 0.3 * baseline_error
        )


def test_reconcile_rows_quarantines_manual_ledger_entries(spark, awkward_tables):
    breaks = reconcile_rows(spark, awkward_tables)
    database = re.search(r"reconciliation_\w+", breaks.inputFiles()[0])[0]
    manual_entries = fetch_rows(
        awkward_tables, "SELECT entry_id FROM ledger_entries WHERE posting_id IS NULL"
    )
    quarantined = spark.table(f"{database}.breaks_quarantine").select("entry_id")
    assert manual_entries and rows(quarantined) == Counter(manual_entries)


def test_load_write_amplification(spark, small_tables):
    metrics = {
        row.strategy: row
        for row in load_write_amplification(spark, small_tables).collect()
    }
    merge = metrics["merge"]
    append = metrics["append_only"]
    [(dimension_rows,)] = fetch_rows(small_tables, "SELECT count(*) FROM dim_customer")
    assert merge.rows_written == dimension_rows + merge.new_versions
    assert append.rows_written == len(
        fetch_rows(small_tables, expected_sql(scd2_append_only_load))
    )
    assert (
        append.bytes_written
        < metrics["snapshot_rebuild"].bytes_written
        < merge.bytes_written
    )
