"""Tests for batch jobs: auxiliary tables, failure recovery, idempotency and concurrency."""

import statistics
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from unittest import mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dimflow import DimensionSpec, FactSpec
from dimflow.operators.reconcile import ReconciliationError
from dimflow.plans import catch_up, daily_close, history_jobs, history_upkeep, layered
from dimflow.plans.concurrent_loads import BatchLoad, load_concurrently
from dimflow.plans.controls import validate_and_store_batch, publish_released_days
from dimflow.plans.dimension_loads import (
    append_only_load,
    correct_in_place,
    merge_versions_into,
    merge_load,
    snapshot_load,
    upsert_load,
)
from dimflow.plans.fact_tables import (
    merge_revisions,
    migrate_to_partitioned,
    restate_facts,
)
from dimflow.plans.reports import write_reports
from dimflow.plans.run_forecast import (
    fit_duration_model,
    predict_durations,
    evaluate_predictions,
)
from dimflow.schema import SchemaMismatchError
from dimflow.session import materialize, session_settings
from dimflow.sources import append, partition_catalog, tables
from dimflow.sources.catalog import describe_table, table_property
from dimflow.sources.partition_catalog import list_partitions
from dimflow.sources.quarantine import quarantine_table
from dimflow.sources.tables import overwrite_table, stage_files
from tests.support import (
    OPEN_END_DATE,
    as_multiset,
    feb,
    get_file_stats,
    jan,
    local_path,
    get_executed_plan,
    rows,
    shuffles_of,
    stopping_at,
    table_files,
    read_table_rows,
    watching_writes,
)

DIM_SPEC = DimensionSpec(keys=["id"], tracked=["segment"])
BATCH_SCHEMA = "id bigint, segment string"
DIM_SCHEMA = f"{BATCH_SCHEMA}, effective_from date, effective_to date, is_active string"
LOG_SCHEMA = f"{DIM_SCHEMA}, load_seq bigint"
EXISTING_DIM_ROWS = [
    (1, "Retail", jan(1), OPEN_END_DATE, "Y"),
    (2, "Private", jan(1), OPEN_END_DATE, "Y"),
]
EXPIRED_ROW = (1, "Retail", jan(1), feb(24), "N")
INSERTED_ROWS = [
    (1, "SME", feb(25), OPEN_END_DATE, "Y"),
    (3, "SME", feb(25), OPEN_END_DATE, "Y"),
]

FACT_SPEC = FactSpec(keys=["fact_id"], revision="revision", day="day", measure="cents")
FACT_SCHEMA = "fact_id bigint, revision int, id bigint, cents bigint, day date"
ENRICHED_FACT_SCHEMA = (
    "fact_id int, id bigint, cents bigint, narrative string, segment string, day date"
)
JOB_RUN_SCHEMA = (
    "job_name string, input_rows bigint, input_files bigint, top_key_rows bigint"
)


@pytest.fixture
def batch(frame):
    return frame(BATCH_SCHEMA, (1, "SME"), (3, "SME"), (None, "SME"))


@pytest.fixture
def store(frame, warehouse):
    def create_table(name, schema, *records, partition_by=()):
        overwrite_table(
            frame(schema, *records), warehouse.table(name), partition_by=partition_by
        )
        return warehouse.table(name)

    return create_table


def test_merge_is_atomic_and_idempotent(spark, store, batch):
    dim = store("dim", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    load = partial(merge_load, spark, batch, dim, DIM_SPEC, feb(25))
    with stopping_at(tables, "publish_folder"):
        load()
    assert read_table_rows(spark, dim) == as_multiset(*EXISTING_DIM_ROWS)
    assert (
        rows(load())
        == rows(load())
        == as_multiset(EXPIRED_ROW, EXISTING_DIM_ROWS[1], *INSERTED_ROWS)
    )
    rejected = read_table_rows(spark, quarantine_table(dim))
    assert rejected == as_multiset((None, "SME", "missing_key", "2026-02-25"))


@pytest.mark.parametrize("column", ["id", "segment"])
def test_missing_column_fails_before_any_write(spark, warehouse, store, batch, column):
    dim = store("dim", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    initial_file_stats = get_file_stats(warehouse.root)
    with pytest.raises(SchemaMismatchError, match=column):
        merge_load(spark, batch.drop(column), dim, DIM_SPEC, feb(25))
    assert get_file_stats(warehouse.root) == initial_file_stats


def test_merge_statement_resolves_but_fails_on_unsupported_format(frame, store):
    with pytest.raises(Exception, match="does not support MERGE"):
        merge_versions_into(
            frame(DIM_SCHEMA, *INSERTED_ROWS),
            store("dim", DIM_SCHEMA, *EXISTING_DIM_ROWS),
            DIM_SPEC,
            feb(25),
        )
    with pytest.raises(Exception, match="cannot be resolved"):
        merge_versions_into(
            frame(DIM_SCHEMA, *INSERTED_ROWS),
            store("other", BATCH_SCHEMA),
            DIM_SPEC,
            feb(25),
        )


def test_corrections_and_upserts_use_merge_on_transactional_tables(spark, frame, store):
    table = store("dim", f"{DIM_SCHEMA}, name string")
    batch = frame("id bigint, name string", (1, "Ada"))
    transactional = replace(describe_table(spark, table), file_format=None)
    with mock.patch(
        "dimflow.plans.dimension_loads.describe_table", return_value=transactional
    ):
        with pytest.raises(Exception, match="does not support MERGE"):
            correct_in_place(spark, batch, table, DIM_SPEC, feb(25), ["name"])
        with pytest.raises(Exception, match="does not support MERGE"):
            upsert_load(spark, batch, table, ["id"], feb(25))


def test_tracked_columns_cannot_be_corrected_in_place(spark, batch):
    with pytest.raises(ValueError, match="falsify"):
        correct_in_place(spark, batch, "dim", DIM_SPEC, feb(25), ["segment"])


def test_upsert_is_idempotent(spark, store, batch):
    customers = store("customers", BATCH_SCHEMA, (1, "Retail"), (2, "Private"))
    load = partial(upsert_load, spark, batch, customers, ["id"], feb(25))
    assert [row.action for row in sorted(load().collect())] == [
        "updated",
        "kept",
        "inserted",
    ]
    assert rows(load()) == as_multiset(
        (1, "SME", "unchanged"), (2, "Private", "kept"), (3, "SME", "unchanged")
    )
    assert spark.table(customers).columns == ["id", "segment"]


@pytest.mark.parametrize(
    "step", ["set_table_properties", "move_data_files", "publish_partitions"]
)
def test_merge_preserves_existing_files_in_inactive_partition(
    spark, store, batch, step
):
    historical_row = (1, "Student", date(2020, 1, 1), date(2025, 12, 31), "N")
    dim = store(
        "dim",
        DIM_SCHEMA,
        historical_row,
        *EXISTING_DIM_ROWS,
        partition_by=["is_active"],
    )
    inactive_files = {name for name in table_files(spark, dim) if "is_active=N" in name}
    with stopping_at(append, step):
        merge_load(spark, batch, dim, DIM_SPEC, feb(25))
    assert rows(merge_load(spark, batch, dim, DIM_SPEC, feb(25))) == as_multiset(
        historical_row, EXPIRED_ROW, EXISTING_DIM_ROWS[1], *INSERTED_ROWS
    )
    assert inactive_files < table_files(spark, dim)


@pytest.mark.parametrize(
    ("step", "call"),
    [("set_table_properties", 1), ("move_data_files", 1), ("set_table_properties", 2)],
)
def test_append_retry_adds_rows_once_and_preserves_existing_files(
    spark, store, batch, step, call
):
    log = store("log", LOG_SCHEMA, *[(*row, 1) for row in EXISTING_DIM_ROWS])
    initial_files = table_files(spark, log)
    load = partial(append_only_load, spark, batch, log, DIM_SPEC, feb(25))
    with stopping_at(append, step, call):
        load()
    load()
    assert initial_files < table_files(spark, log)
    assert read_table_rows(spark, log) == as_multiset(
        *[(*row, 1) for row in EXISTING_DIM_ROWS],
        *[(*row, 2) for row in (EXPIRED_ROW, *INSERTED_ROWS)],
    )


def test_partitioned_snapshot_retry_removes_stale_rows(spark, store, batch):
    snapshot = store(
        "snapshot", DIM_SCHEMA, *EXISTING_DIM_ROWS, partition_by=["segment"]
    )
    unaffected_files = {
        name for name in table_files(spark, snapshot) if "Private" in name
    }
    load = partial(snapshot_load, spark, batch, snapshot, DIM_SPEC, feb(25))
    with stopping_at(partition_catalog, "drop_partitions", call=2):
        load()
    assert spark.table(snapshot).count() == 4
    for _ in range(2):
        assert rows(load().select("id", "segment")) == as_multiset(
            (1, "SME"), (2, "Private"), (3, "SME")
        )
    assert list_partitions(spark, snapshot, ["segment"]) == {("SME",), ("Private",)}
    assert unaffected_files < table_files(spark, snapshot)


def test_daily_close_retry_after_partial_write_appends_no_duplicates(
    spark, frame, warehouse, store, batch
):
    log = store("log", LOG_SCHEMA, *[(*row, 1) for row in EXISTING_DIM_ROWS])
    snapshot = store("snapshot", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    run_daily_close = partial(
        daily_close.daily_close,
        *(spark, batch, log, snapshot, DIM_SPEC, feb(25)),
        facts=frame("id bigint, cents bigint", (1, 5)),
        measure="cents",
        report=warehouse.table("report"),
    )
    with stopping_at(daily_close, "overwrite_table"):
        run_daily_close()
    assert rows(run_daily_close()) == as_multiset(
        ("snapshot", "SME", 1, 5), ("history", "SME", 1, 5)
    )
    assert read_table_rows(spark, snapshot) == as_multiset(
        EXISTING_DIM_ROWS[1], *INSERTED_ROWS
    )
    appended = spark.table(log).filter("load_seq > 1")
    assert rows(appended) == as_multiset(
        *[(*row, 2) for row in (EXPIRED_ROW, *INSERTED_ROWS)]
    )


@pytest.mark.parametrize(
    ("step", "call"), [("store_merge", 2), ("set_table_properties", 4)]
)
def test_catch_up_resumes_from_first_incomplete_day(spark, frame, store, step, call):
    dim = store("dim", DIM_SCHEMA, EXISTING_DIM_ROWS[0])
    records = [
        (1, segment, datetime(2026, 2, day)) for day, segment in [(25, "A"), (26, "B")]
    ]
    feed = frame(f"{BATCH_SCHEMA}, arrived timestamp_ntz", *records)
    with stopping_at(catch_up, step, call):
        catch_up.catch_up(spark, feed, dim, DIM_SPEC, "arrived", [])
    assert table_property(spark, dim, catch_up.LOADED_THROUGH_PROPERTY) == "2026-02-25"
    assert rows(
        catch_up.catch_up(spark, feed, dim, DIM_SPEC, "arrived", [])
    ) == as_multiset(
        EXPIRED_ROW,
        (1, "A", feb(25), feb(25), "N"),
        (1, "B", feb(26), OPEN_END_DATE, "Y"),
    )


@pytest.mark.parametrize("stop", [None, "_note_changes", "store_merge"])
def test_incremental_catch_up_matches_single_run(spark, frame, store, stop):
    morning_rows = [(key, "A", datetime(2026, 2, 25, 9)) for key in (1, 2, 3, 5, None)]
    evening_rows = [
        (*row, datetime(2026, 2, 25, 17))
        for row in [(1, "B"), (2, "Private"), (3, "B")]
    ]
    later_rows = [
        *evening_rows,
        (4, "B", datetime(2026, 2, 25, 17)),
        (1, "C", datetime(2026, 2, 26)),
    ]

    def run_catch_up(records):
        feed = frame(f"{BATCH_SCHEMA}, arrived timestamp_ntz", *records)
        return rows(
            catch_up.catch_up(spark, feed, dim, DIM_SPEC, "arrived", ["arrived"])
        )

    dim = store("dim", DIM_SCHEMA, *EXISTING_DIM_ROWS, EXISTING_DIM_ROWS[1])
    run_catch_up(morning_rows)
    if stop:
        with stopping_at(catch_up, stop):
            run_catch_up(morning_rows + evening_rows)
    assert run_catch_up(morning_rows + later_rows) == as_multiset(
        *[
            EXPIRED_ROW,
            EXISTING_DIM_ROWS[1],
            EXISTING_DIM_ROWS[1],
            (1, "B", feb(25), feb(25), "N"),
            (1, "C", feb(26), OPEN_END_DATE, "Y"),
        ],
        *[
            (*row, feb(25), OPEN_END_DATE, "Y")
            for row in [(3, "B"), (4, "B"), (5, "A")]
        ],
    )
    rejected = read_table_rows(spark, quarantine_table(dim))
    assert rejected == as_multiset((*morning_rows[-1], "missing_key", "catch_up"))


def test_reprocessing_day_does_not_revert_later_load(spark, frame, store):
    dim = store("dim", DIM_SCHEMA)
    feed = frame(f"{BATCH_SCHEMA}, arrived date", (1, "Retail", jan(1)))
    catch_up.catch_up(spark, feed, dim, DIM_SPEC, "arrived", [])
    merge_load(spark, frame(BATCH_SCHEMA, (1, "SME")), dim, DIM_SPEC, feb(25))
    assert rows(
        catch_up.catch_up(spark, feed, dim, DIM_SPEC, "arrived", [])
    ) == as_multiset(EXPIRED_ROW, INSERTED_ROWS[0])


def test_catch_up_rejects_duplicate_keys_without_tiebreaker(spark, frame, store):
    feed = frame(f"{BATCH_SCHEMA}, arrived date", (1, "A", feb(25)), (1, "B", feb(25)))
    with pytest.raises(Exception, match="repeats key"):
        catch_up.catch_up(
            spark, feed, store("dim", DIM_SCHEMA), DIM_SPEC, "arrived", []
        )


def test_backfill_and_corrections_quarantine_null_keys(spark, frame, warehouse):
    feed = frame(f"{BATCH_SCHEMA}, day date", (None, "A", jan(5)), (1, "B", jan(5)))
    backfilled = warehouse.table("built")
    corrected = warehouse.table("corrected")
    history_jobs.backfill(spark, feed, backfilled, DIM_SPEC, "day", [])
    history_jobs.correct_history(
        spark,
        frame(DIM_SCHEMA, *EXISTING_DIM_ROWS),
        feed,
        corrected,
        DIM_SPEC,
        "day",
        [],
    )
    for table in map(quarantine_table, (backfilled, corrected)):
        assert read_table_rows(spark, table) == as_multiset(
            (None, "A", jan(5), "missing_key", "full")
        )


def test_extracts_are_loaded_once_and_in_order(spark, frame, store):
    dim = store("dim", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    extract_rows = [(1, "SME", 9), (2, "Private", 4), (None, "A", 4), (3, "A", 7)]
    manifest = [(9, feb(25), "FULL"), (4, feb(27), "PARTIAL")]

    def load(*entries):
        manifest_df = frame(
            "extract_id int, extract_date date, extract_kind string", *entries
        )
        extracts_df = frame(f"{BATCH_SCHEMA}, extract_id int", *extract_rows)
        return rows(
            catch_up.load_extracts(spark, extracts_df, manifest_df, dim, DIM_SPEC)
        )

    with stopping_at(catch_up, "set_table_properties"):
        load(*manifest)
    reactivated_key_rows = [
        (2, "Private", jan(1), feb(24), "N"),
        (2, "Private", feb(27), OPEN_END_DATE, "Y"),
    ]
    assert (
        load(*manifest)
        == load(*manifest)
        == as_multiset(EXPIRED_ROW, INSERTED_ROWS[0], *reactivated_key_rows)
    )
    rejected = spark.table(quarantine_table(dim)).select("id", "reasons")
    assert rows(rejected) == as_multiset((None, "missing_key"), (3, "unlisted_extract"))
    with pytest.raises(ValueError, match="older"):
        load(*manifest, (7, feb(26), "FULL"))


def test_concurrent_loads_avoid_lost_updates(spark, frame, store, batch):
    dim = store("dim", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    revert_batch = frame(BATCH_SCHEMA, (1, "Retail"), (2, "Private"))
    loads = [
        BatchLoad("first", batch, feb(25)),
        BatchLoad("second", revert_batch, feb(26)),
    ]
    reverted_key_rows = [
        (1, "SME", feb(25), feb(25), "N"),
        (1, "Retail", feb(26), OPEN_END_DATE, "Y"),
    ]
    for _ in range(2):
        result = load_concurrently(spark, dim, DIM_SPEC, loads)
        assert rows(result) == as_multiset(
            EXPIRED_ROW, *reverted_key_rows, EXISTING_DIM_ROWS[1], INSERTED_ROWS[1]
        )
    assert read_table_rows(spark, f"{dim}_conflicts") == as_multiset(("second", 1))


def test_rollback_retry_appends_compensating_rows_once(spark, store):
    existing_rows = [
        *[(*row, 1) for row in EXISTING_DIM_ROWS],
        *[(*row, 2) for row in (EXPIRED_ROW, INSERTED_ROWS[0])],
    ]
    log = store("log", LOG_SCHEMA, *existing_rows)
    with stopping_at(append, "move_data_files"):
        history_upkeep.roll_back_load(spark, log, DIM_SPEC, 2)
    compensating_rows = [
        (*EXISTING_DIM_ROWS[0], 3),
        (1, "SME", feb(25), feb(24), "N", 3),
    ]
    assert rows(history_upkeep.roll_back_load(spark, log, DIM_SPEC, 2)) == as_multiset(
        *compensating_rows
    )
    assert read_table_rows(spark, log) == as_multiset(
        *existing_rows, *compensating_rows
    )


@pytest.mark.parametrize("step", ["overwrite_table", "set_table_properties"])
def test_archive_recovers_from_failure_between_writes(spark, frame, store, step):
    referenced_row = (2, *EXPIRED_ROW[1:])
    archived_row = (9, *EXPIRED_ROW[1:])
    dim = store(
        "dim", DIM_SCHEMA, EXPIRED_ROW, EXPIRED_ROW, referenced_row, *INSERTED_ROWS
    )
    archive = store("old", DIM_SCHEMA, archived_row)
    facts = frame(FACT_SCHEMA, (1, 0, 2, 5, feb(24)), (2, 0, 1, 5, feb(25)))
    run_archive = partial(
        history_upkeep.archive_versions,
        spark,
        dim,
        facts,
        archive,
        DIM_SPEC,
        "day",
        feb(25),
    )
    with stopping_at(history_upkeep, step):
        run_archive()
    run_archive()
    assert read_table_rows(spark, dim) == as_multiset(referenced_row, *INSERTED_ROWS)
    assert read_table_rows(spark, archive) == as_multiset(
        EXPIRED_ROW, EXPIRED_ROW, archived_row
    )


def test_archive_filters_rows_before_shuffle(spark, frame, store, nothing_is_small):
    expired_rows = [(key, *EXPIRED_ROW[1:]) for key in range(100)]
    dim = store(
        "dim",
        DIM_SCHEMA,
        *expired_rows,
        *[(key, *INSERTED_ROWS[0][1:]) for key in range(1000)],
    )
    recent_facts = [(key, 0, key, 5, feb(25)) for key in range(1000)]
    facts = frame(FACT_SCHEMA, (-1, 0, 0, 5, jan(1)), *recent_facts)
    archive = store("old", DIM_SCHEMA)
    with shuffles_of("id") as shuffle_row_counts:
        history_upkeep.archive_versions(
            spark, dim, facts, archive, DIM_SPEC, "day", feb(25)
        )
    assert read_table_rows(spark, archive) == as_multiset(*expired_rows[1:])
    assert max(shuffle_row_counts) < 110 and sum(shuffle_row_counts) < 500


def test_archive_preserves_nulls_and_duplicates(spark, frame, store, nothing_is_small):
    archived_rows = [
        (None, "SME", jan(1), jan(9), "N"),
        (1, None, None, jan(9), "N"),
        (1, "", jan(6), jan(4), "N"),
        (2, "SME", jan(1), jan(9), None),
    ]
    retained_rows = [
        (1, None, jan(5), jan(5), "N"),
        (2, "SME", jan(1), jan(9), "Y"),
        (2, "SME", jan(1), None, "N"),
    ]
    dim = store("dim", DIM_SCHEMA, *archived_rows * 2, *retained_rows * 2)
    archive = store("old", DIM_SCHEMA)
    facts = frame(
        FACT_SCHEMA, (1, 0, 1, 5, jan(5)), (2, 0, None, 5, jan(5)), (3, 0, 2, 5, None)
    )
    history_upkeep.archive_versions(
        spark, dim, facts, archive, DIM_SPEC, "day", feb(25)
    )
    assert read_table_rows(spark, dim) == as_multiset(*retained_rows * 2)
    assert read_table_rows(spark, archive) == as_multiset(*archived_rows * 2)


def test_cutover_appends_once_and_reconciles_history(spark, frame, store):
    log = store("log", LOG_SCHEMA)
    snapshot = store("snapshot", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    shorter_version = (1, "Retail", jan(1), jan(9), "N")
    dim = frame(DIM_SCHEMA, EXPIRED_ROW, shorter_version, INSERTED_ROWS[0])
    with stopping_at(history_upkeep, "overwrite_table"):
        history_upkeep.cut_over(spark, dim, log, snapshot, DIM_SPEC)
    history_upkeep.cut_over(spark, dim, log, snapshot, DIM_SPEC)
    assert read_table_rows(spark, log) == as_multiset(
        (*EXISTING_DIM_ROWS[0], 1), (*EXPIRED_ROW, 2), (*INSERTED_ROWS[0], 2)
    )
    assert read_table_rows(spark, quarantine_table(log)) == as_multiset(
        (*shorter_version, "same_start", "full")
    )
    with pytest.raises(ReconciliationError):
        history_upkeep.cut_over(
            spark, frame(DIM_SCHEMA, *EXISTING_DIM_ROWS), log, snapshot, DIM_SPEC
        )
    assert read_table_rows(spark, snapshot) == as_multiset(INSERTED_ROWS[0])


def test_cutover_shuffles_valid_rows_once_to_find_rejects(
    spark, frame, store, nothing_is_small
):
    log = store("log", LOG_SCHEMA)
    snapshot = store("snapshot", DIM_SCHEMA)
    dim = materialize(
        frame(
            DIM_SCHEMA, EXPIRED_ROW, *[(key, *EXPIRED_ROW[1:]) for key in range(1000)]
        )
    )
    with shuffles_of("segment") as shuffle_row_counts, stopping_at(
        history_upkeep, "append_table"
    ):
        history_upkeep.cut_over(spark, dim, log, snapshot, DIM_SPEC)
    assert read_table_rows(spark, quarantine_table(log)) == as_multiset(
        (*EXPIRED_ROW, "same_start", "full")
    )
    assert sum(shuffle_row_counts) < 1100


def test_cutover_shuffles_history_only_for_validation(
    spark, frame, store, nothing_is_small
):
    log = store("log", LOG_SCHEMA)
    snapshot = store("snapshot", DIM_SCHEMA)
    dim = materialize(
        frame(DIM_SCHEMA, *[(key, *EXPIRED_ROW[1:]) for key in range(1000)])
    )
    with shuffles_of("segment") as shuffle_row_counts:
        history_upkeep.cut_over(spark, dim, log, snapshot, DIM_SPEC)
    assert read_table_rows(spark, log).total() == 2000
    assert sum(shuffle_row_counts) == 1000 * len(["flagged", "expected", "found"])


def test_history_reconciliation_fails_on_missing_changed_or_extra_rows(frame):
    def reconcile(expected, actual):
        dfs = frame(DIM_SCHEMA, *expected), frame(DIM_SCHEMA, *actual)
        history_upkeep._require_same_rows(*dfs, ["id", "effective_from"])

    null_segment_row = (1, None, *EXPIRED_ROW[2:])
    null_dates_row = (1, None, None, None, None)
    reconcile([null_segment_row, null_dates_row], [null_dates_row, null_segment_row])
    for actual in (
        [],
        [null_segment_row],
        [EXPIRED_ROW, null_dates_row],
        [EXPIRED_ROW, (None,) * 5],
    ):
        with pytest.raises(ReconciliationError):
            reconcile([EXPIRED_ROW], actual)


def test_cutover_handles_nulls_and_duplicates(spark, frame, store, nothing_is_small):
    log = store("log", LOG_SCHEMA)
    snapshot = store("snapshot", DIM_SCHEMA)
    null_segment_row = (2, None, jan(1), OPEN_END_DATE, None)
    null_start_row = (3, "", None, jan(9), "N")
    reject_reasons = {
        EXISTING_DIM_ROWS[0]: "same_start",
        (3, "", None, jan(8), "N"): "",
        (4, "SME", jan(2), jan(1), "N"): "inverted",
        (None, "SME", jan(1), OPEN_END_DATE, "Y"): "missing_key",
    }
    dim = frame(
        DIM_SCHEMA,
        EXISTING_DIM_ROWS[0],
        null_segment_row,
        null_start_row,
        *reject_reasons,
        *reject_reasons,
    )
    history_upkeep.cut_over(spark, dim, log, snapshot, DIM_SPEC)
    # The null start date takes load_seq 1, even though no rows are written for that load.
    assert read_table_rows(spark, log) == as_multiset(
        (*EXISTING_DIM_ROWS[0], 2),
        (*null_segment_row[:-1], "Y", 2),
        (*null_start_row, 3),
    )
    rejected = read_table_rows(spark, quarantine_table(log))
    assert rejected == {
        (*row, reason, "full"): 2 for row, reason in reject_reasons.items()
    }


def test_cutover_of_empty_dimension_clears_snapshot(
    spark, frame, store, nothing_is_small
):
    log = store("log", LOG_SCHEMA)
    snapshot = store("snapshot", DIM_SCHEMA, *EXISTING_DIM_ROWS)
    history_upkeep.cut_over(spark, frame(DIM_SCHEMA), log, snapshot, DIM_SPEC)
    assert (
        read_table_rows(spark, log) == read_table_rows(spark, snapshot) == as_multiset()
    )


def test_restatement_recovers_from_failure_between_partitions(spark, frame, store):
    facts = [(day, 1, 5, "Retail", jan(day)) for day in (2, 6, 7)]
    schema = "fact_id int, id bigint, cents bigint, segment string, day date"
    table = store("facts", schema, *facts, partition_by=["day"])
    unaffected_files = {name for name in table_files(spark, table) if "01-02" in name}
    log = frame(LOG_SCHEMA, (*EXISTING_DIM_ROWS[0], 1))
    feed = frame(f"{BATCH_SCHEMA}, since date", (1, "SME", jan(5)))
    run_restatement = partial(
        restate_facts, spark, table, FACT_SPEC, log, feed, DIM_SPEC, "since", []
    )
    with stopping_at(partition_catalog, "alter_table", call=2):
        run_restatement()
    restated = run_restatement().select("fact_id", "old.segment", "new.segment")
    assert rows(restated) == as_multiset((6, "Retail", "SME"), (7, "Retail", "SME"))
    assert sorted(row[3] for row in read_table_rows(spark, table)) == [
        "Retail",
        "SME",
        "SME",
    ]
    assert unaffected_files < table_files(spark, table)


@pytest.fixture
def restate(spark, frame, nothing_is_small):
    """Return a function that restates a table with key 1 backdated to ``SME`` from 5 January."""
    log = frame(LOG_SCHEMA, (*EXISTING_DIM_ROWS[0], 1))
    feed = frame(f"{BATCH_SCHEMA}, since date", (1, "SME", jan(5)))
    return lambda table: restate_facts(
        spark, table, FACT_SPEC, log, feed, DIM_SPEC, "since", []
    )


def test_restatement_shuffles_full_rows_once_and_splits_skewed_partition(
    spark, store, restate
):
    days = [jan(6)] * 900 + [jan(7)] * 100
    facts = [(n, n % 2, 5, f"note {n}", "Retail", day) for n, day in enumerate(days)]
    facts_with_nulls = [
        (None, 0, 5, "", "Retail", jan(6)),
        (-1, None, None, None, None, jan(6)),
        (-2, 1, 5, "", "Retail", None),
    ]
    table = store(
        "facts", ENRICHED_FACT_SCHEMA, *facts, *facts_with_nulls, partition_by=["day"]
    )
    with shuffles_of("narrative") as shuffle_row_counts:
        assert restate(table).count() == 500
    corrected = [(*fact[:4], "SME" if fact[1] else "Retail", fact[5]) for fact in facts]
    assert read_table_rows(spark, table) == as_multiset(*corrected, *facts_with_nulls)
    assert shuffle_row_counts == [1002]
    assert max(rows(spark.table(table).select(F.input_file_name())).values()) < 600
    files_before_rerun = table_files(spark, table)
    assert restate(table).count() == 500
    assert table_files(spark, table) == files_before_rerun


def test_restatement_resolves_log_once_and_skips_unaffected_keys(
    spark, frame, store, nothing_is_small
):
    facts = [
        (n, key, 5, "", "Stale", jan(6)) for n, key in enumerate([1, 2, 3, 4, None])
    ]
    table = store("facts", ENRICHED_FACT_SCHEMA, *facts, partition_by=["day"])
    log = store(
        "log",
        LOG_SCHEMA,
        *[
            (*row, 1)
            for row in [
                *EXISTING_DIM_ROWS,
                *EXISTING_DIM_ROWS,
                (None, *EXISTING_DIM_ROWS[0][1:]),
            ]
        ],
    )
    records = [
        (1, "SME", jan(9)),
        (3, "SME", jan(9)),
        (4, None, jan(5)),
        (None, "SME", jan(5)),
    ]
    feed = frame(f"{BATCH_SCHEMA}, since date", *records, *records)
    with shuffles_of("load_seq") as shuffle_row_counts:
        restate_facts(spark, table, FACT_SPEC, log, feed, DIM_SPEC, "since", [])
    expected_segments = as_multiset(
        (1, "Retail"), (2, "Stale"), (3, None), (4, None), (None, "Stale")
    )
    assert rows(spark.table(table).select("id", "segment")) == expected_segments
    restate_facts(spark, table, FACT_SPEC, log, feed.limit(0), DIM_SPEC, "since", [])
    assert rows(spark.table(table).select("id", "segment")) == expected_segments
    assert len(shuffle_row_counts) == 1


def test_restatement_skips_salting_for_unique_fact_keys(store, restate):
    table = store(
        "facts",
        ENRICHED_FACT_SCHEMA,
        (1, 1, 5, "", "Retail", jan(6)),
        partition_by=["day"],
    )
    plans = []
    with watching_writes(lambda df: plans.append(get_executed_plan(df))):
        restate(table)
    assert "narrative" in plans[-1] and "_salt" not in plans[-1]


def test_restatement_updates_duplicate_fact_key_in_each_rewritten_partition(
    spark, store, restate
):
    facts = [
        (n, key, 5, "", "Retail", jan(d))
        for n, key, d in [(1, 1, 6), (1, 2, 7), (2, 1, 7)]
    ]
    restate(table := store("facts", ENRICHED_FACT_SCHEMA, *facts, partition_by=["day"]))
    assert read_table_rows(spark, table) == as_multiset(
        *[(*fact[:4], "SME", fact[5]) for fact in facts]
    )


def test_restatement_bounds_partition_size_as_input_grows(spark, frame, warehouse):
    def get_max_partition_rows(n_facts):
        members = spark.range(0, n_facts, 1, 1).withColumns({"day": F.lit(jan(6))})
        facts = members.selectExpr(
            "*", "xxhash64(id) AS fact_id", "5L AS cents", "'A' AS segment"
        )
        overwrite_table(
            facts, table := warehouse.table(f"facts_{n_facts}"), partition_by=["day"]
        )
        log = materialize(frame(LOG_SCHEMA, (*EXISTING_DIM_ROWS[0], 1)))
        feed = materialize(members.withColumn("segment", F.lit("B")))
        partition_row_counts = []

        def record_partition_counts(df):
            if "new" in df.columns:
                partition_row_counts.append(rows(df.select(F.spark_partition_id())))

        with watching_writes(record_partition_counts):
            restated = restate_facts(
                spark, table, FACT_SPEC, log, feed, DIM_SPEC, "day", []
            )
        assert restated.count() == partition_row_counts[0].total() == n_facts
        return max(partition_row_counts[0].values())

    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    with session_settings(spark, settings):
        assert get_max_partition_rows(10_000) < 3000
        assert get_max_partition_rows(40_000) < 3000
        assert {key: spark.conf.get(key) for key in settings} == settings


def test_merge_supports_orc_tables(spark, frame, warehouse, batch):
    frame(DIM_SCHEMA, *EXISTING_DIM_ROWS).write.saveAsTable(
        dim := warehouse.table("dim"), format="orc"
    )
    assert rows(merge_load(spark, batch, dim, DIM_SPEC, feb(25))) == as_multiset(
        EXPIRED_ROW, EXISTING_DIM_ROWS[1], *INSERTED_ROWS
    )


@pytest.mark.parametrize("call", [1, 2, 3])
def test_fact_merge_recovers_from_failure_between_partitions(spark, frame, store, call):
    existing_rows = [
        (1, 0, 1, 10, jan(1)),
        (2, 3, 1, 20, jan(2)),
        (3, 0, 1, 30, jan(3)),
    ]
    table = store("facts", FACT_SCHEMA, *existing_rows, partition_by=["day"])
    unaffected_files = {
        name for name in table_files(spark, table) if "2026-01-02" in name
    }
    moved_row = (1, 1, 1, 11, jan(3))
    stale_row = (2, 1, 1, 99, jan(3))
    new_row = (4, 0, 1, 40, None)
    merge = partial(
        merge_revisions,
        spark,
        frame(FACT_SCHEMA, moved_row, moved_row, stale_row, new_row),
        table,
        FACT_SPEC,
    )
    with stopping_at(partition_catalog, "alter_table", call):
        merge()
    merge()
    assert read_table_rows(spark, table) == as_multiset(
        moved_row, *existing_rows[1:], new_row
    )
    assert ("2026-01-01",) not in list_partitions(spark, table, ["day"])
    assert unaffected_files < table_files(spark, table)


def test_migration_with_data_loss_is_not_published(spark, frame, warehouse):
    def stage_with_missing_row(df, *args):
        return stage_files(df.filter("fact_id > 1"), *args)

    source = frame(FACT_SCHEMA, (1, 0, 1, 0, jan(1)), (2, 0, 1, 20, jan(1)))
    with mock.patch.object(
        tables, "stage_files", stage_with_missing_row
    ), pytest.raises(ReconciliationError):
        migrate_to_partitioned(
            spark, source, warehouse.table("facts"), ["day"], ["cents"]
        )
    assert not spark.catalog.tableExists(warehouse.table("facts"))


def test_medallion_layers_are_reconciled_and_can_be_rebuilt(spark, frame, warehouse):
    source = warehouse.folder("source")
    valid_row = (1, 0, 1, 10, jan(2))
    voided_rows = [(2, 0, 1, 20, jan(2)), (2, 1, None, None, jan(2))]
    frame(FACT_SCHEMA, valid_row, valid_row, *voided_rows).write.parquet(source)
    run_pipeline = partial(
        layered.layered_report,
        warehouse,
        source,
        FACT_SCHEMA,
        FACT_SPEC,
        frame(DIM_SCHEMA, *EXISTING_DIM_ROWS),
        DIM_SPEC,
    )
    original_join = layered.join_point_in_time
    with mock.patch.object(
        layered,
        "join_point_in_time",
        lambda *args, **kwargs: original_join(*args, **kwargs).limit(0),
    ):
        with pytest.raises(ReconciliationError):
            run_pipeline()
    assert not spark.catalog.tableExists(warehouse.table("silver"))
    with watching_writes((written_dfs := []).append):
        assert rows(run_pipeline()) == as_multiset((jan(2), "Retail", 1, 1, 0, 10))
    assert len(written_dfs) == len(["bronze", "silver", "silver_quarantine", "gold"])
    lineage = spark.table(warehouse.table("bronze")).select("source_file", "source_row")
    assert lineage.distinct().count() == 4
    rejected = spark.table(warehouse.table("silver_quarantine"))
    assert rows(rejected.select("fact_id", "reasons")) == as_multiset(
        (2, "missing_id,missing_cents")
    )


def test_rerun_removes_partition_that_no_longer_reconciles(spark, frame, warehouse):
    table = warehouse.table("submission")
    facts = frame(
        FACT_SCHEMA,
        (1, 0, 1, 10, jan(1)),
        (2, 0, 1, 20, jan(2)),
        (3, 0, 1, None, jan(3)),
    )
    publish_released_days(facts, facts, facts, table, FACT_SPEC)
    assert spark.table(table).count() == 2
    publish_released_days(facts, facts.filter("fact_id <> 2"), facts, table, FACT_SPEC)
    assert read_table_rows(spark, table) == as_multiset((1, 0, 1, 10, jan(1)))
    table_dir = local_path(describe_table(spark, table).location)
    assert [path.name for path in table_dir.glob("day=*")] == ["day=2026-01-01"]


def test_publish_reads_all_columns_only_for_released_days(frame, warehouse):
    records = [(1, 0, 1, 10, jan(1)), (1, 1, 1, None, jan(2)), (2, 0, 1, 20, jan(1))]
    facts = materialize(frame(FACT_SCHEMA, *records))
    table = warehouse.table("submission")
    with watching_writes((written_dfs := []).append):
        publish_released_days(
            facts, facts.filter("fact_id = 2"), facts, table, FACT_SPEC
        )
    (all_columns_scan,) = [
        line
        for line in get_executed_plan(written_dfs[-1]).splitlines()
        if "FileScan" in line and "cents#" in line
    ]
    assert "EqualTo(day,2026-01-01)" in all_columns_scan
    assert read_table_rows(facts.sparkSession, table) == as_multiset(records[2])


def test_validation_writes_valid_rows_rejects_and_failure_counts(
    spark, warehouse, batch
):
    table = warehouse.table("screened")
    rules = {
        "no_id": F.isnull("id"),
        "large_id": F.col("id") > 2,
        "never": F.lit(False),
    }
    validated = validate_and_store_batch(batch, rules, table, ["id"])
    assert rows(validated) == as_multiset((1, ""), (3, "large_id"), (None, "no_id"))
    assert read_table_rows(spark, table) == as_multiset((1,))
    failure_counts = read_table_rows(spark, f"{table}_rule_failures")
    assert failure_counts == as_multiset(("no_id", 1), ("large_id", 1), ("never", 0))


def test_shared_report_input_is_computed_once_and_unpersisted_on_failure(
    spark, warehouse
):
    enriched = spark.range(50).withColumn(
        "at", F.expr("reflect('java.lang.System', 'nanoTime')")
    )
    reports = {
        warehouse.table(name): lambda df: df.select("at") for name in ("one", "two")
    }
    first, second = write_reports(enriched, reports)
    assert rows(first) == rows(second)
    with pytest.raises(Exception, match="absent"):
        write_reports(
            enriched, {warehouse.table("three"): lambda df: df.select("absent")}
        )
    assert not enriched.storageLevel.useMemory


def test_saved_duration_model_handles_unseen_jobs_and_null_features(frame, warehouse):
    history = [
        (job, 1000 * n, n % 7, n % 5, 30.0 + slope * n)
        for job, slope in [("slow", 9), ("fast", 2)]
        for n in range(1, 60)
    ]
    fit_duration_model(frame(f"{JOB_RUN_SCHEMA}, seconds double", *history)).save(
        warehouse.folder("model")
    )
    features = (100_000, 3, 2)
    runs = frame(
        JOB_RUN_SCHEMA,
        ("slow", *features),
        ("fast", *features),
        ("new", None, None, None),
    )
    predictions = predict_durations(PipelineModel.load(warehouse.folder("model")), runs)
    slow, fast, unseen = (row.predicted_seconds for row in predictions.collect())
    assert (slow, fast) == pytest.approx((930, 230), rel=0.03)
    assert 30 < unseen < 600


def test_duration_model_fits_per_job_slopes_for_many_jobs(frame):
    def make_runs(sizes):
        records = [
            (f"job {j}", 1000 * n, 1, 1, 9.0 + j * n) for j in range(150) for n in sizes
        ]
        return records, frame(f"{JOB_RUN_SCHEMA}, seconds double", *records)

    (train_rows, train_df), (test_rows, test_df) = make_runs(range(1, 7)), make_runs(
        [8]
    )
    predictions = predict_durations(fit_duration_model(train_df), test_df)
    n_runs, model_error, baseline_error = evaluate_predictions(
        predictions, train_df
    ).first()
    median = statistics.median(run[-1] for run in train_rows)
    assert baseline_error == pytest.approx(
        statistics.mean(abs(run[-1] - median) for run in test_rows)
    )
    assert n_runs == 150 and model_error < 0.05 * baseline_error


@pytest.mark.parametrize("durations", [[], [40.0], [40.0, 80.0]])
def test_duration_model_fits_empty_or_minimal_training_data(frame, durations):
    history = [("job", None, 0, None, seconds) for seconds in durations]
    model = fit_duration_model(frame(f"{JOB_RUN_SCHEMA}, seconds double", *history))
    assert (
        40
        <= predict_durations(model, frame(JOB_RUN_SCHEMA, ("job", 5, 5, 5))).first()[-1]
        <= 80
    )
