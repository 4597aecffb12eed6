"""Tests for streaming jobs, including replay of the last micro-batch after a restart."""

import os
import time
from datetime import datetime
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from dimflow import DimensionSpec, FactSpec
from dimflow.sources import append
from dimflow.sources.delimited import CsvTree
from dimflow.sources.partition_catalog import list_partitions
from dimflow.sources.quarantine import quarantine_table
from dimflow.sources.tables import overwrite_table, scan_table
from dimflow.streaming.ingest import LANDED_ON, stream_csv_files, stream_ingest
from dimflow.streaming.keyed_table import KeyedTable
from dimflow.streaming.monitors import monitor_hot_keys, track_open_items
from dimflow.streaming.replay import replay_as_stream
from dimflow.streaming.runner import AVAILABLE_NOW
from dimflow.streaming.upserts import stream_history, stream_merge, stream_totals
from tests.support import (
    OPEN_END_DATE,
    as_multiset,
    jan,
    local_path,
    rows,
    stopping_at,
    table_files,
    read_table_rows,
)

DIM_SPEC = DimensionSpec(keys=["id"], tracked=["segment"])
PARTITION_COLUMNS = ["key_part", "batch_id"]


class FileStreamSource:
    """Streaming source backed by a Parquet directory that tests append records to."""

    def __init__(self, frame, folder, schema):
        folder.mkdir()
        self._frame = frame
        self._folder = str(folder)
        self._schema = schema
        self.stream = (
            frame(schema).sparkSession.readStream.schema(schema).parquet(self._folder)
        )

    def deliver(self, *records):
        self._frame(self._schema, *records).coalesce(1).write.parquet(
            self._folder, mode="append"
        )


@pytest.fixture
def inbox(frame, tmp_path):
    return lambda schema, name="inbox": FileStreamSource(frame, tmp_path / name, schema)


@pytest.fixture
def table(warehouse):
    return warehouse.table("target")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def run_and_replay(tmp_path):
    """Return a helper that runs a job, deletes its last checkpoint commit and reruns that batch."""

    def run_twice(job):
        last_batch_id = job().lastProgress.batchId
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
        assert job().recentProgress[0].batchId == last_batch_id

    return run_twice


def with_drain_trigger(job, *args, **options):
    return partial(job, *args, **options, interval=AVAILABLE_NOW)


def at(day, hour=0):
    return datetime(2026, 1, day, hour)


def test_replay_emits_all_rows_across_micro_batches(spark, table, checkpoint, tmp_path):
    stream = replay_as_stream(
        spark.range(90).selectExpr("id", "0 AS day"), str(tmp_path / "in"), ["day"], 3
    )
    query = stream_ingest(stream, table, checkpoint, ["day"], interval=AVAILABLE_NOW)
    assert query.lastProgress.batchId == 2
    assert rows(scan_table(spark, table).select("id")) == rows(spark.range(90))


def test_replay_supports_partitioned_table(spark, table, tmp_path):
    df = spark.range(90).selectExpr("id", "id % 3 AS day")
    replay_as_stream(
        overwrite_table(df, table, partition_by=["day"]),
        str(tmp_path / "in"),
        ["day"],
        3,
    )
    assert len(list((tmp_path / "in").glob("*.parquet"))) == 3


def test_ingest_is_exactly_once_across_compaction(
    spark, inbox, table, checkpoint, run_and_replay
):
    source = inbox("id int, day date")
    job = with_drain_trigger(
        stream_ingest, source.stream, table, checkpoint, ["day"], compact_at=2
    )
    first_batch = [(1, jan(1)), (1, jan(1)), (2, jan(2))]
    second_batch = [(1, jan(1)), (3, None)]
    source.deliver(*first_batch)
    job()
    source.deliver(*second_batch)
    run_and_replay(job)
    assert rows(scan_table(spark, table).select("id", "day")) == as_multiset(
        *first_batch, *second_batch
    )
    assert len(table_files(spark, table)) == 3


@pytest.mark.parametrize("step", ["set_table_properties", "publish_partitions"])
def test_ingest_recovers_from_mid_batch_failure(spark, inbox, table, checkpoint, step):
    source = inbox("id int, day date")
    job = with_drain_trigger(stream_ingest, source.stream, table, checkpoint, ["day"])
    source.deliver((1, jan(1)))
    job()
    source.deliver((2, jan(1)), (3, jan(2)))
    with stopping_at(append, step):
        job()
    job()
    assert read_table_rows(spark, table) == as_multiset(
        (1, jan(1)), (2, jan(1)), (3, jan(2))
    )


def test_ingest_query_stays_active_by_default(spark, inbox, table, checkpoint):
    source = inbox("id int, day date")
    source.deliver((1, jan(1)))
    query = stream_ingest(source.stream, table, checkpoint, ["day"])
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert query.isActive and scan_table(spark, table).count() == 1
    finally:
        query.stop()


def test_ingest_uses_native_sink_for_transactional_table(
    spark, inbox, table, checkpoint
):
    source = inbox("id int")
    source.deliver((1,))
    with mock.patch("dimflow.streaming.ingest.describe_table") as mock_describe_table:
        mock_describe_table.return_value.file_format = None
        query = stream_ingest(
            source.stream, table, checkpoint, [], interval=AVAILABLE_NOW
        )
    assert "FileSink" in query.lastProgress.sink.description
    assert read_table_rows(spark, table) == as_multiset((1,))


def test_ingest_rejects_second_checkpoint_for_same_table(inbox, table, checkpoint):
    source = inbox("id int, day date")
    source.deliver((1, jan(1)))
    stream_ingest(source.stream, table, checkpoint, ["day"], interval=AVAILABLE_NOW)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stream_ingest(
            source.stream, table, f"{checkpoint}2", ["day"], interval=AVAILABLE_NOW
        )


def test_csv_stream_ingests_files_once_regardless_of_age(
    spark, table, checkpoint, tmp_path, run_and_replay
):
    folder = tmp_path / "files"
    folder.mkdir()
    job = with_drain_trigger(
        stream_csv_files, spark, CsvTree(str(folder), ["id", "name"]), table, checkpoint
    )
    (folder / "new.csv").write_text("id,name\n1,a\n")
    job()
    old_file = folder / "_late" / "1:2.csv"
    old_file.parent.mkdir()
    old_file.write_text("id,name\n2,b\n3\n")
    os.utime(old_file, (1, 1))
    run_and_replay(job)
    ingested, quarantined = (
        scan_table(spark, name) for name in (table, quarantine_table(table))
    )
    assert rows(ingested.drop(LANDED_ON)) == as_multiset(
        ("new.csv", "1", "a"), ("_late/1:2.csv", "2", "b")
    )
    assert rows(quarantined.drop(LANDED_ON)) == as_multiset(
        ("_late/1:2.csv", "3", "wrong_field_count")
    )
    assert len(list_partitions(spark, table, [LANDED_ON])) == len(
        rows(ingested.select(LANDED_ON))
    )


def write_csv_files(folder, *record_ids):
    folder.mkdir(parents=True, exist_ok=True)
    for record_id in record_ids:
        (folder / f"{record_id}.csv").write_text(f"id\n{record_id}\n")
    return CsvTree(str(folder), ["id"])


def read_ingested_ids(spark, table):
    return sorted(int(row.id) for row in scan_table(spark, table).collect())


def test_csv_stream_checkpoints_manifests_instead_of_individual_files(
    spark, table, checkpoint, tmp_path
):
    tree = write_csv_files(tmp_path / "files", *range(50))
    stream_csv_files(spark, tree, table, checkpoint, interval=AVAILABLE_NOW)
    assert read_ingested_ids(spark, table) == list(range(50))
    assert local_path(f"{checkpoint}/sources/0/0").read_text().count('"path"') == 1


def test_csv_stream_respects_files_per_batch(spark, table, checkpoint, tmp_path):
    tree = write_csv_files(tmp_path / "files", 1, 2, 3)
    query = stream_csv_files(
        spark, tree, table, checkpoint, files_per_batch=2, interval=AVAILABLE_NOW
    )
    assert query.lastProgress.batchId == 1
    assert read_ingested_ids(spark, table) == [1, 2, 3]


def test_running_csv_stream_discovers_files_in_new_directories(
    spark, table, checkpoint, tmp_path
):
    def await_triggers(count):
        target_count = len(query.recentProgress) + count
        deadline = time.monotonic() + 180
        while len(query.recentProgress) < target_count:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    tree = write_csv_files(tmp_path / "files", 1)
    query = stream_csv_files(spark, tree, table, checkpoint, interval="1 second")
    try:
        await_triggers(1)
        assert read_ingested_ids(spark, table) == [1]
        write_csv_files(tmp_path / "upload", 2)
        (tmp_path / "upload").rename(tmp_path / "files" / "_late")
        await_triggers(2)
    finally:
        query.stop()
    assert read_ingested_ids(spark, table) == [1, 2]


def test_csv_stream_resumes_from_checkpoint_without_manifests(
    spark, table, checkpoint, tmp_path
):
    tree = write_csv_files(tmp_path / "files", 1)
    csv_stream = spark.readStream.schema("id string").csv(tree.root, header=True)
    records = csv_stream.selectExpr(
        "'1.csv' AS file_path", "id", f"current_date() AS {LANDED_ON}"
    )
    stream_ingest(records, table, checkpoint, [LANDED_ON], interval=AVAILABLE_NOW)
    write_csv_files(tmp_path / "files", 2)
    stream_csv_files(spark, tree, table, checkpoint, interval=AVAILABLE_NOW)
    assert read_ingested_ids(spark, table) == [1, 2]


def test_merge_ignores_stale_revisions_and_compacts_batches(
    spark, inbox, table, checkpoint, run_and_replay, nothing_is_small
):
    source = inbox("id int, revision int, v string")
    target = KeyedTable(table, ["id"], fold_after=2)
    job = with_drain_trigger(
        stream_merge, source.stream, target, checkpoint, ["revision"]
    )
    source.deliver((1, 1, "correction"), (2, 0, "original"), (9, 0, "untouched"))
    job()
    source.deliver((1, 0, "late original"), (3, 0, "new"))
    job()
    source.deliver((2, 1, None), (3, 0, "new"), (None, 0, "no key"))
    run_and_replay(job)
    assert read_table_rows(spark, table) == as_multiset(
        (1, 1, "correction"), (2, 1, None), (3, 0, "new"), (9, 0, "untouched")
    )
    assert list_partitions(spark, target.changes, PARTITION_COLUMNS) == {
        ("0", "1"),
        ("0", "2"),
    }
    assert rows(
        scan_table(spark, target.changes).filter("batch_id = 2")
    ) == as_multiset((2, 1, None, 0, 2))
    assert scan_table(spark, quarantine_table(table)).count() == 1


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_upsert_ignores_stale_revision_with_binary_key(
    spark, frame, table, monkeypatch, nothing_is_small, max_broadcast_keys
):
    monkeypatch.setattr(
        "dimflow.streaming.keyed_table._MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    batches = [
        frame("id binary, revision int", (b"\x90\x01", revision)) for revision in (5, 0)
    ]
    target = KeyedTable(table, ["id"])
    target.create(spark, batches[0].schema)
    for batch_id, batch in enumerate(batches):
        target.upsert(batch, batch_id, ["revision"])
    assert [row.revision for row in scan_table(spark, table).collect()] == [5]


def test_keyed_table_prunes_reads_and_compacts_incrementally(spark, table):
    def make_batch(revision):
        return spark.range(40).selectExpr("id", f"{revision} AS revision")

    target = KeyedTable(table, ["id"], fold_after=2, n_parts=4, stripe=10)
    target.create(spark, make_batch(0).schema, initial=make_batch(0))
    stored_df = target.stored_near(spark.range(3, 40, 36), before_batch=0)
    assert (
        rows(stored_df.select("id")) == as_multiset((3,), (39,))
        and len(stored_df.inputFiles()) == 2
    )

    target.upsert(make_batch(1), 0, ["revision"])
    files_before = table_files(spark, target.changes)
    target.upsert(make_batch(2), 1, ["revision"])
    assert (
        len(files_before) == 8
        and len(files_before - table_files(spark, target.changes)) == 2
    )
    assert read_table_rows(spark, table) == rows(make_batch(2))


def test_late_records_split_and_remove_versions(
    spark, inbox, table, checkpoint, run_and_replay
):
    source = inbox("id int, segment string, day date, seq int")
    job = with_drain_trigger(
        stream_history, source.stream, table, checkpoint, DIM_SPEC, "day", ["seq"]
    )
    source.deliver((1, "A", jan(1), 1), (1, "A", jan(9), 2))
    source.deliver((2, "A", jan(1), 3), (2, "B", jan(5), 4))
    job()
    source.deliver((1, "B", jan(5), 5), (2, "A", jan(5), 6))
    run_and_replay(job)
    assert read_table_rows(spark, table) == as_multiset(
        (1, "A", jan(1), jan(4), "N"),
        (1, "B", jan(5), jan(8), "N"),
        (1, "A", jan(9), OPEN_END_DATE, "Y"),
        (2, "A", jan(1), OPEN_END_DATE, "Y"),
    )


def test_corrections_retract_previous_amounts_from_totals(
    spark, frame, inbox, table, checkpoint, run_and_replay
):
    source = inbox("fact int, revision int, id int, day date, cents bigint")
    fact_spec = FactSpec(["fact"], "revision", "day", "cents")
    snapshot = frame("id int, segment string", (1, "A"))
    job = with_drain_trigger(
        stream_totals, source.stream, table, checkpoint, fact_spec, snapshot, DIM_SPEC
    )
    source.deliver((1, 0, 1, jan(1), 10), (2, 0, 1, jan(2), 20), (3, 0, 7, jan(3), 30))
    job()
    source.deliver((1, 1, 7, jan(3), 11), (2, 1, 1, jan(2), None))
    run_and_replay(job)
    assert read_table_rows(spark, table) == as_multiset((jan(3), None, 2, 41))
    assert scan_table(spark, quarantine_table(table)).first().reasons == "missing_cents"


def test_hot_key_alert_is_retracted_when_hourly_share_drops_below_threshold(
    spark, inbox, table, checkpoint, run_and_replay
):
    source = inbox("id int, at timestamp_ntz")
    job = with_drain_trigger(
        monitor_hot_keys, source.stream, table, checkpoint, ["id"], "at"
    )
    source.deliver(*[(1, at(1, 8)), (2, at(1, 9))] * 5)
    job()
    assert scan_table(spark, table).count() == 2
    source.deliver(*[(None, at(1, 9))] * 96, *[(None, at(1, 8))] * 95)
    run_and_replay(job)
    assert read_table_rows(spark, table) == as_multiset((at(1, 8), 1, 5, 100, 0.05))


def test_on_time_match_clears_open_item(
    spark, inbox, table, checkpoint, run_and_replay
):
    items = inbox("id int, sent timestamp_ntz")
    matches = inbox("id int, booked timestamp_ntz", "m")
    streams = items.stream, matches.stream
    job = with_drain_trigger(
        track_open_items, *streams, table, checkpoint, ["id"], "sent", "booked"
    )
    items.deliver((1, at(1)), (2, at(1)))
    matches.deliver((3, at(1)))
    job()
    states = scan_table(spark, table).select("id", "item_state")
    assert rows(states) == as_multiset((1, "unbooked"), (2, "unbooked"), (3, "unknown"))
    items.deliver((3, at(5)))
    matches.deliver((1, at(2)), (2, at(2, 1)))
    run_and_replay(job)
    assert read_table_rows(spark, table) == as_multiset(
        (2, "late", at(1), at(2, 1), jan(1))
    )


def test_track_open_items_prunes_unaffected_month_partitions(
    spark, inbox, table, checkpoint, run_and_replay
):
    items = inbox("id int, sent timestamp_ntz")
    matches = inbox("id int, booked timestamp_ntz", "m")
    streams = items.stream, matches.stream
    job = with_drain_trigger(
        track_open_items, *streams, table, checkpoint, ["id"], "sent", "booked"
    )
    february = at(1).replace(month=2)
    march = at(1).replace(month=3)
    items.deliver((1, at(1)), (2, march))
    job()
    (january_file,) = [
        local_path(f) for f in table_files(spark, table) if f"={jan(1)}" in f
    ]
    original_bytes = january_file.read_bytes()
    # Deliberately corrupt the January file so the batch fails if it reads that partition.
    january_file.write_bytes(bytes(len(original_bytes)))
    items.deliver((2, february))
    run_and_replay(job)
    january_file.write_bytes(original_bytes)
    assert read_table_rows(spark, table) == as_multiset(
        (1, "unbooked", at(1), None, jan(1)),
        (2, "unbooked", february, None, february.date()),
    )
