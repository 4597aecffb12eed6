"""Tests for table and partition writes: overwrite scope, data preservation and crash recovery."""

from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriterV2
from pyspark.sql import functions as F

from dimflow.operators.reconcile import ReconciliationError
from dimflow.schema import SchemaMismatchError
from dimflow.session import materialize, new_scratch_path, session_settings
from dimflow.sources import append, layout, partition_catalog, partitions, tables
from dimflow.sources.append import append_table
from dimflow.sources.catalog import (
    Warehouse,
    describe_table,
    set_table_properties,
    table_property,
)
from dimflow.sources.partition_catalog import list_partitions, list_superseded_folders
from dimflow.sources.partitions import (
    OverwriteRefusedError,
    guarded_overwrite,
    overwrite_partitions,
)
from dimflow.sources.quarantine import quarantine_missing_keys, quarantine_table
from dimflow.sources.tables import overwrite_table, scan_source
from tests.support import (
    as_multiset,
    fail_first_task_attempt,
    find_file_scans,
    get_file_stats,
    rows,
    stopping_at,
    table_files,
    read_table_rows,
)

SCHEMA = "id bigint, part string"
EXISTING_ROWS = [(1, "a"), (2, "a"), (3, "it's a/b"), (4, None), (5, "d"), (6, "e")]


@pytest.fixture
def table(warehouse):
    return warehouse.table("target")


@pytest.fixture(params=["name", "path"])
def partitioned(request, frame, warehouse, table):
    if request.param == "name":
        overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"])
        return table
    frame(SCHEMA, *EXISTING_ROWS).write.parquet(
        warehouse.folder("target"), partitionBy="part"
    )
    return warehouse.folder("target")


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "job")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(root)


def test_checkpoint_dir_is_required_outside_local_mode():
    spark = mock.Mock(**{"conf.get.return_value": None})
    spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "job")


def test_warehouse_open_rejects_database_location_mismatch(spark, warehouse):
    assert Warehouse.open(spark, warehouse.database, warehouse.root) == warehouse
    with pytest.raises(ValueError, match="already exists"):
        Warehouse.open(spark, warehouse.database, warehouse.folder("elsewhere"))


def test_overwrite_can_read_from_target_table(spark, frame, warehouse, table):
    original_df = overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table)
    location = describe_table(spark, table).location
    files_before = get_file_stats(warehouse.root)
    assert rows(overwrite_table(original_df.filter("id < 3"), table)) == as_multiset(
        *EXISTING_ROWS[:2]
    )
    assert files_before.items() <= get_file_stats(warehouse.root).items()
    assert list_superseded_folders(spark, table) == []
    assert list_superseded_folders(spark, table, older_than=timedelta(0)) == [location]


def test_failed_or_rejected_overwrite_preserves_existing_rows(spark, frame, table):
    def fail_validation(_):
        raise ReconciliationError("rejected")

    stored_df = overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table)
    with pytest.raises(Exception, match="task failed"):
        overwrite_table(stored_df.filter("id < 5 OR raise_error('task failed')"), table)
    with pytest.raises(ReconciliationError):
        overwrite_table(stored_df.limit(1), table, check=fail_validation)
    assert read_table_rows(spark, table) == as_multiset(*EXISTING_ROWS)


def test_overwrite_replaces_schema_only_if_allowed(spark, frame, table):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(frame("id string", ("x",)), table, replace_schema=False)
    assert overwrite_table(frame("id string", ("x",)), table).dtypes == [
        ("id", "string")
    ]


@pytest.mark.parametrize("call", [1, 2])
def test_interrupted_schema_replacement_preserves_existing_rows(
    spark, frame, table, call
):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table)
    with stopping_at(tables, "alter_table", call):
        overwrite_table(frame("id string", ("x",)), table)
    assert read_table_rows(spark, table) == as_multiset(*EXISTING_ROWS)
    assert rows(overwrite_table(frame("id string", ("x",)), table)) == as_multiset(
        ("x",)
    )


def test_overwrite_preserves_table_properties(spark, frame, table):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"])
    set_table_properties(spark, table, {"loaded_through": "monday"})
    overwrite_table(frame(SCHEMA, (7, "a")), table)
    assert table_property(spark, table, "loaded_through") == "monday"


def test_max_tasks_limits_output_file_count(spark, table):
    overwrite_table(spark.range(0, 100, 1, 20), table, max_tasks=3)
    assert len(table_files(spark, table)) == 3


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_append_matches_columns_by_name(spark, frame, table, partition_by):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table, partition_by=partition_by)
    append_table(frame(SCHEMA, *EXISTING_ROWS, (9, "z")).select("part", "id"), table)
    assert read_table_rows(spark, table) == as_multiset(
        *EXISTING_ROWS, *EXISTING_ROWS, (9, "z")
    )
    with pytest.raises(SchemaMismatchError):
        append_table(frame("id bigint", (9,)), table)


def test_staging_folder_of_interrupted_append_is_not_superseded(spark, frame, table):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table)
    with stopping_at(append, "move_data_files"):
        append_table(frame(SCHEMA, (9, "z")), table)
    assert list_superseded_folders(spark, table, older_than=timedelta(0)) == []
    assert rows(append.open_for_update(spark, table)) == as_multiset(
        *EXISTING_ROWS, (9, "z")
    )


def test_append_does_not_duplicate_rows_on_task_retry(spark, frame, table):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"])
    append_table(
        fail_first_task_attempt(frame(SCHEMA, *EXISTING_ROWS).coalesce(1)), table
    )
    assert read_table_rows(spark, table) == as_multiset(*EXISTING_ROWS, *EXISTING_ROWS)


def test_overwrites_only_partitions_with_new_rows(spark, frame, partitioned):
    files_before = set(scan_source(spark, partitioned).inputFiles())
    untouched_files = {path for path in files_before if "part=a/" in path}
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        new_rows = [(7, "it's a/b"), (8, None), (9, "new")]
        overwrite_partitions(frame(SCHEMA, *new_rows), partitioned, ["part"])
    assert rows(scan_source(spark, partitioned)) == as_multiset(
        *EXISTING_ROWS[:2], *EXISTING_ROWS[4:], *new_rows
    )
    assert untouched_files and untouched_files <= set(
        scan_source(spark, partitioned).inputFiles()
    )


def test_partition_filter_prunes_unmatched_partitions(frame, table):
    stored_df = overwrite_table(
        frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"]
    )
    filtered_df = stored_df.filter(
        partitions.in_partitions(["part"], [("it's a/b",), (None,)])
    )
    assert rows(filtered_df) == as_multiset(*EXISTING_ROWS[2:4])
    assert len(filtered_df.inputFiles()) == 2


def test_guarded_overwrite_counts_only_replaced_partitions(
    spark, frame, warehouse, partitioned
):
    files_before = get_file_stats(warehouse.root)
    with pytest.raises(OverwriteRefusedError, match="2 of 5"):
        guarded_overwrite(frame(SCHEMA, (7, "a"), (8, None)), partitioned, ["part"])
    assert get_file_stats(warehouse.root) == files_before
    guarded_overwrite(
        frame(SCHEMA, (7, "a"), (8, "x"), (9, "y")), partitioned, ["part"]
    )
    assert scan_source(spark, partitioned).count() == 7


def test_guarded_overwrite_rejects_unpartitioned_target(spark, frame, warehouse, table):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table)
    files_before = get_file_stats(warehouse.root)
    for target in (table, describe_table(spark, table).location):
        with pytest.raises(OverwriteRefusedError, match="not partitioned"):
            guarded_overwrite(frame(SCHEMA, (7, "a")), target, ["part"])
    assert get_file_stats(warehouse.root) == files_before


def test_insert_into_cleared_partition_does_not_restore_deleted_rows(
    spark, frame, table
):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"])
    partitions.replace_partitions(frame(SCHEMA), table, scope=[("a",)])
    frame(SCHEMA, (7, "a")).write.insertInto(table)
    assert read_table_rows(spark, table) == as_multiset((7, "a"), *EXISTING_ROWS[2:])


def test_managed_table_files_are_never_deleted(spark, frame, warehouse, table):
    frame(SCHEMA, *EXISTING_ROWS).write.saveAsTable(table, partitionBy="part")
    files_before = get_file_stats(warehouse.root)
    partitions.replace_partitions(frame(SCHEMA, (7, "d")), table, scope=[("a",)])
    assert read_table_rows(spark, table) == as_multiset(
        *EXISTING_ROWS[2:4], (7, "d"), EXISTING_ROWS[5]
    )
    assert rows(overwrite_table(frame(SCHEMA, (8, "d")), table)) == as_multiset(
        (8, "d")
    )
    assert list_partitions(spark, table, ["part"]) == {("d",)}
    with pytest.raises(ValueError, match="managed"):
        overwrite_table(frame("id string, part string", ("x", "d")), table)
    assert files_before.items() <= get_file_stats(warehouse.root).items()


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_and_overwrite_preserve_orc_format(spark, frame, table, partition_by):
    frame(SCHEMA, *EXISTING_ROWS).write.saveAsTable(
        table, format="orc", partitionBy=partition_by
    )
    append_table(frame(SCHEMA, (7, "a"), (8, "z")), table)
    stored_df = overwrite_table(scan_source(spark, table).filter("id > 5"), table)
    assert rows(stored_df) == as_multiset((6, "e"), (7, "a"), (8, "z"))
    assert not describe_table(spark, table).is_external
    assert all(path.endswith(".orc") for path in table_files(spark, table))


def test_replace_partitions_uses_v2_overwrite_for_transactional_table(
    spark, frame, table
):
    stored_df = overwrite_table(
        frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"]
    )
    transactional_metadata = replace(describe_table(spark, table), file_format=None)
    with (
        mock.patch.object(
            partitions, "describe_table", return_value=transactional_metadata
        ),
        mock.patch.object(DataFrameWriterV2, "overwrite") as mock_overwrite,
    ):
        partitions.replace_partitions(frame(SCHEMA, (7, "d")), table, scope=[(None,)])
    assert rows(stored_df.filter(*mock_overwrite.call_args.args)) == as_multiset(
        (4, None), (5, "d")
    )


def test_only_overwritten_partition_folders_are_superseded(spark, frame, table):
    overwrite_table(frame(SCHEMA, *EXISTING_ROWS), table, partition_by=["part"])
    overwrite_partitions(frame(SCHEMA, (7, "a"), (8, "d")), table, ["part"])
    location = describe_table(spark, table).location
    assert list_superseded_folders(spark, table, timedelta(0)) == [
        f"{location}/part=a",
        f"{location}/part=d",
    ]


def test_file_listing_includes_empty_files_without_scanning(spark, frame, table):
    overwrite_table(frame(SCHEMA), table)
    append_table(frame(SCHEMA, *EXISTING_ROWS).coalesce(1), table)
    files_df = layout.list_table_files(spark, table)
    assert len(files_df.collect()) == 2 and not find_file_scans(files_df)


def test_quarantine_overwrites_rejected_rows_per_load_id(spark, frame, table):
    for load_id, key in [
        ("monday", None),
        ("tuesday", None),
        ("tuesday", None),
        ("monday", 1),
    ]:
        quarantine_missing_keys(frame(SCHEMA, (key, "a")), ["id"], table, load_id)
    assert read_table_rows(spark, quarantine_table(table)) == as_multiset(
        (None, "a", "missing_key", "tuesday")
    )


def test_quarantine_supports_schema_evolution(spark, frame, table):
    quarantine_missing_keys(frame(SCHEMA, (None, "a")), ["id"], table, "batch")
    quarantine_missing_keys(
        frame("id bigint, seq int", (None, 7)), ["id"], table, "feed"
    )
    rejected_df = scan_source(spark, quarantine_table(table)).select("part", "seq")
    assert rows(rejected_df) == as_multiset(("a", None), (None, 7))


def test_compaction_rewrites_only_fragmented_partitions_and_resumes_after_crash(
    spark, table
):
    partition_col = F.expr(
        "CASE WHEN id < 3 THEN 'tidy' WHEN id % 2 = 0 THEN 'crowded' END"
    )
    fragmented_df = spark.range(0, 400, 1, 12).withColumn("part", partition_col)
    tables.write_without_shuffle(fragmented_df, table, ["part"])
    untouched_files = {path for path in table_files(spark, table) if "tidy" in path}
    with stopping_at(partition_catalog, "alter_table", call=2):
        layout.compact(spark, table, min_files=10)
    assert read_table_rows(spark, table) == rows(fragmented_df)
    assert layout.compact(spark, table, min_files=10).filter("compacted").count() == 1
    assert read_table_rows(spark, table) == rows(fragmented_df)
    assert len(table_files(spark, table)) == 3 and untouched_files < table_files(
        spark, table
    )


def test_file_sizes_are_near_target_with_varying_compression(spark, table):
    target_bytes = 40_000
    partition_col = F.expr(
        "CASE WHEN id < 9 THEN 'tiny' WHEN id % 2 = 0 THEN 'repetitive' END"
    )
    text_col = F.expr("if(id % 2 = 0, repeat('x', 600), sha2(string(id), 256))")
    source_df = materialize(
        spark.range(16_000).withColumns({"text": text_col, "part": partition_col})
    )
    stored_df = layout.write_with_target_file_size(
        source_df, table, ["part"], target_bytes
    )
    assert rows(stored_df) == rows(source_df)
    for partition_stats in layout.partition_sizes(spark, table).collect():
        assert partition_stats.largest_file_bytes <= 1.5 * target_bytes
        assert partition_stats.n_files <= 1 + partition_stats.total_bytes // (
            target_bytes / 2
        )
