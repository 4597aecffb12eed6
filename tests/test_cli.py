"""End-to-end tests that invoke each CLI command as a scheduler would."""

import shlex
import shutil
from pathlib import Path

import pytest

from dimflow.cli import main
from dimflow.queries import all_queries
from dimflow.queries.bank import SCHEMAS, copy_table
from dimflow.sources.tables import overwrite_table, scan_table
from tests.support import OPEN_END_DATE, jan, local_path, table_files

LOAD_ARGS = (
    "--source {data}/customer_batch.parquet --load-date 2026-02-28 --order-by record_id"
)
FEED_ARGS = "--source {data}/customer_feed.parquet --order-by feed_id"


@pytest.fixture
def run(warehouse, small_tables, tmp_path):
    placeholders = {"data": small_tables, "db": warehouse.database, "tmp": tmp_path}
    return lambda command: main(
        [arg.format(**placeholders) for arg in shlex.split(command)]
    )


def test_history_commands(spark, warehouse, small_tables, run):
    history_table = copy_table(warehouse, small_tables, "dim_customer_hist")
    snapshot_table = copy_table(warehouse, small_tables, "dim_customer_active")
    n_rows = scan_table(spark, history_table).count()
    run(f"append-load --table {history_table} {LOAD_ARGS}")
    assert scan_table(spark, history_table).count() > n_rows
    table_args = f"--history {history_table} --snapshot {snapshot_table} --table {warehouse.table('report')}"
    run(f"daily-close {table_args} {LOAD_ARGS} --facts {small_tables}/postings.parquet")
    assert not scan_table(spark, warehouse.table("report")).isEmpty()


def test_cutover_rollback_and_archive_commands(spark, frame, warehouse, run):
    versions = [
        (1, "a", "b", "SME", jan(1), jan(9), "N"),
        (1, "a", "b", "", jan(10), OPEN_END_DATE, "Y"),
    ]
    for name in ("dim", "now"):
        overwrite_table(
            frame(SCHEMAS["dim_customer"], *versions), warehouse.table(name)
        )
    overwrite_table(frame(SCHEMAS["dim_customer_hist"]), warehouse.table("log"))
    run("cut-over --source {db}.dim --history {db}.log --snapshot {db}.now")
    run("roll-back --table {db}.log --load-seq 2")
    run(
        "archive --table {db}.dim --facts {db}.now --date-column effective_from "
        "--archive {db}.old --retention-date 2026-02-01"
    )
    counts = [
        scan_table(spark, warehouse.table(t)).count()
        for t in ("log", "now", "dim", "old")
    ]
    assert counts == [5, 1, 1, 1]


def test_csv_commands(spark, warehouse, tmp_path, run):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("customer_id,customer_name,city\n07,xx,y\n")
    run(
        "copy-csv --source {tmp}/in --sink {tmp}/out --name {db}.copy --sink-delimiter ; "
        "--no-sink-header --sink-schema 'customer_id int, customer_name char(1), city string'"
    )
    assert (tmp_path / "out" / "a.csv").read_text() == '"7";"x";"y"\n'
    run(
        "land-csv --source {tmp}/out --source-delimiter ; --no-source-header --table {db}.landed"
    )
    assert scan_table(spark, warehouse.table("landed")).collect() == [
        ("a.csv", 7, "x", "y")
    ]


def test_maintenance_commands(spark, warehouse, small_tables, tmp_path, run, capsys):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{small_tables}/customer_feed.parquet", tmp_path / "in")
    run(
        "ingest --source {tmp}/in --schema 'feed_id bigint, received_at timestamp_ntz' "
        "--checkpoint {tmp}/checkpoint --drain --table {db}.bronze"
    )
    files = table_files(spark, warehouse.table("bronze"))
    ingested_dirs = {local_path(file).parents[1] for file in files}
    run("compact --table {db}.bronze --min-files 1")
    capsys.readouterr()
    run("superseded {db}.bronze --days 0")
    assert set(map(local_path, capsys.readouterr().out.splitlines())) == ingested_dirs


def test_query_command_prints_results(run, capsys):
    run("query dimension_growth --data-dir {data}")
    assert "total_bytes" in capsys.readouterr().out


def test_layered_report_writes_under_output_root(spark, warehouse, tmp_path, run):
    run(
        "layered-report --postings {data}/postings.parquet --dimension {data}/dim_customer.parquet "
        "--database {db}_layers --output-root {tmp}/layers"
    )
    files = table_files(spark, f"{warehouse.database}_layers.gold")
    assert files and all(
        local_path(file).is_relative_to(tmp_path / "layers") for file in files
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []
