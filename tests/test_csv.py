"""Tests for CSV directory trees and type conversion. All names and bad records are synthetic."""

import random
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from dimflow.operators.conversion import convert_types
from dimflow.plans.csv_jobs import copy_dataset, csv_to_parquet, describe_files
from dimflow.schema import SchemaMismatchError
from dimflow.sources import delimited
from dimflow.sources.delimited import (
    CsvTree,
    Dialect,
    lossless_dialect,
    scan_delimited,
    scan_file_tree,
    write_delimited,
)
from dimflow.sources.file_tree import unpack_files, write_files
from dimflow.sources.quarantine import quarantine_table
from tests.awkward_tables import csv_line
from tests.support import as_multiset, fail_first_task_attempt, rows, read_table_rows

FIELDS = ["id", "name", "city"]
CSV_FILES = {
    "a.csv": 'id,name,city\n2,"say \\"hi\\"",\n\n1, b ,c\n3,short',
    "y=1/z/c d+%.csv": '\ufeffid,name,city\r\nx,"two\r\nlines",c\r\n\r\n',
    "y=1/header only.csv": "id,name,city",
    "y=1/_DONE": "",
    "y=1/_late/.old/10:30.csv": 'id,name,city\n7.5,5" disk,"cr\r"\n',
}


@pytest.fixture
def source(tmp_path):
    for name, text in CSV_FILES.items():
        path = tmp_path / "in put" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return f"file:{tmp_path}/in put"


def generate_random_strings(seed, count):
    rng = random.Random(seed)
    tokens = ['"', "\\", ",", " ", "\n", "\r\n", "\r", "N", "é", "#"]
    return [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(count)),
    ]


def test_copy_preserves_paths_and_row_order_and_is_idempotent(
    spark, warehouse, source, tmp_path
):
    table = warehouse.table("copy")
    sink = tmp_path / "out"
    for _ in range(2):
        copy_dataset(spark, CsvTree(source, FIELDS), sink.as_uri(), table)
    header = '"id","name","city"\n'
    output_files = [path for path in sink.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(sink)): path.read_bytes().decode() for path in output_files
    } == {
        "a.csv": header + '"2","say \\"hi\\"",""\n"1"," b ","c"\n',
        "y=1/z/c d+%.csv": header + '"x","two\r\nlines","c"\n',
        "y=1/header only.csv": header,
        "y=1/_DONE": "",
        "y=1/_late/.old/10:30.csv": header + '"7.5","5\\" disk","cr\r"\n',
    }
    rejected_rows = read_table_rows(spark, quarantine_table(table))
    assert rejected_rows == as_multiset(
        ("a.csv", "3,short", "wrong_field_count", "full")
    )


def test_copy_writes_sink_dialect(spark, warehouse, source, tmp_path):
    tree = CsvTree(source, FIELDS, recursive=False)
    dialect = Dialect(";", '"', '"', header=False)
    copy_dataset(spark, tree, str(tmp_path / "out"), warehouse.table("copy"), dialect)
    assert (
        tmp_path / "out/a.csv"
    ).read_text() == '"2";"say ""hi""";""\n"1";" b ";"c"\n'
    assert not (tmp_path / "out/y=1").exists()


def test_copy_rejects_sink_inside_source(spark, source):
    with pytest.raises(ValueError, match="outside"):
        copy_dataset(spark, CsvTree(source, FIELDS), f"{source}/copies", "unused")


def test_task_retry_writes_one_complete_file(spark, tmp_path):
    chunks = spark.range(0, 100, 1, 1).selectExpr(
        "'a.csv' AS path", "concat(id, ';') AS text"
    )
    assert write_files(fail_first_task_attempt(chunks), str(tmp_path)).collect() == [
        ("a.csv", 100)
    ]
    assert (tmp_path / "a.csv").read_text() == "".join(f"{n};" for n in range(100))


def test_unpack_files_rejects_path_traversal(frame, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        unpack_files(
            frame("path string, text string", ("../x", "")), str(tmp_path / "root")
        )


def test_csv_to_parquet_loads_or_quarantines_each_record_once(spark, warehouse, source):
    table = warehouse.table("landed")
    for _ in range(2):
        loaded = csv_to_parquet(spark, CsvTree(source, FIELDS), table, "id")
    assert rows(loaded) == as_multiset(
        ("a.csv", 2, 'say "hi"', None), ("a.csv", 1, " b ", "c")
    )
    rejected = spark.table(quarantine_table(table)).select(
        "file_path", "raw_id", "reasons"
    )
    assert rows(rejected) == as_multiset(
        ("a.csv", "3", "wrong_field_count"),
        ("y=1/z/c d+%.csv", "x", "bad_id"),
        ("y=1/_late/.old/10:30.csv", "7.5", "bad_id"),
    )


def test_copy_casts_to_sink_schema(spark, warehouse, source, tmp_path):
    table = warehouse.table("copy")
    dialect = Dialect(";", "'", header=False, quote_nulls=False)
    schema = "id int, name varchar(2), city string"
    copy = partial(
        copy_dataset, spark, CsvTree(source, FIELDS), f"{tmp_path}/out", table, dialect
    )
    copy(schema)
    assert (tmp_path / "out/a.csv").read_bytes() == b"'2';'sa';\n'1';' b';'c'\n"
    assert (tmp_path / "out/y=1/z/c d+%.csv").read_bytes() == b""
    rejected = spark.table(quarantine_table(table)).select(
        "file_path", "raw_id", "reasons"
    )
    assert rows(rejected) == as_multiset(
        ("a.csv", None, "wrong_field_count"), ("y=1/z/c d+%.csv", "x", "unconvertible")
    )
    with pytest.raises(Exception, match="would be truncated"):
        copy(schema, allow_truncation=False)


def test_csv_to_parquet_casts_to_sink_schema(spark, warehouse, source):
    tree = CsvTree(source, FIELDS)
    schema = "id decimal(3, 1), city varchar(1)"
    loaded = csv_to_parquet(spark, tree, warehouse.table("landed"), sink_schema=schema)
    assert rows(loaded.drop("file_path")) == as_multiset(
        (2, None), (1, "c"), (Decimal("7.5"), "c")
    )


def test_only_selected_files_are_parsed(spark, source, tmp_path):
    (tmp_path / "in put/y=1/unreadable.csv.gz").write_text("this is no gzip stream")
    selected = describe_files(spark, CsvTree(source, FIELDS, "y=*", "1*.csv"))
    assert rows(selected.drop("size_bytes")) == as_multiset(
        ("y=1/_late/.old/10:30.csv", 1, 0)
    )
    with pytest.raises(Exception, match="zlib"):
        describe_files(spark, CsvTree(source, FIELDS)).collect()


def test_typed_scan_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,city\r\n1,Oslo\r\n2,\r\n3,"cr\r"\r\n')
    for path in (tmp_path, tmp_path / "a.csv"):
        actual = scan_delimited(spark, str(path), "id int, city string")
        assert rows(actual) == as_multiset((1, "Oslo"), (2, None), (3, "cr\r"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_delimited(spark, str(tmp_path), "id int, city int").collect()
    with pytest.raises(FileNotFoundError):
        scan_delimited(spark, str(tmp_path / "absent"), "id int")


def test_export_quotes_all_values(frame, tmp_path):
    df = frame(
        "id int, name string, day date", (1, ' a "b" ', date(2026, 1, 2)), (2, "", None)
    )
    write_delimited(df.coalesce(1), str(tmp_path / "out"), lossless_dialect(df))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_bytes().split(b"\n") == [
        b'"id","name","day"',
        rb'"1"," a \"b\" ","2026-01-02"',
        rb'"2","","\\N"',
        b"",
    ]


def test_unmatched_wildcard_returns_no_rows(spark, source):
    assert describe_files(spark, CsvTree(source, FIELDS, "absent*")).isEmpty()
    assert describe_files(spark, CsvTree(source, FIELDS, "y=*", "absent*")).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_scan_preserves_arbitrary_quoted_text(spark, tmp_path, monkeypatch, line_end):
    monkeypatch.setattr(delimited, "_READ_BYTES", 61)
    records = list(zip(*[generate_random_strings(seed, 3000) for seed in range(3)]))
    text = line_end.join(map(csv_line, [FIELDS, *records]))
    (tmp_path / "f.csv").write_bytes(text.encode())
    expected = [
        ("f.csv", *[value or None for value in record], None) for record in records
    ]
    assert rows(scan_file_tree(spark, CsvTree(str(tmp_path), FIELDS))) == as_multiset(
        *expected
    )


def test_export_round_trips_arbitrary_text(spark, frame, tmp_path):
    df = frame(
        "a string, b string",
        *zip(generate_random_strings(1, 3000), generate_random_strings(2, 3000)),
        ("\r", ""),
    )
    dialect = lossless_dialect(df)
    export_dir = str(tmp_path / "export")
    write_delimited(df, export_dir, dialect)
    assert rows(scan_delimited(spark, export_dir, df.schema, dialect)) == rows(df)


@pytest.mark.parametrize(
    ("source_type", "value", "target_type", "expected", "truncated"),
    [
        ("string", " -12.9 ", "int", -12, True),
        ("string", "12.00", "int", 12, False),
        ("string", "1.239", "decimal(5, 2)", Decimal("1.23"), True),
        ("string", "1e3", "int", None, False),
        ("string", "2147483648.5", "int", None, False),
        ("double", -12.9, "int", -12, True),
        ("decimal(5, 3)", Decimal("1.239"), "decimal(5, 2)", Decimal("1.23"), True),
        ("string", "abcdef", "varchar(3)", "abc", True),
        ("string", "2024-02-29", "date", date(2024, 2, 29), False),
        ("string", "2024-02", "date", None, False),
        ("boolean", True, "string", "true", False),
    ],
)
def test_type_conversion(frame, source_type, value, target_type, expected, truncated):
    raw = frame(f"v {source_type}", (value,))
    assert convert_types(raw, f"v {target_type}").first() == (
        expected,
        truncated,
        expected is None,
    )
    strict = convert_types(raw, f"v {target_type}", allow_truncation=False)
    if truncated:
        with pytest.raises(Exception, match="would be truncated"):
            strict.collect()
    else:
        assert strict.first().v == expected


def test_boolean_to_numeric_cast_requires_opt_in(frame):
    raw = frame("v boolean", (True,))
    with pytest.raises(SchemaMismatchError):
        convert_types(raw, "v int")
    assert convert_types(raw, "v int", bool_as_number=True).first().v == 1
