"""Customer CSV jobs: file selection, copy, landing, upsert and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import conversion
from dimflow.operators.file_inventory import profile_small_files
from dimflow.plans.csv_jobs import (
    copy_dataset,
    csv_to_parquet,
    describe_files,
    upsert_from_files,
)
from dimflow.queries.bank import CUSTOMER_COLUMNS, SCHEMAS, read_table
from dimflow.sources.catalog import Warehouse
from dimflow.sources.delimited import (
    MALFORMED,
    CsvTree,
    Dialect,
    lossless_dialect,
    scan_delimited,
    scan_file_tree,
    write_delimited,
)
from dimflow.sources.file_tree import FILE_PATH, list_files, unpack_files
from dimflow.sources.tables import overwrite_table

CSV_FIELDS = ("customer_id", "customer_name", "city")
CSV_FOLDER = "customers"

_SINK_SCHEMA = (
    "record_id BIGINT, customer_name VARCHAR(20), credit_limit INT, customer_since DATE, "
    "is_resident STRING"
)


def file_tree_selection(
    spark: SparkSession,
    data_dir: str,
    folder_glob: str = "customers/zone=*",
    file_glob: str = "delta_*.csv",
) -> DataFrame:
    """Return the size and record counts of each file matching the folder and file globs."""
    root = _unpack_csv_tree(Warehouse.scratch(spark, "file_selection"), data_dir)
    return describe_files(spark, CsvTree(root, CSV_FIELDS, folder_glob, file_glob))


def inbox_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and small files per CSV folder, using only the file listing."""
    files = list_files(
        spark, _unpack_csv_tree(Warehouse.scratch(spark, "inbox_profile"), data_dir)
    )
    folder = F.regexp_replace(FILE_PATH, r"/?[^/]*\z", "")
    return profile_small_files(files.withColumn("folder", folder), ["folder"])


def csv_tree_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the customer files to a sink with every value quoted, then read them back."""
    warehouse = Warehouse.scratch(spark, "tree_copy")
    source = CsvTree(
        f"{_unpack_csv_tree(warehouse, data_dir)}/{CSV_FOLDER}", CSV_FIELDS
    )
    sink = copy_dataset(
        spark, source, warehouse.folder("sink"), warehouse.table("customer_copy")
    )
    return (
        scan_file_tree(spark, sink)
        .drop(MALFORMED)
        .withColumnRenamed(FILE_PATH, "relative_path")
    )


def csv_typed_copy(
    spark: SparkSession, data_dir: str, allow_truncation: bool = True
) -> DataFrame:
    """Copy the customer files using the sink's schema and CSV dialect, then read them back."""
    warehouse = Warehouse.scratch(spark, "typed_copy")
    sink = copy_dataset(
        spark,
        CsvTree(f"{_unpack_csv_tree(warehouse, data_dir)}/{CSV_FOLDER}", CSV_FIELDS),
        warehouse.folder("sink"),
        warehouse.table("customer_copy"),
        Dialect(delimiter=";", quote="'", header=False, quote_nulls=False),
        "customer_id BIGINT, customer_name VARCHAR(20), city STRING",
        allow_truncation,
    )
    return scan_file_tree(spark, sink).select(
        F.col(FILE_PATH).alias("relative_path"),
        F.col("customer_id").cast("bigint"),
        *CSV_FIELDS[1:],
    )


def csv_to_parquet_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the customer files into one typed table and quarantine the rest."""
    warehouse = Warehouse.scratch(spark, "landing")
    tree = CsvTree(_unpack_csv_tree(warehouse, data_dir), CSV_FIELDS, CSV_FOLDER)
    landed = csv_to_parquet(
        spark, tree, warehouse.table("customer_records"), "customer_id"
    )
    return landed.withColumnRenamed(FILE_PATH, "source_file")


def csv_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's name and city from its latest file and return the customer table."""
    warehouse = Warehouse.scratch(spark, "csv_upsert")
    customer_table = warehouse.table("customers")
    snapshot = read_table(spark, data_dir, "dim_customer_active")
    overwrite_table(snapshot.select(*CUSTOMER_COLUMNS), customer_table)
    tree = CsvTree(_unpack_csv_tree(warehouse, data_dir), CSV_FIELDS, CSV_FOLDER)
    file_manifest = read_table(spark, data_dir, "customer_files")
    upserted = upsert_from_files(
        spark, tree, file_manifest, customer_table, "customer_id", "account_id"
    )
    # This report counts every existing customer found in a file as updated, even if unchanged.
    return upserted.replace("unchanged", "updated", ["action"])


def csv_quoted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension as fully quoted CSV and read it back in a lossless round trip."""
    dim = read_table(spark, data_dir, "dim_customer")
    folder = Warehouse.scratch(spark, "export").folder("dim_customer")
    dialect = lossless_dialect(dim)
    write_delimited(dim, folder, dialect)
    return scan_delimited(spark, folder, SCHEMAS["dim_customer"], dialect)


def convert_types(
    spark: SparkSession, data_dir: str, allow_truncation: bool = True
) -> DataFrame:
    """Cast raw batch columns to the sink schema, flagging truncated or unparseable values."""
    batch = read_table(spark, data_dir, "customer_batch")
    return conversion.convert_types(batch, _SINK_SCHEMA, allow_truncation)


def _unpack_csv_tree(warehouse: Warehouse, data_dir: str) -> str:
    """Extract the archived files into a directory tree and return its root path."""
    archive = read_table(warehouse.spark, data_dir, "customer_files")
    root = warehouse.folder("inbox")
    unpack_files(archive.select(FILE_PATH, "file_text"), root)
    return root
