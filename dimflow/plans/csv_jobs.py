"""Jobs that profile, copy, ingest and upsert directory trees of CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.text import parse_identifier
from dimflow.operators.conversion import convert_types
from dimflow.operators.dedup import latest_per_key
from dimflow.operators.joins import adaptive_join
from dimflow.operators.validation import is_accepted, validate
from dimflow.plans.dimension_loads import upsert_records
from dimflow.schema import Schema, as_struct
from dimflow.session import materialize
from dimflow.sources.delimited import (
    MALFORMED,
    CsvTree,
    Dialect,
    scan_file_tree,
    select_files,
)
from dimflow.sources.file_tree import FILE_PATH, is_data_file, unpack_files, write_files
from dimflow.sources.filesystem import qualify_path
from dimflow.sources.quarantine import write_quarantine, store_validated


def describe_files(spark: SparkSession, tree: CsvTree) -> DataFrame:
    """Return ``size_bytes``, ``n_records`` and ``n_malformed`` per selected file, even if empty."""
    counts = (
        scan_file_tree(spark, tree)
        .groupBy(FILE_PATH)
        .agg(
            F.count_if(F.isnull(MALFORMED)).alias("n_records"),
            F.count(MALFORMED).alias("n_malformed"),
        )
    )
    return select_files(spark, tree).join(counts, FILE_PATH, "left").fillna(0)


def copy_dataset(
    spark: SparkSession,
    source: CsvTree,
    sink_root: str,
    name: str,
    sink_dialect: Dialect = Dialect(),
    sink_schema: Schema | None = None,
    allow_truncation: bool = True,
) -> CsvTree:
    """Copy each selected file to the same relative path under ``sink_root``, quoting every value.

    Both roots may be storage URIs. The task that reads a file also writes its copy, preserving
    record order without a shuffle or cache. If ``sink_schema`` is given, records are cast with
    :func:`convert_types`. Malformed and unconvertible records are written to the table
    ``<name>_quarantine``. A rerun overwrites the copies. Returns a :class:`CsvTree` for the sink.
    """
    if f"{qualify_path(spark, sink_root)}/".startswith(
        f"{qualify_path(spark, source.root)}/"
    ):
        raise ValueError("the sink must lie outside the source tree")
    fields = as_struct(sink_schema).names if sink_schema else list(source.fields)
    header = sink_dialect.header_line(fields)
    line = F.when(
        is_accepted(), sink_dialect.quoted_line([F.col(field) for field in fields])
    )
    records = validate(
        *_read_typed_records(spark, source, sink_schema, allow_truncation)
    )
    diagnostic_cols = [
        c for c in records.columns if c not in (FILE_PATH, *fields, "failed")
    ]
    lines = records.select(
        FILE_PATH,
        line.alias("line"),
        *[F.when(~is_accepted(), F.col(c)).alias(c) for c in diagnostic_cols],
    )
    write_results = materialize(write_files(lines, sink_root, header))
    write_quarantine(write_results.filter(F.isnull("n_pieces")).drop("n_pieces"), name)
    # Write files without records last so a completion marker never appears before its data.
    is_marker = (F.col("size_bytes") == 0) & ~F.col(FILE_PATH).endswith(".csv")
    copied_files = write_results.filter(F.isnotnull("n_pieces"))
    remaining_files = select_files(spark, source).join(
        copied_files, FILE_PATH, "left_anti"
    )
    content = F.when(is_marker, "").otherwise(header).alias("content")
    unpack_files(
        remaining_files.filter(is_marker | is_data_file()).select(FILE_PATH, content),
        sink_root,
    )
    return CsvTree(sink_root, fields, dialect=sink_dialect)


def csv_to_parquet(
    spark: SparkSession,
    tree: CsvTree,
    table: str,
    id_field: str | None = None,
    sink_schema: Schema | None = None,
    allow_truncation: bool = True,
) -> DataFrame:
    """Ingest the CSV files into a Parquet table and return it.

    Fields are cast to ``sink_schema`` if given, and otherwise remain strings. ``id_field`` must
    contain only digits and is parsed as a number. Every record is either loaded or quarantined
    with its file path, raw values and reason: ``wrong_field_count``, ``unconvertible`` or
    ``bad_id``. A rerun overwrites both outputs.
    """
    records, rules = _read_typed_records(spark, tree, sink_schema, allow_truncation)
    if id_field:
        raw_id = F.col(f"raw_{id_field}" if sink_schema else id_field)
        records = records.withColumns(
            {f"raw_{id_field}": raw_id, id_field: parse_identifier(raw_id)}
        )
        rules["bad_id"] = F.isnull(MALFORMED) & F.isnull(id_field)
    fields = as_struct(sink_schema).names if sink_schema else tree.fields
    return store_validated(
        validate(records, rules).drop("failed"), table, [FILE_PATH, *fields]
    )


def upsert_from_files(
    spark: SparkSession,
    tree: CsvTree,
    deliveries: DataFrame,
    table: str,
    id_field: str,
    key: str,
) -> DataFrame:
    """Upsert each key's record from its latest file (SCD Type 1) and return the table.

    ``deliveries`` maps each ``file_path`` to its ``modified_at``, because the filesystem timestamp
    only reflects the last copy. ``id_field`` in the files maps to the table's ``key``. Ties are
    broken by greatest path, then greatest values. Records are staged in ``<table>_landed``.
    """
    staged = csv_to_parquet(spark, tree, f"{table}_landed", id_field)
    timestamped = adaptive_join(
        staged, deliveries.select(FILE_PATH, "modified_at"), [FILE_PATH]
    )
    latest_records = latest_per_key(
        timestamped, [id_field], ["modified_at", FILE_PATH]
    ).select(*tree.fields)
    records = latest_records.withColumnRenamed(id_field, key)
    return upsert_records(records, table, [key])


def _read_typed_records(
    spark: SparkSession, tree: CsvTree, schema: Schema | None, allow_truncation: bool
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the records, cast to ``schema`` if given, and their rejection rules."""
    records = scan_file_tree(spark, tree)
    rules = {"wrong_field_count": F.isnotnull(MALFORMED)}
    if schema is None:
        return records, rules
    sanitized = records.withColumns(
        {c: F.when(F.isnull(MALFORMED), F.col(c)) for c in tree.fields}
    )
    passthrough_cols = [
        FILE_PATH,
        MALFORMED,
        *[F.col(c).alias(f"raw_{c}") for c in tree.fields],
    ]
    converted = convert_types(
        sanitized, schema, allow_truncation, keep=passthrough_cols
    ).drop("truncated")
    return converted, {**rules, "unconvertible": F.col("failed")}
