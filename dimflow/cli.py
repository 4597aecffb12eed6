"""Command-line entry points for the jobs that a scheduler runs.

The options that describe a dimension default to the bank's customer dimension.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dimflow.operators.sizing import MIB
from dimflow.plans import csv_jobs, dimension_loads, history_jobs, history_upkeep
from dimflow.plans.catch_up import catch_up, load_extracts
from dimflow.plans.daily_close import daily_close
from dimflow.plans.layered import layered_report
from dimflow.plans.reports import join_facts_as_of
from dimflow.queries import all_queries
from dimflow.queries.bank import CUSTOMER_SPEC, POSTING_SPEC, SCHEMAS
from dimflow.queries.files.exchange import CSV_FIELDS
from dimflow.session import build_session
from dimflow.sources.catalog import Warehouse, describe_table, register_table
from dimflow.sources.delimited import CsvTree, Dialect
from dimflow.sources.layout import compact
from dimflow.sources.partition_catalog import list_superseded_folders
from dimflow.sources.tables import overwrite_table, scan_parquet
from dimflow.spec import DimensionSpec
from dimflow.streaming.ingest import stream_ingest
from dimflow.streaming.runner import AVAILABLE_NOW, FIVE_MINUTES

Job = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Job, Sequence[Option]]] = {}


def _build_option(flag: str, description: str, **kwargs: object) -> Option:
    """Build an argparse option. Flags are required unless they define a default or an action."""
    if flag.startswith("--") and not kwargs.keys() & {"default", "action"}:
        kwargs["required"] = True
    return flag, {"help": description, **kwargs}


def _register_command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _dialect_options(prefix: str) -> tuple[Option, ...]:
    return (
        _build_option(
            f"--{prefix}-delimiter", "between fields", default=Dialect.delimiter
        ),
        _build_option(f"--{prefix}-quote", "around fields", default=Dialect.quote),
        _build_option(
            f"--{prefix}-escape", "before a quote in a field", default=Dialect.escape
        ),
        _build_option(
            f"--{prefix}-header",
            "files name their fields",
            action=_BOOLEAN_FLAG,
            default=True,
        ),
    )


_BOOLEAN_FLAG = argparse.BooleanOptionalAction
_END_STYLES = ("inclusive", "exclusive")
_SOURCE_OPTION = _build_option("--source", "Parquet folder or table to read")
_TABLE_OPTION = _build_option("--table", "table to write")
_SPEC_OPTIONS = (
    _build_option(
        "--keys", "business key columns", nargs="+", default=CUSTOMER_SPEC.keys
    ),
    _build_option(
        "--tracked",
        "columns that start a new version",
        nargs="+",
        default=CUSTOMER_SPEC.tracked,
    ),
    _build_option(
        "--end-style",
        "meaning of the end date",
        choices=_END_STYLES,
        default="inclusive",
    ),
    _build_option(
        "--empty-is-a-value", "tell empty text from null", action="store_true"
    ),
    _build_option("--strict-dates", "refuse backdated changes", action="store_true"),
)
_ORDER_BY_OPTION = _build_option(
    "--order-by", "columns that choose among a key's rows", nargs="+", default=()
)
_LOAD_DATE_OPTION = _build_option(
    "--load-date", "default: today in UTC", type=date.fromisoformat, default=None
)
_LOAD_OPTIONS = (_SOURCE_OPTION, _LOAD_DATE_OPTION, _ORDER_BY_OPTION, *_SPEC_OPTIONS)
_NEW_COLUMNS_OPTION = _build_option(
    "--new-columns", "batch columns that the table gains", nargs="+", default=()
)
_CSV_TREE_OPTIONS = (
    _build_option("--source", "root folder or storage URI of the files"),
    _build_option("--folders", "wildcard for folders under the root", default=""),
    _build_option("--files", "wildcard for file names", default="*"),
    _build_option(
        "--fields", "names of a record's fields", nargs="+", default=CSV_FIELDS
    ),
    *_dialect_options("source"),
    _build_option(
        "--sink-schema",
        "fields to convert and keep, as DDL; default: all text",
        default=None,
    ),
    _build_option(
        "--truncation",
        "cut values to fit, or else fail",
        action=_BOOLEAN_FLAG,
        default=True,
    ),
)


@_register_command(
    "merge-load",
    *_LOAD_OPTIONS,
    _TABLE_OPTION,
    _NEW_COLUMNS_OPTION,
    _build_option(
        "--known-only", "ignore members without an active row", action="store_true"
    ),
)
def _merge_load(spark: SparkSession, args: Namespace) -> None:
    """Expire changed members of a Type 2 dimension and add their new versions."""
    dimension_loads.merge_load(
        spark,
        args.source,
        args.table,
        _build_spec(args),
        _resolve_load_date(args),
        order_by=args.order_by,
        new_columns=args.new_columns,
        add_new_keys=not args.known_only,
    )


@_register_command("append-load", *_LOAD_OPTIONS, _TABLE_OPTION)
def _append_load(spark: SparkSession, args: Namespace) -> None:
    """Append closing rows and new versions to an insert-only history."""
    dimension_loads.append_only_load(
        spark,
        args.source,
        args.table,
        _build_spec(args),
        _resolve_load_date(args),
        order_by=args.order_by,
    )


@_register_command("snapshot-load", *_LOAD_OPTIONS, _TABLE_OPTION, _NEW_COLUMNS_OPTION)
def _snapshot_load(spark: SparkSession, args: Namespace) -> None:
    """Bring a one-row-per-member reporting snapshot up to date."""
    dimension_loads.snapshot_load(
        spark,
        args.source,
        args.table,
        _build_spec(args),
        _resolve_load_date(args),
        order_by=args.order_by,
        new_columns=args.new_columns,
    )


@_register_command(
    "daily-close",
    *_LOAD_OPTIONS,
    _build_option("--history", "insert-only history table"),
    _build_option("--snapshot", "reporting snapshot table"),
    _build_option("--facts", "Parquet folder or table of the facts to report"),
    _build_option("--measure", "fact column to add up", default=POSTING_SPEC.measure),
    _build_option("--table", "report table to write"),
)
def _daily_close(spark: SparkSession, args: Namespace) -> None:
    """Load the history and the snapshot, then report the facts against both."""
    daily_close(
        spark,
        args.source,
        args.history,
        args.snapshot,
        _build_spec(args),
        _resolve_load_date(args),
        facts=args.facts,
        measure=args.measure,
        report=args.table,
        order_by=args.order_by,
    )


@_register_command(
    "catch-up",
    _SOURCE_OPTION,
    _TABLE_OPTION,
    _build_option("--arrived-at", "arrival column"),
    _ORDER_BY_OPTION,
    *_SPEC_OPTIONS,
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the merge load for each arrival day of a feed that is not loaded yet."""
    catch_up(
        spark,
        args.source,
        args.table,
        _build_spec(args),
        args.arrived_at,
        args.order_by,
    )


@_register_command(
    "load-extracts",
    _SOURCE_OPTION,
    _build_option("--manifest", "Parquet folder or table that lists the extracts"),
    _TABLE_OPTION,
    _ORDER_BY_OPTION,
    *_SPEC_OPTIONS,
)
def _load_extracts(spark: SparkSession, args: Namespace) -> None:
    """Merge listed extracts in order; a full one closes the members that it lacks."""
    load_extracts(
        spark, args.source, args.manifest, args.table, _build_spec(args), args.order_by
    )


@_register_command(
    "roll-back",
    _TABLE_OPTION,
    _build_option("--load-seq", "number of the faulty load", type=int),
    *_SPEC_OPTIONS,
)
def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Undo one load of an insert-only history by appending to it."""
    history_upkeep.roll_back_load(spark, args.table, _build_spec(args), args.load_seq)


@_register_command(
    "archive",
    _TABLE_OPTION,
    _build_option("--facts", "Parquet folder or table of the facts that need versions"),
    _build_option("--date-column", "the facts' date", default=POSTING_SPEC.day),
    _build_option("--archive", "table that takes the moved versions"),
    _build_option(
        "--retention-date",
        "versions that end earlier may move",
        type=date.fromisoformat,
    ),
    *_SPEC_OPTIONS,
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move expired versions that no fact needs from a dimension to its archive."""
    tables = args.table, args.facts, args.archive
    history_upkeep.archive_versions(
        spark, *tables, _build_spec(args), args.date_column, args.retention_date
    )


@_register_command(
    "cut-over",
    _SOURCE_OPTION,
    _build_option("--history", "empty table for the insert-only history"),
    _build_option("--snapshot", "reporting snapshot table to replace"),
    *_SPEC_OPTIONS,
)
def _cut_over(spark: SparkSession, args: Namespace) -> None:
    """Migrate a dimension kept by merges to an insert-only history and a snapshot."""
    history_upkeep.cut_over(
        spark, args.source, args.history, args.snapshot, _build_spec(args)
    )


@_register_command(
    "backfill",
    _SOURCE_OPTION,
    _TABLE_OPTION,
    _build_option("--date-column", "column with the day from which a record holds"),
    _build_option("--untracked", "further columns to keep", nargs="+", default=()),
    _ORDER_BY_OPTION,
    *_SPEC_OPTIONS,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build a whole Type 2 history from a feed of dated records."""
    history_jobs.backfill(
        spark,
        args.source,
        args.table,
        _build_spec(args),
        args.date_column,
        args.order_by,
        args.untracked,
    )


@_register_command(
    "fact-join",
    _build_option("--facts", "Parquet folder or table of the facts"),
    _build_option(
        "--dimension",
        "Parquet folder or table of a dimension or an insert-only history",
    ),
    _build_option(
        "--reporting-date",
        "day on which to read the dimension",
        type=date.fromisoformat,
    ),
    _build_option(
        "--columns",
        "dimension columns to add",
        nargs="+",
        default=CUSTOMER_SPEC.tracked,
    ),
    _TABLE_OPTION,
    *_SPEC_OPTIONS,
)
def _fact_join(spark: SparkSession, args: Namespace) -> None:
    """Join facts to a dimension as it stood on one reporting date."""
    joined = join_facts_as_of(
        spark,
        args.facts,
        args.dimension,
        _build_spec(args),
        args.reporting_date,
        args.columns,
    )
    overwrite_table(joined, args.table)


@_register_command(
    "layered-report",
    _build_option("--postings", "Parquet folder of the raw postings"),
    _build_option("--dimension", "Parquet folder or table of the dimension"),
    _build_option("--database", "database for the bronze, silver and gold tables"),
    _build_option("--output-root", "folder or storage URI of that database"),
    *_SPEC_OPTIONS,
)
def _layered_report(spark: SparkSession, args: Namespace) -> None:
    """Take raw postings through reconciled bronze, silver and gold tables."""
    warehouse = Warehouse.open(spark, args.database, args.output_root)
    schema = SCHEMAS["postings"]
    layered_report(
        warehouse,
        args.postings,
        schema,
        POSTING_SPEC,
        args.dimension,
        _build_spec(args),
    )
    _show_location(spark, warehouse.table("gold"))


@_register_command(
    "copy-csv",
    *_CSV_TREE_OPTIONS,
    _build_option("--sink", "root folder or storage URI of the copies"),
    *_dialect_options("sink"),
    _build_option("--bare-nulls", "write nulls without quotes", action="store_true"),
    _build_option(
        "--name", "rejected records go to <name>_quarantine", default="csv_copy"
    ),
)
def _copy_csv(spark: SparkSession, args: Namespace) -> None:
    """Copy a tree of CSV files, keeping relative paths and quoting every value."""
    dialect = replace(_build_dialect(args, "sink"), quote_nulls=not args.bare_nulls)
    csv_jobs.copy_dataset(
        spark,
        _build_csv_tree(args),
        args.sink,
        args.name,
        dialect,
        args.sink_schema,
        args.truncation,
    )


@_register_command(
    "land-csv",
    *_CSV_TREE_OPTIONS,
    _TABLE_OPTION,
    _build_option(
        "--id-field", "field of plain digits; empty for none", default=CSV_FIELDS[0]
    ),
)
def _land_csv(spark: SparkSession, args: Namespace) -> None:
    """Land a tree of CSV files as one Parquet table, quarantining bad records."""
    csv_jobs.csv_to_parquet(
        spark,
        _build_csv_tree(args),
        args.table,
        args.id_field,
        args.sink_schema,
        args.truncation,
    )


@_register_command(
    "ingest",
    _build_option("--source", "folder in which Parquet files arrive"),
    _build_option(
        "--schema",
        "their columns as DDL; default: postings",
        default=SCHEMAS["postings"],
    ),
    _build_option(
        "--arrived-at", "column whose day partitions the table", default="received_at"
    ),
    _build_option("--checkpoint", "folder in which the stream keeps its progress"),
    _build_option(
        "--drain",
        "stop once everything that has arrived is ingested",
        action="store_true",
    ),
    _TABLE_OPTION,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append arriving files to a bronze table every five minutes, exactly once."""
    stream = spark.readStream.schema(args.schema).parquet(args.source)
    with_ingest_date = stream.withColumn("ingest_date", F.to_date(args.arrived_at))
    interval = AVAILABLE_NOW if args.drain else FIVE_MINUTES
    query = stream_ingest(
        with_ingest_date,
        args.table,
        args.checkpoint,
        ["ingest_date"],
        interval=interval,
    )
    query.awaitTermination()


@_register_command(
    "compact",
    _TABLE_OPTION,
    _build_option(
        "--min-files", "rewrite partitions with this many files", type=int, default=10
    ),
    _build_option("--target-mib", "file size to aim for", type=int, default=512),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fragmented partitions of a table."""
    compact(spark, args.table, args.min_files, args.target_mib * MIB).filter(
        "compacted"
    ).show()


@_register_command(
    "superseded",
    _build_option("name", "table to look at"),
    _build_option("--days", "leave out folders younger than this", type=int, default=7),
)
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of earlier writes that a table no longer reads."""
    for folder in list_superseded_folders(spark, args.name, timedelta(days=args.days)):
        print(folder)


@_register_command(
    "query",
    _build_option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="name"
    ),
    _build_option("--data-dir", "folder of the bank's tables"),
    _build_option(
        "--output", "new Parquet folder for the result; default: show it", default=None
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"dimflow {args.command}")
    for name, path in args.attach:
        register_table(spark, name, path, scan_parquet(spark, path).schema)
    args.job(spark, args)
    if "table" in args:
        _show_location(spark, args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimflow", description=__doc__)
    parser.add_argument(
        "--attach",
        nargs=2,
        metavar=("TABLE", "FOLDER"),
        action="append",
        default=[],
        help="first enter an unpartitioned Parquet folder in the catalog under this name",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _build_spec(args: Namespace) -> DimensionSpec:
    return replace(
        CUSTOMER_SPEC,
        keys=args.keys,
        tracked=args.tracked,
        end_style=args.end_style,
        empty_is_null=not args.empty_is_a_value,
        strict_dates=args.strict_dates,
    )


def _resolve_load_date(args: Namespace) -> date:
    """Resolve the load date (default: today in UTC) once, so it stays fixed past midnight."""
    return args.load_date or datetime.now(timezone.utc).date()


def _build_csv_tree(args: Namespace) -> CsvTree:
    dialect = _build_dialect(args, "source")
    return CsvTree(args.source, args.fields, args.folders, args.files, dialect=dialect)


def _build_dialect(args: Namespace, prefix: str) -> Dialect:
    option_names = ("delimiter", "quote", "escape", "header")
    return Dialect(**{name: getattr(args, f"{prefix}_{name}") for name in option_names})


def _show_location(spark: SparkSession, table: str) -> None:
    print(f"{table} is at {describe_table(spark, table).location}")
