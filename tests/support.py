"""Shared test helpers for result comparison, query plan inspection and failure injection."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from dimflow.queries.bank import SCHEMAS, table_path
from dimflow.session import session_settings
from dimflow.sources.tables import scan_table

OPEN_END_DATE = date(9999, 12, 31)


def jan(day):
    return date(2026, 1, day)


def feb(day):
    return date(2026, 2, day)


def rows(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def as_multiset(*items):
    return Counter(items)


def read_table_rows(spark, table):
    return rows(scan_table(spark, table))


def table_files(spark, table):
    return set(scan_table(spark, table).inputFiles())


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def get_file_stats(directory):
    """Return the size and modification time of every file under a directory."""
    files = [path for path in local_path(str(directory)).rglob("*") if path.is_file()]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("simulated loss of a task")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(df, node_type):
    """Return the ``node_type`` nodes in the executed plan of ``df``, excluding reused exchanges."""

    def visit(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return visit(node.plan())
        children = [
            seq.apply(i)
            for seq in (node.children(), node.subqueries())
            for i in range(seq.size())
        ]
        matches = [match for child in children for match in visit(child)]
        return [node, *matches] if class_name == node_type else matches

    return visit(df._jdf.queryExecution().executedPlan())


def find_file_scans(df):
    """Return the file scans in the executed plan of ``df``, excluding reused exchanges."""
    return [scan.toString() for scan in find_plan_nodes(df, "FileSourceScanExec")]


@contextmanager
def watching_writes(on_write):
    """Call ``on_write`` with every DataFrame that is written within the block."""
    write = DataFrame.write.fget
    with mock.patch.object(
        DataFrame, "write", property(lambda df: on_write(df) or write(df))
    ):
        yield


@contextmanager
def shuffles_of(column):
    """Record the row counts of shuffles containing ``column`` for each write or ``take``."""
    counts, take = [], DataFrame.take

    def record_counts(df):
        # Disable AQE, which drops shuffles from the plan when it propagates an empty result.
        with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            (executed_df := df.select("*")).collect()
        for shuffle in find_plan_nodes(executed_df, "ShuffleExchangeExec"):
            if f"{column}:" in shuffle.schema().catalogString():
                counts.append(shuffle.metrics().apply("shuffleRecordsWritten").value())

    with mock.patch.object(
        DataFrame, "take", lambda df, n: record_counts(df) or take(df, n)
    ):
        with watching_writes(record_counts):
            yield counts


def run_sql(data_dir, sql):
    """Run ``sql`` against the bank tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` equals the SQL result, ignoring row order; only floats use a tolerance."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    exact_mask = [dtype != "double" for _, dtype in df.dtypes]

    def sort_key(row):
        return [repr(value) for value, is_exact in zip(row, exact_mask) if is_exact]

    def with_float_tolerance(row):
        return tuple(
            pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v for v in row
        )

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert actual == [
        with_float_tolerance(row) for row in sorted(expected, key=sort_key)
    ]


@contextmanager
def stopping_at(target, func_name, call=1):
    """Simulate a crash before the ``call``-th call to ``target.func_name``; the block must raise."""
    original, calls = getattr(target, func_name), []

    def inject_failure(*args, **kwargs):
        calls.append(args)
        if len(calls) >= call:
            raise RuntimeError("simulated stop")
        return original(*args, **kwargs)

    with mock.patch.object(target, func_name, inject_failure):
        with pytest.raises(Exception, match="simulated stop"):
            yield
