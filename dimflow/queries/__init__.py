"""Prebuilt jobs and reports for a bank's customer dimension, postings and load records.

Every query is a function of ``(spark, data_dir)``, where ``data_dir`` holds the tables described
in :mod:`dimflow.queries.bank`. Queries treat it as read-only and write any tables to a new
database under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, the file
``<query name>.sql`` next to its module provides an independent reference implementation for tests.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the subpackages' modules), keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        if module_info.ispkg or module_info.name.rpartition(".")[0] == __name__:
            continue
        for name, member in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if member.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = member
    return queries


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
