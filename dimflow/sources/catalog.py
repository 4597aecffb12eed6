"""Catalog and DDL helpers used by the writers. All operations are metadata-only."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from dimflow.schema import Schema, column_types
from dimflow.session import new_scratch_path
from dimflow.sources.filesystem import qualify_path

FOLDER_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"

_FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class TableInfo:
    """Storage metadata for a table.

    ``file_format`` is ``parquet`` or ``orc`` for non-transactional tables in those formats,
    including Hive tables. It is ``None`` for all others, which are assumed to be transactional.
    """

    location: str
    partition_by: tuple[str, ...]
    provider: str
    is_external: bool
    file_format: str | None


@dataclass(frozen=True)
class Warehouse:
    """A database and the root directory for its table data."""

    spark: SparkSession
    database: str
    root: str

    @classmethod
    def open(cls, spark: SparkSession, database: str, root: str) -> Warehouse:
        """Open the database at ``root``, creating it if it does not exist."""
        root = qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {sql_text(root)}"
        )
        actual_root = qualify_path(
            spark, spark.catalog.getDatabase(database).locationUri
        )
        if actual_root != root:
            raise ValueError(
                f"database {database} already exists at {actual_root}, not at {root}"
            )
        return cls(spark, database, root)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create a new, empty database on the session's shared scratch storage."""
        root = new_scratch_path(spark, prefix)
        return cls.open(spark, root.rpartition("/")[2], root)

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this database."""
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Return a path under the warehouse root for files or streaming checkpoints."""
        return f"{self.root}/{name}"


def describe_table(spark: SparkSession, table: str) -> TableInfo | None:
    """Return a table's storage metadata, or ``None`` if the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    sections = describe_extended(spark, sql_name(table))
    details = sections["# Detailed Table Information"]
    is_partitioned = "# Partition Information" in sections
    provider = details.get("Provider", "")
    storage_format = (
        details.get("Serde Library", "") if provider.lower() == "hive" else provider
    )
    return TableInfo(
        location=details.get("Location", ""),
        partition_by=tuple(sections["# col_name"] if is_partitioned else ()),
        provider=provider,
        is_external=details.get("Type") == "EXTERNAL",
        file_format=next(
            (f for f in _FILE_FORMATS if f in storage_format.lower().split(".")), None
        ),
    )


def describe_extended(spark: SparkSession, target: str) -> dict[str, dict[str, str]]:
    """Parse ``DESCRIBE TABLE EXTENDED`` output into key-value pairs grouped by section."""
    sections: dict[str, dict[str, str]] = {}
    section: dict[str, str] = {}
    for key, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect():
        if key.startswith("#"):
            section = sections.setdefault(key, {})
        elif key:
            section[key] = value
    return sections


def require_external(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` for a managed table, since dropping it would delete its files."""
    if not describe_table(spark, table).is_external:
        raise ValueError(
            f"{table} is a managed table; this change would delete its files"
        )


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: Schema,
    partition_by: Sequence[str] = (),
    provider: str = "parquet",
) -> None:
    """Register the files at ``location`` as an external table without copying them."""
    partition_clause = f"PARTITIONED BY ({', '.join(map(sql_column, partition_by))})"
    spark.sql(
        f"CREATE TABLE {sql_name(table)} ({sql_columns(column_types(schema))}) USING {provider} "
        f"{partition_clause if partition_by else ''} LOCATION {sql_text(qualify_path(spark, location))}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)


def file_format(spark: SparkSession, table: str) -> str:
    """Return the file format to write for a table, defaulting to Parquet for a new table."""
    info = describe_table(spark, table)
    return info and info.file_format or "parquet"


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return all properties of a table."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {sql_name(table)}").collect())


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """Read a table property, or return ``None`` if it is not set."""
    return table_properties(spark, table).get(key)


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set table properties in a single statement."""
    assignments = [
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    ]
    alter_table(spark, table, f"SET TBLPROPERTIES ({', '.join(assignments)})")


def alter_table(spark: SparkSession, table: str, clause: str) -> None:
    """Run one ``ALTER TABLE`` statement."""
    spark.sql(f"ALTER TABLE {sql_name(table)} {clause}")


def data_root(spark: SparkSession, table: str) -> str:
    """Return the root directory for all writes to a table, under its database location."""
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location.rstrip('/')}/{name.lower()}.data"


def new_data_folder(spark: SparkSession, table: str) -> str:
    """Return a unique directory path for one write to a table. Paths sort by timestamp."""
    timestamp = datetime.now(timezone.utc).strftime(FOLDER_TIMESTAMP_FORMAT)
    return f"{data_root(spark, table)}/{timestamp}-{uuid.uuid4().hex[:12]}"


def sql_name(name: str) -> str:
    """Quote a qualified table or database name."""
    return ".".join(map(sql_column, name.split(".")))


def sql_column(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def sql_columns(dtypes: Iterable[tuple[str, str]]) -> str:
    """Build DDL column definitions from ``(name, type)`` pairs."""
    return ", ".join(f"{sql_column(name)} {dtype}" for name, dtype in dtypes)


def sql_text(value: str | None) -> str:
    """Quote a string literal, since DDL does not support bound parameters.

    ``$`` is escaped to prevent variable substitution.
    """
    if value is None:
        return "NULL"
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
