"""Schema validation that runs before a job reads or writes any data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

Schema = StructType | str


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def column_types(schema: Schema) -> list[tuple[str, str]]:
    """Return a schema's column names and SQL types, like ``DataFrame.dtypes``."""
    return [(field.name, field.dataType.simpleString()) for field in as_struct(schema)]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaMismatchError`` if ``df`` is missing any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"missing columns {missing}; found {df.columns}")


def require_schema(df: DataFrame, schema: Schema) -> None:
    """Raise ``SchemaMismatchError`` if a column in ``schema`` is missing or has the wrong type."""
    expected = dict(column_types(schema))
    actual = dict(df.dtypes)
    require_columns(df, expected)
    mismatches = [
        f"{c} is {actual[c]}, not {dtype}"
        for c, dtype in expected.items()
        if actual[c] != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def comparable_columns(df: DataFrame) -> list[str]:
    """Return the columns Spark can sort and hash, excluding any that contain maps or variants."""
    return [field.name for field in df.schema if _is_comparable(field.dataType)]


def _is_comparable(dtype: DataType) -> bool:
    if isinstance(dtype, ArrayType):
        return _is_comparable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_is_comparable(field.dataType) for field in dtype)
    return not isinstance(dtype, (MapType, VariantType))
