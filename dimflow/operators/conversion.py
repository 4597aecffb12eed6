"""Cast raw columns to a sink's schema, matching columns by name."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    VarcharType,
)

from dimflow.functions.text import truncate_decimal_string, parse_iso_date
from dimflow.schema import Schema, SchemaMismatchError, as_struct, require_columns


def convert_types(
    df: DataFrame,
    schema: Schema,
    allow_truncation: bool = True,
    bool_as_number: bool = False,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Select and cast the columns of ``schema``, adding two flags per row.

    ``truncated`` marks rows where a string was truncated to a ``VARCHAR`` length or a number lost
    fractional digits. ``failed`` marks rows where a value could not be converted and became null.

    Args:
        allow_truncation: If false, the job fails on the first value that would be truncated.
        bool_as_number: If false, mapping a boolean to a numeric column raises an error.
        keep: Additional columns to pass through unchanged.
    """
    fields = as_struct(schema).fields
    require_columns(df, [field.name for field in fields])
    converted_cols = []
    truncation_flags = []
    failure_flags = []
    for field in fields:
        name = field.name
        source_type = df.schema[field.name].dataType
        is_numeric_target = isinstance(field.dataType, NumericType)
        if (
            isinstance(source_type, BooleanType)
            and is_numeric_target
            and not bool_as_number
        ):
            raise SchemaMismatchError(f"{name} is boolean and may not become a number")
        converted, is_lossy = _convert(F.col(name), source_type, field.dataType)
        is_truncated = converted.isNotNull() & is_lossy
        truncation_flags.append(is_truncated)
        failure_flags.append(F.isnotnull(name) & converted.isNull())
        if not allow_truncation:
            error = F.raise_error(f"a value of {name} would be truncated")
            df = df.filter(F.when(is_truncated, error).otherwise(True))
        converted_cols.append(converted.alias(name))
    return df.select(
        *keep,
        *converted_cols,
        reduce(operator.or_, truncation_flags).alias("truncated"),
        reduce(operator.or_, failure_flags).alias("failed"),
    )


def _convert(
    raw: Column, source_type: DataType, target_type: DataType
) -> tuple[Column, Column]:
    """Return the converted value and a flag for whether the conversion truncates it."""
    is_string = isinstance(source_type, StringType)
    if isinstance(target_type, (VarcharType, CharType)):
        text = raw.cast("string")
        return (
            F.substring(text, 1, target_type.length),
            F.length(text) > target_type.length,
        )
    if isinstance(target_type, (IntegralType, DecimalType)):
        scale = target_type.scale if isinstance(target_type, DecimalType) else 0
        if is_string:
            return truncate_decimal_string(raw, scale).try_cast(target_type), raw.rlike(
                rf"\.[0-9]{{{scale},}}[1-9]"
            )
        if isinstance(source_type, FractionalType):
            exact = (
                raw
                if isinstance(source_type, DecimalType)
                else raw.try_cast("decimal(38, 18)")
            )
            truncated = F.when(exact < 0, F.ceil(exact, scale)).otherwise(
                F.floor(exact, scale)
            )
            return truncated.try_cast(target_type), truncated != exact
    if isinstance(target_type, DateType) and is_string:
        return parse_iso_date(raw), F.lit(False)
    return raw.try_cast(target_type), F.lit(False)
