"""Predicates and strict parsers for raw strings.

Spark's casts are lenient: they accept ``2026-02`` as a date and ignore tabs around a number.
These parsers tolerate only surrounding spaces, and return null for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces."""
    return empty_to_null(F.trim(text)).isNull()


def parse_identifier(text: Column | str) -> Column:
    """Parse digits as a 64-bit integer, allowing leading zeros but no sign or fractional part."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        trimmed.try_cast("date"),
    )


def truncate_decimal_string(text: Column | str, scale: int) -> Column:
    """Truncate a plain decimal string toward zero to ``scale`` places, returning a string."""
    trimmed = F.trim(text)
    pattern = rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}})?" if scale else r"^[+-]?[0-9]+"
    return F.when(
        trimmed.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"),
        F.regexp_extract(trimmed, pattern, 0),
    )
