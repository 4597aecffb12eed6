"""SHA-256 hashes of a record's attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator used by existing ``hash_val`` columns.
SEPARATOR = "||"

# Spark's JSON defaults omit nulls, truncate to milliseconds and use the session time zone.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def joined_digest(columns: Sequence[str]) -> Column:
    """Hash the non-null values concatenated with ``||``.

    This matches the row hashes that warehouses commonly store, but distinct rows can collide: it
    does not encode which value was null, or whether a separator is part of a value.
    """
    return F.sha2(F.concat_ws(SEPARATOR, *columns), 256)


def json_digest(columns: Sequence[str]) -> Column:
    """Hash the columns as lossless JSON, so hashes match exactly when all values are equal."""
    return F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON), 256)
