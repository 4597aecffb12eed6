"""Date and time helpers. All are independent of the session time zone for ``TIMESTAMP_NTZ``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds between two timestamp columns, with microsecond precision."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18, 6)")


def whole_seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds between two timestamp columns, floored to an integer."""
    return F.floor(seconds_between(start_col, end_col)).cast("bigint")


def hour_start(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the hour, as ``TIMESTAMP_NTZ``."""
    midnight = F.to_date(timestamp_col).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))


def is_month_end(date_col: str) -> Column:
    """Check whether a date is the last day of its month."""
    return F.col(date_col) == F.last_day(date_col)


def months_since(start_date: date, date_col: Column | str) -> Column:
    """Count calendar months from ``start_date`` to ``date_col``, ignoring the day of month."""
    return (
        (F.year(date_col) - start_date.year) * 12 + F.month(date_col) - start_date.month
    )
