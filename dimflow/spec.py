"""Specifications of SCD Type 2 dimensions and fact tables, used to configure jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.rows import all_not_null
from dimflow.functions.text import empty_to_null
from dimflow.schema import comparable_columns, require_columns

# Active flag values, and the sentinel end date for open-ended versions.
ACTIVE = "Y"
INACTIVE = "N"
OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class DimensionSpec:
    """Business key, tracked attributes and validity conventions of a dimension.

    Attributes:
        keys: Business key columns that identify a dimension member.
        tracked: Columns whose changes create a new version. All other columns are passed through,
            so adding a column to the source never creates versions.
        end_style: ``"inclusive"`` ends a version on the day before the next version starts,
            ``"exclusive"`` on the next version's start date.
        empty_is_null: Whether to treat empty strings as null when comparing tracked values.
        strict_dates: Whether a load rejects a change dated before the version it would close,
            and lets a second change on the same day replace the first instead of closing it.
        start, end, flag: Names of the three control columns.
        load_seq: Name of the column that orders the loads of an insert-only history.
        open_end: Sentinel end date for open-ended versions.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    end_style: Literal["inclusive", "exclusive"] = "inclusive"
    empty_is_null: bool = False
    strict_dates: bool = False
    start: str = "effective_from"
    end: str = "effective_to"
    flag: str = "is_active"
    load_seq: str = "load_seq"
    open_end: date = OPEN_END_DATE

    def __post_init__(self) -> None:
        for field in ("keys", "tracked"):
            names = getattr(self, field)
            if isinstance(names, str) or not names:
                raise ValueError(f"{field} must be a non-empty list of column names")
            object.__setattr__(self, field, tuple(names))
        if self.end_style not in ("inclusive", "exclusive"):
            raise ValueError(f"unknown end_style {self.end_style!r}")
        names = [*self.keys, *self.tracked, *self.control_columns, self.load_seq]
        if len(set(names)) < len(names):
            raise ValueError("key, tracked and control columns must all be different")

    @property
    def control_columns(self) -> tuple[str, str, str]:
        """The start, end and flag column names."""
        return self.start, self.end, self.flag

    def record_columns(self, dim_df: DataFrame) -> list[str]:
        """Return the dimension columns whose values come from the source."""
        return [
            c for c in dim_df.columns if c not in (*self.control_columns, self.load_seq)
        ]

    def check(self, df: DataFrame) -> None:
        """Validate that ``df`` has all key and tracked columns, with types Spark can compare."""
        required_cols = [*self.keys, *self.tracked]
        require_columns(df, required_cols)
        non_comparable_cols = sorted(set(required_cols) - set(comparable_columns(df)))
        if non_comparable_cols:
            raise ValueError(
                f"key and tracked columns must be comparable: {non_comparable_cols}"
            )

    def has_key(self) -> Column:
        """Return a predicate for rows with no nulls in the business key."""
        return all_not_null(self.keys)

    def is_active(self) -> Column:
        """Return a predicate for rows flagged as the current version."""
        return F.col(self.flag) == ACTIVE

    def tracked_value(self, df: DataFrame) -> Column:
        """Return the tracked attributes as a struct for null-safe, field-by-field comparison."""
        dtypes = dict(df.dtypes)
        return F.struct(
            *[
                (
                    empty_to_null(c).alias(c)
                    if self.empty_is_null and dtypes[c] == "string"
                    else c
                )
                for c in self.tracked
            ]
        )

    def end_before(self, next_start: Column) -> Column:
        """Return the end date for a version whose successor starts on ``next_start``."""
        return (
            F.date_sub(next_start, 1) if self.end_style == "inclusive" else next_start
        )

    def last_day(self) -> Column:
        """Return the last day on which a version is valid."""
        return (
            F.col(self.end)
            if self.end_style == "inclusive"
            else F.date_sub(self.end, 1)
        )

    def covers(self, as_of_date: date | Column) -> Column:
        """Return a predicate for versions valid on ``as_of_date`` that supports Parquet pushdown."""
        end = F.col(self.end)
        not_expired = (
            end >= as_of_date if self.end_style == "inclusive" else end > as_of_date
        )
        return (F.col(self.start) <= as_of_date) & not_expired


@dataclass(frozen=True)
class FactSpec:
    """Column roles for a fact table whose rows can receive late corrections.

    Attributes:
        keys: Columns that identify a fact.
        revision: Revision column. A higher value replaces the entire fact; rows with the same key
            and revision are duplicates.
        day: Column holding the fact's business date.
        measure: Column summed in reports.
    """

    keys: Sequence[str]
    revision: str
    day: str
    measure: str
