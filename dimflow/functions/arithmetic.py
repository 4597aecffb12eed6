"""Exact integer arithmetic and null-safe sums."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning zero for an empty or all-null group."""
    return F.coalesce(F.sum(column), F.lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative numbers, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide like :func:`floor_div`, but round up."""
    return floor_div(dividend + divisor - 1, divisor)


def meets_min_share(part: Column, whole: Column, min_share: Fraction) -> Column:
    """Check whether ``part`` is at least ``min_share`` of ``whole``, without rounding error."""
    return part * min_share.denominator >= whole * min_share.numerator
