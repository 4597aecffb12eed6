"""Warehouse ETL on Spark: dimension history, skew-safe joins, table maintenance and data checks."""

from dimflow.session import build_session
from dimflow.spec import DimensionSpec, FactSpec

__all__ = ["DimensionSpec", "FactSpec", "build_session"]
