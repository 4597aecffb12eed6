"""Build SCD Type 2 history from records with their own effective dates.

Records are first deduplicated to one per key and day with an aggregation. Subsequent windows
therefore process at most one row per calendar day, regardless of how many records a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key, union_by_name
from dimflow.operators.history_log import resolve_log
from dimflow.operators.sizing import fits_broadcast
from dimflow.spec import ACTIVE, INACTIVE, DimensionSpec


def scd2_backfill(
    feed: DataFrame, spec: DimensionSpec, date_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Build the full history in one run, equivalent to merging the feed one date at a time.

    The ``order_by`` columns select the latest record per key and day and are not stored. Rows with
    an incomplete key are ignored.
    """
    return build_version_history(
        latest_daily_observations(feed, spec, date_col, order_by), spec
    )


def apply_corrections(
    history: DataFrame,
    feed: DataFrame,
    spec: DimensionSpec,
    date_col: str,
    order_by: Sequence[str],
    *,
    keep_others: bool = True,
) -> DataFrame:
    """Merge dated records into a history that has one row per key and start date.

    A record dated within a past version splits it, and one on a version's start date replaces it.
    History is rebuilt only for keys in the feed; rows of other keys are returned unchanged, or
    omitted if ``keep_others`` is false.
    """
    record_cols = [c for c in spec.record_columns(history) if c in feed.columns]
    corrections = latest_daily_observations(
        feed.select(*record_cols, date_col, *order_by), spec, date_col, order_by
    )
    keys = list(spec.keys)
    feed_keys = corrections.select(keys).distinct()
    # With a small feed, filter the history before it is shuffled.
    existing = (
        history.join(feed_keys, keys, "left_semi")
        if fits_broadcast(feed_keys)
        else history
    )
    # Both sides have one row per key and day, and all later steps reuse a single shuffle by key.
    candidates = union_by_name(
        existing.filter(spec.has_key()).withColumn("_from_feed", F.lit(False)),
        corrections.withColumn("_from_feed", F.lit(True)),
    ).repartition(*keys)
    daily = latest_per_key(candidates, [*keys, spec.start], ["_from_feed"])
    flagged = daily.withColumn(
        "_fed", F.bool_or("_from_feed").over(Window.partitionBy(keys))
    )
    versions = build_version_history(
        flagged.filter("_fed").drop("_fed", "_from_feed"), spec
    )
    if keep_others:
        versions = history.join(feed_keys, keys, "left_anti").unionByName(versions)
    return versions.select(history.columns)


def observed_versions(
    log: DataFrame,
    feed: DataFrame,
    spec: DimensionSpec,
    date_col: str,
    order_by: Sequence[str],
    *,
    keep_others: bool = True,
) -> DataFrame:
    """Return an insert-only log's history of tracked values, with corrections from ``feed``.

    If ``keep_others`` is false, only keys in the feed are returned, which saves a scan of the log.
    """
    projected = log.select(
        *spec.keys, *spec.tracked, *spec.control_columns, spec.load_seq
    )
    history = resolve_log(projected, spec).drop(spec.load_seq)
    return apply_corrections(
        history, feed, spec, date_col, order_by, keep_others=keep_others
    )


def latest_daily_observations(
    feed: DataFrame, spec: DimensionSpec, date_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key and day, using that day as its start date."""
    spec.check(feed)
    daily = latest_per_key(
        feed.filter(spec.has_key()), [*spec.keys, date_col], order_by
    )
    attributes = [c for c in feed.columns if c not in (date_col, *order_by)]
    return daily.select(*attributes, F.col(date_col).alias(spec.start))


def is_version_start(daily: DataFrame, spec: DimensionSpec) -> Column:
    """Flag each key's first observation and any whose tracked values differ from the prior one."""
    value = spec.tracked_value(daily)
    return ~value.eqNullSafe(
        F.lag(value).over(Window.partitionBy(*spec.keys).orderBy(spec.start))
    )


def build_version_history(daily: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build contiguous SCD Type 2 versions from one observation per key and day."""
    next_start = F.lead(spec.start).over(
        Window.partitionBy(*spec.keys).orderBy(spec.start)
    )
    return (
        daily.withColumn("_starts", is_version_start(daily, spec))
        .filter("_starts")
        .withColumn("_next", next_start)
        .withColumns(
            {
                spec.end: F.coalesce(
                    spec.end_before(F.col("_next")), F.lit(spec.open_end)
                ),
                spec.flag: F.when(F.isnull("_next"), ACTIVE).otherwise(INACTIVE),
            }
        )
        .drop("_starts", "_next")
    )
