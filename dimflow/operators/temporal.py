"""Point-in-time queries and fact joins for SCD Type 2 dimensions.

Stored histories can contain duplicates, overlaps and gaps. When several versions cover a day,
precedence goes to the latest start, then the latest end, then the highest tracked values. A fact
therefore never matches more than one version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.dedup import latest_per_key, repeat_rows, union_by_name
from dimflow.operators.joins import adaptive_join
from dimflow.operators.running import (
    with_running_aggregates,
    max_preceding,
    sum_preceding,
    sum_overall,
)
from dimflow.operators.salting import DEFAULT_TASKS, SALT, HotKeys
from dimflow.operators.sizing import fits_broadcast, sort_tasks
from dimflow.spec import DimensionSpec

FIRST_DAY = "first_day"
LAST_DAY = "last_day"
VERSION = "version"


def active_rows(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the rows flagged as active."""
    return dim.filter(spec.is_active())


def valid_at(dim: DataFrame, spec: DimensionSpec, as_of_date: date) -> DataFrame:
    """Return every row valid on ``as_of_date``, regardless of its active flag."""
    return dim.filter(spec.covers(as_of_date))


def as_of(
    dim: DataFrame,
    spec: DimensionSpec,
    as_of_date: date,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Return the state of the dimension on ``as_of_date``, with at most one row per key.

    ``tie_break`` orders versions with the same start; pass the load sequence for a log.
    """
    order_by = [spec.start, *(tie_break or (spec.end, *spec.tracked))]
    return latest_per_key(
        valid_at(dim, spec, as_of_date).filter(spec.has_key()), spec.keys, order_by
    )


def join_at_date(
    fact: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    as_of_date: date,
    columns: Sequence[str],
    how: str = "left",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Enrich each fact with ``columns`` from the dimension version valid on ``as_of_date``."""
    required_columns = dict.fromkeys(
        [*spec.keys, spec.start, spec.end, *(tie_break or spec.tracked), *columns]
    )
    versions = as_of(dim.select(*required_columns), spec, as_of_date, tie_break).select(
        *spec.keys, *columns
    )
    return adaptive_join(fact, versions, spec.keys, how).select(*fact.columns, *columns)


def build_timeline(
    dim: DataFrame, spec: DimensionSpec, columns: Sequence[str]
) -> DataFrame:
    """Flatten each key's versions into non-overlapping date intervals.

    Returns the keys, ``first_day``, ``last_day`` and a ``version`` struct with the effective
    version's ``columns``. A version applies until the next one starts. If it ends sooner, an
    earlier version that is still valid fills the gap. Only a version that ends after its
    successor can do so, so a history without overlaps has no candidates to check.
    """
    order_by = [spec.end, *spec.tracked]
    required_columns = dict.fromkeys([*spec.keys, spec.start, *order_by, *columns])
    valid_rows = dim.filter(
        spec.has_key() & (F.col(spec.start) <= spec.last_day())
    ).select(*required_columns)
    # Keep only the longest version per start date, so each window has at most one row per day.
    versions = latest_per_key(valid_rows, [*spec.keys, spec.start], order_by)
    # Versions compress so well that Spark would otherwise put the whole history in one task.
    versions = versions.repartition(sort_tasks(dim), *spec.keys)

    start_window = Window.partitionBy(*spec.keys).orderBy(spec.start)
    preceding_window = start_window.rowsBetween(Window.unboundedPreceding, -1)
    interval = _stretch(F.col(spec.start), spec.last_day(), F.struct(*columns))
    ends_after_next = spec.last_day() > F.lead(spec.last_day()).over(start_window)
    prepared = versions.withColumns(
        {
            "_limit": F.date_sub(F.lead(spec.start).over(start_window), 1),
            "_enclosing": F.when(ends_after_next, interval),
        }
    ).withColumn(
        "_enclosing", F.reverse(F.collect_list("_enclosing").over(preceding_window))
    )

    def clip_interval(first_day: Column, version: Column) -> Column:
        return _stretch(
            first_day, F.least(version[LAST_DAY], "_limit"), version[VERSION]
        )

    def fill_gap(acc: Column, enclosing: Column) -> Column:
        remainder = clip_interval(
            F.date_add(F.element_at(acc, -1)[LAST_DAY], 1), enclosing
        )
        is_non_empty = remainder[FIRST_DAY] <= remainder[LAST_DAY]
        return F.when(is_non_empty, F.array_append(acc, remainder)).otherwise(acc)

    intervals = F.aggregate(
        "_enclosing", F.array(clip_interval(F.col(spec.start), interval)), fill_gap
    )
    return prepared.select(*spec.keys, F.inline(intervals))


def join_point_in_time(
    fact: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    date_col: str,
    columns: Sequence[str],
    how: str = "left",
    *,
    daily_facts: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Enrich each fact with ``columns`` from the dimension version valid on the fact's date.

    A range join would compare each fact with every version of its key. Instead, facts and the
    intervals from :func:`build_timeline` are sorted together by day and the latest interval is
    forward-filled, so the cost per fact does not grow with history length. Hot keys are salted.

    Args:
        how: ``"left"`` keeps facts without a matching version, ``"inner"`` drops them.
        daily_facts: ``fact`` has one row per key and day, so no salting is needed.
        profile: A table with the key distribution of ``fact`` that is cheaper to count.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    intervals = build_timeline(dim, spec, columns).select(
        *spec.keys,
        F.col(FIRST_DAY).alias("_day"),
        F.struct(LAST_DAY, VERSION).alias("_stretch"),
    )
    facts, partition_keys = fact, list(spec.keys)
    profile = fact if profile is None else profile
    n_tasks = sort_tasks(profile, dim)
    if not daily_facts and not fits_broadcast(profile):
        hot_keys = HotKeys(profile, spec.keys, max(n_tasks, DEFAULT_TASKS))
        facts = hot_keys.deal(fact)
        intervals = hot_keys.copy(intervals)
        partition_keys = [*spec.keys, SALT]

    events = union_by_name(
        facts.withColumns({"_day": F.to_date(date_col), "_is_fact": F.lit(True)}),
        intervals.withColumn("_is_fact", F.lit(False)),
    ).repartition(n_tasks, *partition_keys)
    fill_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_day", "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = events.withColumn(
        "_stretch", F.last("_stretch", ignorenulls=True).over(fill_window)
    )
    in_range = F.col("_day") <= F.col(f"_stretch.{LAST_DAY}")
    return filled.filter(
        F.col("_is_fact") & (in_range if how == "inner" else True)
    ).select(
        *fact.columns,
        *[F.when(in_range, F.col(f"_stretch.{VERSION}.{c}")).alias(c) for c in columns],
    )


def versions_without_facts(
    dim: DataFrame,
    fact: DataFrame,
    spec: DimensionSpec,
    date_col: str,
    flag_as: str | None = None,
) -> DataFrame:
    """Return the ``dim`` rows with no matching fact in their validity period, keeping duplicates.

    Distinct start dates and fact dates are sorted together. A version has a matching fact if and
    only if it is still valid on the first fact date on or after its start. With ``flag_as``, all
    rows are returned, and that column is true for those without a fact.
    """
    keys, start = list(spec.keys), F.col(spec.start)
    events = union_by_name(
        fact.select(
            *keys, F.col(date_col).alias(spec.start), F.col(date_col).alias("_fact_day")
        ),
        dim.select(*keys, start, F.lit(True).alias("_is_start")),
    )
    daily = events.dropna(subset=[*keys, spec.start]).groupBy(*keys, start)
    lookahead_window = Window.partitionBy(keys).orderBy(start.desc())
    with_next_fact = daily.agg(
        F.min(F.min("_fact_day")).over(lookahead_window).alias("_next_fact"),
        F.bool_or("_is_start").alias("_is_start"),
    )
    next_facts = with_next_fact.filter(
        F.col("_is_start") & F.isnotnull("_next_fact")
    ).drop("_is_start")
    joined = adaptive_join(dim, next_facts, [*keys, spec.start])
    is_unused = ~(F.col("_next_fact") <= spec.last_day()).eqNullSafe(True)
    if flag_as:
        return joined.select(*dim.columns, is_unused.alias(flag_as))
    return joined.filter(is_unused).select(dim.columns)


def compare_timelines(
    left: DataFrame, right: DataFrame, spec: DimensionSpec, since: date
) -> DataFrame:
    """Return the maximal date intervals, from ``since`` on, where two histories differ for a key.

    Returns the keys, ``first_day``, ``last_day``, and each side's tracked values as the structs
    ``left`` and ``right``, which are null where that side has no version. Only the days on which
    either side changes are evaluated.
    """

    def get_change_events(dim: DataFrame, side: str) -> DataFrame:
        intervals = build_timeline(dim, spec, spec.tracked).filter(
            F.col(LAST_DAY) >= since
        )
        flattened = intervals.select(*spec.keys, FIRST_DAY, LAST_DAY, f"{VERSION}.*")
        boundary_days = F.array(
            F.unix_date(LAST_DAY) + 1, F.unix_date(F.greatest(FIRST_DAY, F.lit(since)))
        )
        boundaries = flattened.select(
            "*", F.posexplode(boundary_days).alias("_begins", "_day")
        )
        state = F.when(F.col("_begins") == 1, spec.tracked_value(flattened)).alias(
            "state"
        )
        return boundaries.select(
            *spec.keys, "_day", F.struct("_begins", state).alias(side)
        )

    sides = ("left", "right")
    day_window = Window.partitionBy(*spec.keys).orderBy("_day")
    events = union_by_name(
        get_change_events(left, "left"), get_change_events(right, "right")
    )
    daily = events.groupBy(*spec.keys, "_day").agg(
        *[F.max(side).alias(side) for side in sides]
    )
    states = daily.withColumns(
        {
            side: F.last(side, ignorenulls=True).over(day_window)["state"]
            for side in sides
        }
    )
    state_pair = F.struct(*sides)
    transitions = states.withColumn(
        "_new", ~state_pair.eqNullSafe(F.lag(state_pair).over(day_window))
    ).filter("_new")
    return transitions.select(
        *spec.keys,
        F.date_from_unix_date("_day").alias(FIRST_DAY),
        F.date_from_unix_date(F.lead("_day").over(day_window) - 1).alias(LAST_DAY),
        *sides,
    ).filter(~F.equal_null(*sides))


def rank_versions(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rank each key's rows from newest to oldest, without gaps or ties.

    Returns the keys, ``version_rank``, the tracked columns, the validity dates, ``n_versions``
    and, for each tracked column, ``previous_<column>`` from the next older row. Duplicates are
    counted rather than sorted, and each key's rows are ranked in blocks by start date.
    """
    order_by = [spec.start, spec.end, *spec.tracked]
    version_counts = (
        dim.filter(spec.has_key())
        .groupBy(*spec.keys, *order_by)
        .agg(F.count("*").alias("_n"))
    )
    running_counts = with_running_aggregates(
        version_counts,
        spec.keys,
        [F.col(spec.start)],
        order_by,
        _n_older=sum_preceding(F.col("_n")),
        _older=max_preceding(F.struct(*order_by)),
        n_versions=sum_overall(F.col("_n")),
    )
    rank = F.col("n_versions") - F.col("_n_older") - F.col("_copy")
    previous = F.when(F.col("_copy") == 0, F.col("_older")).otherwise(
        F.struct(*order_by)
    )
    return repeat_rows(running_counts, "_n", "_copy").select(
        *spec.keys,
        rank.cast("int").alias("version_rank"),
        *spec.tracked,
        spec.start,
        spec.end,
        "n_versions",
        *[previous[c].alias(f"previous_{c}") for c in spec.tracked],
    )


def _stretch(first_day: Column, last_day: Column, version: Column) -> Column:
    return F.struct(
        first_day.alias(FIRST_DAY), last_day.alias(LAST_DAY), version.alias(VERSION)
    )
