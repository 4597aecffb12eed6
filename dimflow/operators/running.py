"""Running aggregates over groups that are too large for one task.

A plain window sorts a whole group in a single task. Here each group is split into ordered blocks
and the window runs within each block in parallel. The same computation is then applied to the
block totals to get the aggregate of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value``, and how to combine its result across and within blocks."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = -1


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum over the group's preceding rows; 0 for the first row."""
    return WindowAggregate(
        value, F.sum, lambda across, within: F.zeroifnull(across) + F.zeroifnull(within)
    )


def max_preceding(value: Column) -> WindowAggregate:
    """Maximum over the group's preceding rows; equivalent to ``lag`` for an increasing value."""
    return WindowAggregate(value, F.max, F.greatest)


def sum_overall(value: Column) -> WindowAggregate:
    """Sum over the whole group."""
    return WindowAggregate(value, F.sum, F.coalesce, Window.unboundedFollowing)


def integer_blocks(column: str) -> list[Column]:
    """Split a 64-bit sort column into nested blocks of at most 65,536 values or sub-blocks each."""
    return [F.shiftright(F.col(column).cast("bigint"), bits) for bits in (48, 32, 16)]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys``; null is a valid key value.

    Rows are ordered by ``blocks``, coarsest first, and then by ``order_by``. No task sorts more
    than the rows of one finest-level block, or the sub-blocks of one coarser block.
    """
    levels = {f"_block_{depth}": block for depth, block in enumerate(blocks)}
    prepared = df.withColumns(
        {**levels, **{name: agg.value for name, agg in aggregates.items()}}
    )
    return _accumulate_by_level(
        prepared, keys, list(levels), order_by, aggregates
    ).drop(*levels)


def _accumulate_by_level(
    df: DataFrame,
    keys: Sequence[str],
    levels: list[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    # A struct key makes the join null-safe and lets the window and the join share one shuffle.
    block_key = F.struct(*keys, *levels).alias("_block")
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    windowed = df.select("*", block_key).withColumns(
        {
            name: agg.aggregate(name).over(
                block_window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
            )
            for name, agg in aggregates.items()
        }
    )
    if levels:
        block_totals = df.groupBy(*keys, *levels).agg(
            *[agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
        )
        running_totals = _accumulate_by_level(
            block_totals, keys, levels[:-1], levels[-1:], aggregates
        )
        across_blocks = running_totals.select(
            block_key, F.struct(*aggregates).alias("_across")
        )
        windowed = windowed.join(across_blocks, "_block", "left")
    combined = {
        name: agg.combine(
            F.col(f"_across.{name}") if levels else F.lit(None), F.col(name)
        )
        for name, agg in aggregates.items()
    }
    return windowed.withColumns(combined).drop("_block", "_across")
