"""Plan table maintenance from a data file inventory.

The input is a DataFrame with one row per file and a ``size_bytes`` column, such as a catalog's
file list or the result of :func:`dimflow.sources.layout.list_table_files`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import ceil_div, floor_div, total
from dimflow.operators.dedup import union_by_name
from dimflow.operators.joins import adaptive_join
from dimflow.operators.running import (
    with_running_aggregates,
    integer_blocks,
    sum_preceding,
    sum_overall,
)
from dimflow.operators.sizing import MIB

SMALL_FILE_BYTES = 128 * MIB
TARGET_FILE_BYTES = 512 * MIB

_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1


def profile_small_files(
    files: DataFrame,
    by: Sequence[str],
    min_small_files: int = 10,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Count files, bytes and small files per partition, and flag those that need compaction."""
    is_small = F.col("size_bytes") < small_bytes
    return files.groupBy(*by).agg(
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(is_small).alias("n_small"),
        total(F.when(is_small, F.col("size_bytes"))).alias("small_bytes"),
        F.greatest(ceil_div(F.sum("size_bytes"), target_bytes), F.lit(1)).alias(
            "ideal_files"
        ),
        (F.count_if(is_small) >= min_small_files).alias("needs_compaction"),
    )


def plan_compaction(
    files: DataFrame,
    by: Sequence[str],
    file_id: str,
    min_small_files: int = 10,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Bin-pack small files into compaction groups, numbered in ``group_no``.

    Only partitions with at least ``min_small_files`` small files are included. Files are ordered
    by id and binned by cumulative start offset, with a bin width of ``target_bytes - small_bytes``.
    No group exceeds the target, and all but the last in each partition exceed
    ``target_bytes - 2 * small_bytes``. Unlike greedy bin packing, this runs in parallel.
    """
    if target_bytes < 2 * small_bytes:
        raise ValueError("target_bytes must be at least twice small_bytes")
    with_offsets = with_running_aggregates(
        files.filter(F.col("size_bytes") < small_bytes),
        by,
        integer_blocks(file_id),
        [file_id],
        _offset=sum_preceding(F.col("size_bytes")),
        _n_small=sum_overall(F.lit(1)),
    )
    group_no = floor_div(F.col("_offset"), target_bytes - small_bytes) + 1
    return with_offsets.filter(F.col("_n_small") >= min_small_files).select(
        *files.columns, group_no.cast("int").alias("group_no")
    )


def storage_growth(
    files: DataFrame, by: Sequence[str], added_at: str, removed_at: str
) -> DataFrame:
    """Return daily counts of added and removed files, with running live and retained totals.

    Only days with activity are included. ``retained_bytes`` is the size of the files replaced by
    rewrites, which use storage until they expire.
    """
    size = F.col("size_bytes")

    def build_events(timestamp_col: str, count_col: str, bytes_col: str) -> DataFrame:
        return files.filter(F.isnotnull(timestamp_col)).select(
            *by,
            F.to_date(timestamp_col).alias("activity_date"),
            F.lit(1).alias(count_col),
            size.alias(bytes_col),
        )

    additions = build_events(added_at, "files_added", "_in")
    removals = build_events(removed_at, "files_removed", "_out")
    daily = (
        union_by_name(additions, removals)
        .groupBy(*by, "activity_date")
        .agg(
            *[
                total(c).alias(c)
                for c in ("files_added", "files_removed", "_in", "_out")
            ]
        )
    )
    running_window = Window.partitionBy(*by).orderBy("activity_date")
    return daily.withColumns(
        {
            "live_files": F.sum(F.col("files_added") - F.col("files_removed")).over(
                running_window
            ),
            "live_bytes": F.sum(F.col("_in") - F.col("_out")).over(running_window),
            "retained_bytes": F.sum("_out").over(running_window),
        }
    ).drop("_in", "_out")


def reclaimable_storage(
    files: DataFrame,
    by: Sequence[str],
    removed_at: str,
    today: date,
    retention_days: Sequence[int],
) -> DataFrame:
    """Summarize the replaced files that can expire as of ``today`` for each retention period.

    Returns ``by``, ``retention_days``, ``expired_files``, ``expired_bytes``, and the bytes that
    would remain: ``retained_bytes`` in replaced files still within retention, and ``live_bytes``.
    """
    by_age = files.groupBy(*by, F.datediff(F.lit(today), removed_at).alias("_age")).agg(
        F.count("*").alias("_files"), F.sum("size_bytes").alias("_bytes")
    )
    is_expired = F.col("_age") > F.col("retention_days")
    size = F.col("_bytes")
    return (
        by_age.withColumn("retention_days", F.explode(F.lit(list(retention_days))))
        .groupBy(*by, "retention_days")
        .agg(
            total(F.when(is_expired, F.col("_files"))).alias("expired_files"),
            total(F.when(is_expired, size)).alias("expired_bytes"),
            total(F.when(~is_expired, size)).alias("retained_bytes"),
            total(F.when(F.isnull("_age"), size)).alias("live_bytes"),
        )
    )


def estimate_merge_rewrite(
    files: DataFrame, changed_keys: DataFrame, key: str, file_id: str
) -> DataFrame:
    """Estimate which files a merge rewrites, given the distinct integer keys that it changes.

    Each file has a key range in ``min_<key>`` and ``max_<key>``; null means unbounded. Returns the
    file id, ``n_changed``, ``rewrite_bytes`` and ``bytes_per_change``. Ranges overlap, so this uses
    prefix sums instead of a range join: the count for a range is the number of keys up to its
    upper bound minus the number below its lower bound.
    """
    lower_bound = F.coalesce(f"min_{key}", F.lit(_LOWEST_KEY))
    upper_bound = F.coalesce(f"max_{key}", F.lit(_HIGHEST_KEY))
    bounds = files.select(
        file_id,
        "size_bytes",
        F.posexplode(F.array(lower_bound, upper_bound)).alias("_is_end", key),
    )
    key_counts = (
        union_by_name(
            changed_keys.select(key, F.lit(1).alias("_here")), bounds.select(key)
        )
        .groupBy(key)
        .agg(total("_here").alias("_here"))
    )
    ranks = with_running_aggregates(
        key_counts, [], integer_blocks(key), [key], _below=sum_preceding(F.col("_here"))
    )
    signed_rank = F.when(
        F.col("_is_end") == 1, F.col("_below") + F.col("_here")
    ).otherwise(-F.col("_below"))
    return (
        adaptive_join(bounds, ranks, [key])
        .groupBy(file_id, "size_bytes")
        .agg(F.greatest(F.sum(signed_rank), F.lit(0)).alias("n_changed"))
        .select(
            file_id,
            "n_changed",
            F.when(F.col("n_changed") > 0, F.col("size_bytes"))
            .otherwise(0)
            .alias("rewrite_bytes"),
            F.try_divide("size_bytes", "n_changed").alias("bytes_per_change"),
        )
    )
