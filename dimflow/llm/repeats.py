"""Remove long duplicate substrings from a corpus by merging Burrows-Wheeler transforms.

The index of a large corpus does not fit on one machine, so suffixes are partitioned by content:

1. Each window of ``min_bytes`` gets an *anchor* (a minimizer): the minimum hash of its shorter
   substrings. Equal windows have equal anchors. Consecutive windows with the same anchor form a
   *segment*.
2. A segment whose anchor occurs once in the corpus contains no repeat and is filtered out. The
   rest are deduplicated and counted, so each segment's bytes are fetched and indexed once.
3. Segments are shuffled by anchor. Tasks transform small shards of them, merge the transforms
   (:mod:`dimflow.llm.bwt`) and report the suffix intervals with a common prefix of ``min_bytes``.
4. A skewed anchor with too many distinct segments for one merge, such as at the boundary of a
   passage quoted by a third of the corpus, is split by repeating from step 1 with longer anchors.
   The longest is the window itself, which leaves one segment per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import (
    GOLDEN_RATIO,
    as_binary,
    concat_aranges,
    flatten_to_bytes,
    merge_ranges,
    lengths_to_offsets,
    outside,
    record,
    run_starts,
    slice_bounds,
)
from dimflow.llm.bwt import merge, to_terminated_symbols, transform
from dimflow.llm.frames import (
    attach,
    row_key,
    stage,
    estimate_task_count,
    text_udf,
    unwrap,
)

_SEGMENTS_TYPE = (
    "array<struct<start int, length int, anchor long, digest binary, recurs boolean>>"
)
_REMOVAL_SCHEMA = "spans array<struct<start long, end long>>, kept_bytes binary"
_HASH_BATCH_SIZE = 1 << 15
_SHARD_BYTES = 30_000
_MERGE_BYTES = 55_000
_TASK_BYTES = 8 << 20


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, group_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Adds ``spans`` (maximal removed byte ranges, end exclusive), ``kept_bytes``, and ``kept_text``,
    in which partially removed characters become U+FFFD. All occurrences are removed, including
    overlapping ones and those within one text, so duplicate rows lose their whole text. Matches
    never cross document boundaries; nothing is removed from null texts or those shorter than
    ``min_bytes``. ``group_bytes`` is the size above which an anchor's segments are split further;
    it does not change the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = F.col("text").cast("binary").alias("data")
    texts = docs.select(
        row_key().alias("key"), data, F.lit(1).cast("long").alias("copies")
    )
    anchor_sizes = sorted(
        {max(1, min_bytes * percent // 100) for percent in (32, 90, 100)}
    )
    repeats = _find_repeated_ranges(texts, min_bytes, anchor_sizes, group_bytes)
    ranges = stage(
        repeats.groupBy("key").agg(
            F.collect_set(F.array("start", "end")).alias("ranges")
        )
    )
    cleaned = text_udf(_remove_ranges, _REMOVAL_SCHEMA)(
        F.col("doc.text").cast("binary"), "ranges"
    )
    output_cols = {
        "spans": cleaned["spans"],
        "kept_bytes": cleaned["kept_bytes"],
        "kept_text": F.make_valid_utf8(cleaned["kept_bytes"].cast("string")),
    }
    return unwrap(
        attach(docs, row_key(), ranges).withColumns(output_cols), list(output_cols)
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_sizes: list[int], group_bytes: int
) -> DataFrame:
    """Return ``key, start, end`` ranges covering repeated windows in ``key, data, copies`` rows."""
    segment_udf = text_udf(
        partial(_segment_texts, window=window, anchor_size=anchor_sizes[0]),
        _SEGMENTS_TYPE,
    )
    segments = stage(texts.select("key", "copies", F.inline(segment_udf("data"))))
    is_repeated = (F.sum("copies") > 1) | F.bool_or("recurs")
    anchors = segments.groupBy("anchor").agg(is_repeated.alias("twice")).filter("twice")
    candidates = stage(segments.join(stage(anchors), "anchor", "left_semi"))
    distinct = stage(_deduplicate_segments(candidates, texts))

    sizes = distinct.groupBy("anchor").agg(F.sum("length").alias("n_bytes"))
    hot_anchors = stage(sizes.filter(F.col("n_bytes") > group_bytes))
    if len(anchor_sizes) == 1 or hot_anchors.isEmpty():
        repeats = _index_by_anchor(distinct, window)
    else:
        skewed = distinct.join(hot_anchors, "anchor", "left_semi").select(
            "key", "data", "copies"
        )
        repeats = _index_by_anchor(
            distinct.join(hot_anchors, "anchor", "left_anti"), window
        ).union(
            _find_repeated_ranges(stage(skewed), window, anchor_sizes[1:], group_bytes)
        )
    return candidates.join(repeats.toDF("digest", "first", "last"), "digest").select(
        "key",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("end"),
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, keyed by digest, with its bytes and occurrence count."""
    segment_counts = segments.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("at")
    )
    segments_by_text = segment_counts.groupBy("at.key").agg(
        F.collect_list(
            F.struct("anchor", "digest", "length", "copies", "at.start")
        ).alias("wanted")
    )
    with_bytes = F.transform(
        "wanted",
        lambda s: s.withField(
            "data", F.col("data").substr(s["start"] + 1, s["length"])
        ),
    )
    joined_df = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
    )
    return joined_df.select(F.inline(with_bytes)).select(
        "anchor", F.col("digest").alias("key"), "length", "copies", "data"
    )


def _index_by_anchor(segments: DataFrame, window: int) -> DataFrame:
    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_segment_repeats(group, window)
            for group in _rebatch_by_anchor(batches)
        )

    partitioned_df = segments.repartition(
        estimate_task_count(segments, _TASK_BYTES), "anchor"
    )
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        find_repeats, "key binary, start long, end long"
    )


def _segment_texts(texts: pa.Array, window: int, anchor_size: int) -> pa.Array:
    """Split each text into segments. ``recurs`` flags those that may repeat their own windows."""
    data, offsets = flatten_to_bytes(texts)
    run_offsets, run_anchors, recurring = _find_anchor_runs(data, window, anchor_size)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([run_offsets, offsets, window_ends]))
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < window_ends[text_idx]
    begins = bounds[:-1][in_text]
    ends = bounds[1:][in_text]
    text_idx = text_idx[in_text]
    anchors = run_anchors[np.searchsorted(run_offsets, begins, "right") - 1]
    recurs = np.searchsorted(recurring, begins) < np.searchsorted(recurring, ends - 1)

    # Periodic text can keep the same anchor indefinitely, so split runs into bounded segments.
    n_segments = -((begins - ends) // window)
    run_idx = np.repeat(np.arange(len(begins)), n_segments)
    starts = begins[run_idx] + concat_aranges(n_segments) * window
    stops = np.minimum(starts + window, ends[run_idx]) + window - 1
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[a:b])
        for a, b in zip(starts.tolist(), stops.tolist())
    ]
    segments = record(
        start=starts - offsets[text_idx[run_idx]],
        length=stops - starts,
        anchor=anchors[run_idx].view(np.int64),
        digest=pa.array(digests, pa.binary()),
        recurs=recurs[run_idx],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[run_idx], np.arange(len(offsets))), segments
    )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_size: int
) -> list[np.ndarray]:
    """Return each run's start offset and anchor, and the window offsets where an anchor recurs.

    An anchor recurs when the substring leaving the window had the minimum hash and the minimum
    stays the same. Two equal windows in one run always have such a position between them.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for base in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        symbols = data[base : base + _HASH_BATCH_SIZE + window].astype(np.uint64) + 1
        hashes = _rolling_reduce(symbols, anchor_size, _combine_hashes) * GOLDEN_RATIO
        min_hashes = _rolling_reduce(hashes, window - anchor_size + 1, np.minimum)
        changed = run_starts(min_hashes)
        changed[0] = base == 0
        starts = np.flatnonzero(changed)
        recurring = np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~changed[1:]
        )
        results.append((base + starts, min_hashes[starts], base + recurring))
    return [np.concatenate(column) for column in zip(*results)]


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; combined halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_RATIO
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted input into small batches, keeping each anchor's segments together."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchors, n_emitted = batch["anchor"].to_numpy(), 0
        for start, _ in slice_bounds(batch["data"], _MERGE_BYTES):
            boundary = np.searchsorted(anchors, anchors[start])
            if boundary > n_emitted:
                yield batch[n_emitted:boundary]
                n_emitted = boundary
        remainder = batch[n_emitted:]
    if remainder:
        yield remainder


def _find_segment_repeats(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each segment's byte ranges covered by windows that are repeated within the batch."""
    n_shards = min(
        len(segments), 1 + segments["length"].to_numpy().sum() // _SHARD_BYTES
    )
    # Round-robin assignment spreads similar segments across shards, so each sorts in few steps.
    shard_rows = [
        np.arange(shard, len(segments), n_shards) for shard in range(n_shards)
    ]
    segments = segments.take(np.concatenate(shard_rows))
    data, offsets = flatten_to_bytes(segments["data"])
    symbols = to_terminated_symbols(data, offsets)
    starts = offsets + np.arange(len(offsets))
    bases = starts[lengths_to_offsets([len(rows) for rows in shard_rows])]
    transforms, suffixes = zip(
        *(transform(shard) for shard in np.split(symbols, bases[1:-1]))
    )

    merged = merge(transforms, window)
    positions = np.concatenate([base + pos for base, pos in zip(bases, suffixes)])[
        merged.rows
    ]
    matches_previous = merged.common >= window
    # A suffix of a deduplicated segment represents an interval of ``copies`` equal suffixes.
    is_repeated = np.repeat(segments["copies"].to_numpy() > 1, np.diff(starts))
    is_repeated[
        positions[matches_previous | np.append(matches_previous[1:], False)]
    ] = True
    is_repeated &= np.arange(len(symbols)) + window < np.repeat(
        starts[1:], np.diff(starts)
    )

    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(starts, range_starts, "right") - 1
    return pa.record_batch(
        {
            "key": segments["key"].take(segment_idx),
            "start": range_starts - starts[segment_idx],
            "end": range_ends - starts[segment_idx] + window - 1,
        }
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    spans = [merge_ranges(text_ranges or ()) for text_ranges in ranges.to_pylist()]
    kept_bytes = [
        b"".join(outside(*row)) for row in zip(as_binary(texts).to_pylist(), spans)
    ]
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return record(spans=pa.array(spans, span_type), kept_bytes=kept_bytes)
