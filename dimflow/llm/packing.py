"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. Pieces are hash-partitioned
into shards of bounded size, and each shard is packed in one task, longest piece first:

1. Place each piece in the open sequence, of any length, where it leaves the least free space.
2. If it fits in none, open a new sequence of the length with the lowest cost per token, counting
   only the tokens that the remaining pieces can supply.
3. Finally, shrink every sequence to the cheapest length that holds its contents.

Only ids and lengths are shuffled. Sharding wastes about one sequence per shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.arrays import concat_aranges
from dimflow.llm.frames import stage

_ID_BYTES = 4
_PLACEMENT_SCHEMA = (
    "doc_id long, n_tokens long, copy long, piece_start long, piece_tokens long, "
    "sequence_id long, position long, capacity long, sequence_tokens long"
)


class PackingResult(NamedTuple):
    """Each piece's sequence index and offset, and each sequence's capacity and token count."""

    sequences: list[int]
    positions: list[int]
    capacities: list[int]
    filled: list[int]


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 96,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: length + ``overhead`` + quadratic attention.

    ``attention_parity`` is the length at which attention costs as much as the rest of the model.
    """
    return {n: overhead + n + n * n / attention_parity for n in lengths}


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id, n_tokens``, into sequences and return one row per piece.

    ``costs`` maps the allowed lengths to their costs and defaults to :func:`training_costs`. A
    piece covers ``piece_tokens`` tokens of its document, starting at ``piece_start``. It is placed
    at ``position`` in sequence ``sequence_id``, which has length ``capacity`` and holds
    ``sequence_tokens`` tokens in total.

    Rows with the same id (including null) and length are all packed, numbered from 0 by ``copy``.
    Rows with a null or non-positive length are dropped. Ties in length are broken by id, so the
    result does not depend on the input partitioning.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("at least one length is needed, and all must be positive")
    lengths_df = docs.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")
    )
    counts_df = stage(lengths_df.groupBy("doc_id", "n_tokens").count()).filter(
        "n_tokens > 0"
    )
    n_pieces = counts_df.agg(
        F.sum(F.ceil(F.col("n_tokens") / max(costs)) * F.col("count"))
    ).first()
    n_shards = max(1, math.ceil((n_pieces[0] or 0) / shard_pieces))

    # Split each row's copies into batches, so heavily repeated rows do not skew a single shard.
    batch_size = max(1, shard_pieces // 50)
    batch_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(batch_size))
    batches_df = counts_df.withColumn(
        "first_copy", F.explode(batch_starts)
    ).withColumns(
        {
            "count": F.least(F.col("count") - F.col("first_copy"), F.lit(batch_size)),
            "shard": F.pmod(
                F.xxhash64("doc_id", "n_tokens", "first_copy"), F.lit(n_shards)
            ),
        }
    )
    shards = batches_df.repartition(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENT_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, tokens_df: DataFrame, pad_id: int
) -> DataFrame:
    """Build the packed sequences: ``sequence_id``, ``piece_lengths`` and the padded ``ids``.

    ``tokens_df`` has ``doc_id``, ``n_tokens`` and ``ids`` as returned by ``read_token_files``, and
    is deduplicated on id and length. The output ids use the same binary encoding.
    """
    join_key = F.struct("doc_id", "n_tokens").alias("document")
    id_bytes = _ID_BYTES
    deduped_df = tokens_df.select(join_key, "ids").dropDuplicates(["document"])
    token_ids = F.substr(
        "ids", F.col("piece_start") * id_bytes + 1, F.col("piece_tokens") * id_bytes
    )
    piece = F.struct("position", "piece_tokens", token_ids.alias("ids"))
    packed_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(id_bytes, "little"))
    return (
        pieces_df.withColumn("document", join_key)
        .join(deduped_df, "document")
        .groupBy("sequence_id", "capacity")
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.piece_tokens").alias("piece_lengths"),
            F.rpad(
                packed_ids, (F.col("capacity") * id_bytes).cast("int"), padding
            ).alias("ids"),
        )
    )


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> PackingResult:
    """Pack pieces into the sequence lengths in ``costs``. ``sizes`` must be sorted descending."""
    result = PackingResult([], [], [], [])
    gaps: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    # Tokens left to place, minus the free space in gaps that can fit the shortest piece.
    unallocated_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(gaps, size)
        if best_fit_index < len(gaps):
            gap = gaps[best_fit_index]
            sequence = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gaps[best_fit_index]
        else:
            gap = _select_cheapest_length(costs, size, max(size, unallocated_tokens))
            sequence = len(result.filled)
            result.filled.append(0)
            unallocated_tokens -= gap
        result.sequences.append(sequence)
        result.positions.append(result.filled[sequence])
        result.filled[sequence] += size
        gap -= size
        if gap < sizes[-1]:
            unallocated_tokens += gap
            continue
        if not sequences_by_gap[gap]:
            insort(gaps, gap)
        sequences_by_gap[gap].append(sequence)
    result.capacities.extend(
        _select_cheapest_length(costs, used, used) for used in result.filled
    )
    return result


def _select_cheapest_length(
    costs: Mapping[int, float], min_length: int, n_tokens: int
) -> int:
    """Return the length >= ``min_length`` that is cheapest per token, with ``n_tokens`` to pack."""
    return min(
        (cost / min(n, n_tokens), n) for n, cost in costs.items() if n >= min_length
    )[1]


def _pack_shard(batches: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    batches = batches.sort_by(
        [(c, "ascending") for c in ("doc_id", "n_tokens", "first_copy")]
    )
    counts = batches["count"].to_numpy()
    max_length = max(costs)
    documents = batches.take(np.repeat(np.arange(len(batches)), counts))
    copy_indices = documents["first_copy"].to_numpy() + concat_aranges(counts)
    lengths = documents["n_tokens"].to_numpy()

    n_pieces = -(-lengths // max_length)
    doc_indices = np.repeat(np.arange(len(lengths)), n_pieces)
    starts = concat_aranges(n_pieces) * max_length
    sizes = np.minimum(lengths[doc_indices] - starts, max_length)
    order = np.argsort(-sizes, kind="stable")
    doc_indices = doc_indices[order]
    starts = starts[order]
    sizes = sizes[order]

    sequences, positions, capacities, token_counts = map(
        np.array, pack_best_fit(sizes.tolist(), costs)
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "n_tokens": lengths[doc_indices],
            "copy": copy_indices[doc_indices],
            "piece_start": starts,
            "piece_tokens": sizes,
            "sequence_id": batches["shard"][0].as_py() << 32 | sequences,
            "position": positions,
            "capacity": capacities[sequences],
            "sequence_tokens": token_counts[sequences],
        }
    )
