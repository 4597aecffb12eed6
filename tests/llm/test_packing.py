from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
    training_costs,
)
from dimflow.llm.tokenizing import count_tokens
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import as_multiset, rows

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def brute_force_best_fit(sizes, costs):
    """Run best-fit packing with a linear scan; return (capacity, used tokens) per sequence."""
    sequences = []
    for index, size in enumerate(sizes):
        candidates = [s for s in sequences if s["free"] >= size]
        if not candidates:
            usable_space = sum(s["free"] for s in sequences if s["free"] >= min(sizes))
            remaining_tokens = max(size, sum(sizes[index:]) - usable_space)
            capacities = [n for n in sorted(costs) if n >= size]
            capacity = min(
                capacities, key=lambda n: costs[n] / min(n, remaining_tokens)
            )
            sequences += (candidates := [{"free": capacity, "used": 0, "at": index}])
        best_fit = min(candidates, key=lambda s: (s["free"], -s["at"]))
        best_fit.update(
            free=best_fit["free"] - size, used=best_fit["used"] + size, at=index
        )
    return [
        (min((n for n in costs if n >= s["used"]), key=costs.get), s["used"])
        for s in sequences
    ]


def assert_valid_packing(pieces, lengths, costs):
    """Assert that tokens are packed exactly once, without overlap, in minimal-capacity sequences."""
    pieces_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id, piece.n_tokens, piece.copy].append(piece)
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert Counter(key[:2] for key in pieces_by_doc) == Counter(lengths)
    for (_, n_tokens, _), doc_pieces in pieces_by_doc.items():
        assert sorted(p.piece_start for p in doc_pieces) == list(
            range(0, n_tokens, max(costs))
        )
        assert sum(p.piece_tokens for p in doc_pieces) == n_tokens
    for sequence_pieces in pieces_by_sequence.values():
        used = 0
        for piece in sorted(sequence_pieces, key=lambda p: p.position):
            assert piece.position == used
            used += piece.piece_tokens
        min_capacity = min(n for n in costs if n >= used)
        assert {(p.sequence_tokens, p.capacity) for p in sequence_pieces} == {
            (used, min_capacity)
        }


@settings(max_examples=300)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    sizes.sort(reverse=True)
    packing = pack_best_fit(sizes, COSTS)
    assert list(zip(packing.capacities, packing.filled)) == brute_force_best_fit(
        sizes, COSTS
    )


def test_best_fit_selects_cheapest_capacity_then_downsizes():
    assert pack_best_fit([7, 7, 7, 7], COSTS).capacities == [16, 16]
    assert pack_best_fit([20, 20, 20], {8: 20.0, 24: 30.0, 32: 32.0}).capacities == [
        24,
        24,
        24,
    ]


def test_packing_is_complete_efficient_and_independent_of_partitioning(frame):
    token_counts = np.random.default_rng(0).lognormal(6.3, 1, 3000).astype(int) + 1
    lengths = [
        *enumerate(token_counts.tolist()),
        *[(7, 300)] * 1500,
        (None, 5),
        (None, 5),
        (-1, 10**6),
    ]
    docs_df = frame(LENGTHS_SCHEMA, *lengths, (1, None), (2, 0), (3, -4))
    packed_df = pack_sequences(docs_df, shard_pieces=1500)
    assert_valid_packing(packed_df.collect(), lengths, training_costs())
    assert rows(packed_df) == rows(
        pack_sequences(docs_df.repartition(3), shard_pieces=1500)
    )

    capacities = dict(packed_df.select("sequence_id", "capacity").collect())
    assert sum(n for _, n in lengths) > 0.98 * sum(capacities.values())
    assert (
        len({row.sequence_id >> 32 for row in packed_df.filter("doc_id = 7").collect()})
        == 4
    )


def test_assemble_sequences_concatenates_and_pads_pieces(frame):
    tokenized_docs = [(1, range(100, 141)), (None, range(5)), (None, range(5))]
    tokens_df = frame(
        f"{LENGTHS_SCHEMA}, ids binary",
        *[(i, len(r), np.array(r, "<u4").tobytes()) for i, r in tokenized_docs],
    )
    sequences = assemble_sequences(
        pack_sequences(tokens_df, COSTS), tokens_df, pad_id=999
    ).collect()
    assert [
        (r.piece_lengths, np.frombuffer(r.ids, "<u4").tolist())
        for r in sorted(sequences)
    ] == [
        ([32], [*range(100, 132)]),
        ([9, 5], [*range(132, 141), *range(5), 999, 999]),
        ([5], [*range(5), 999, 999, 999]),
    ]


def test_count_tokens_always_includes_eos_token(frame):
    counts_df = count_tokens(frame(DOCS_SCHEMA, (1, None), (2, ""), (3, "two words")))
    assert rows(counts_df.drop("text")) == as_multiset((1, 1), (2, 1), (3, 3))
