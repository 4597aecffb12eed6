import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm.arrays import flatten_to_bytes
from dimflow.llm.bwt import merge, to_terminated_symbols, transform
from dimflow.llm.repeats import remove_repeats
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_prose

byte_strings = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff"]), max_size=20
).map(b"".join)
byte_string_lists = st.lists(byte_strings, min_size=1, max_size=4)


def brute_force_remove_repeats(rows, window):
    """Yield (doc_id, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        boundaries = np.flatnonzero(np.diff(repeat_mask, prepend=False)).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask[:-1]].tobytes()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def found(result_df):
    return Counter(
        (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept_bytes))
        for r in result_df.collect()
    )


@settings(max_examples=300)
@given(st.lists(byte_string_lists, min_size=1, max_size=4), st.integers(1, 23))
def test_bwt_merge_suffix_order_and_lcp_match_brute_force(shards, depth):
    transforms, suffixes = [], []
    for shard in shards:
        last_column, suffix_array = transform(
            to_terminated_symbols(*flatten_to_bytes(pa.array(shard)))
        )
        shard_suffixes = [text[i:] for text in shard for i in range(len(text) + 1)]
        assert [shard_suffixes[p] for p in suffix_array] == sorted(shard_suffixes)
        transforms.append(last_column)
        suffixes += [shard_suffixes[p][:depth] for p in suffix_array]
    merged = merge(transforms, depth)
    merged_suffixes = [suffixes[row] for row in merged.rows]
    assert merged_suffixes == sorted(suffixes)
    for previous, current, lcp in zip(
        merged_suffixes, merged_suffixes[1:], merged.common[1:]
    ):
        exact_lcp = len(os.path.commonprefix([previous, current]))
        assert lcp == (
            depth if exact_lcp == depth else 1 << exact_lcp.bit_length() >> 1
        )


@pytest.mark.parametrize("window", [1, 7, 24])
def test_remove_repeats_matches_brute_force_on_small_alphabet(frame, window):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "ab" * 9, "abc" * 5, "aab"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(60)
    ] + EDGE_CASE_ROWS
    assert found(remove_repeats(frame(DOCS_SCHEMA, *rows), window)) == Counter(
        brute_force_remove_repeats(rows, window)
    )


def test_repeats_respect_min_length_and_document_boundaries(frame):
    at_threshold = generate_prose(1, 200)[:400]
    below_threshold = generate_prose(2, 200)[:399]
    long_text = generate_prose(3, 60_000)
    split_text = generate_prose(4, 200)[:600]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, split_text[:300]),
        (6, split_text[300:]),
        (7, split_text),
        (8, "z" * 400),
        (9, "y" * 401),
        (10, "w" * 70_000),
        (11, long_text + long_text[32_500:33_100]),
        (12, generate_prose(5, 150) * 2),
        (13, generate_prose(6, 9) * 9),
        (14, generate_prose(7, 120)),
        (14, generate_prose(7, 120)),
    ]
    result_df = remove_repeats(frame(DOCS_SCHEMA, *rows).coalesce(1))
    assert found(result_df) == Counter(brute_force_remove_repeats(rows, 400))


def test_splitting_skewed_anchor_groups_preserves_results(frame, nothing_is_small):
    shared_text = generate_prose(0, 30)
    rows = [
        (i, generate_prose(i, 12) + shared_text + generate_prose(-i - 999, 12))
        for i in range(1, 120)
    ]
    rows += [(200 + i, rows[0][1]) for i in range(40)]
    result_df = remove_repeats(frame(DOCS_SCHEMA, *rows), min_bytes=60, group_bytes=300)
    assert found(result_df) == Counter(brute_force_remove_repeats(rows, 60))


def test_splitting_multibyte_character_produces_valid_utf8(frame):
    result_df = remove_repeats(
        frame(DOCS_SCHEMA, (1, "sharedé"), (2, "sharedè")), min_bytes=5
    )
    assert [row.kept_text for row in result_df.collect()] == ["�"] * 2
