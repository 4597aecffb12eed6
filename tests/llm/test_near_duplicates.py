import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from dimflow.llm.components import connected_components
from dimflow.llm.minhash import MinHash
from dimflow.llm.near_duplicates import (
    SimilarityMatcher,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_prose, words
from tests.support import as_multiset, rows


def shingles(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_components(docs):
    shingle_sets = [shingles(text) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    for (doc_id, _), shingle_set, group in zip(docs, shingle_sets, groups):
        min_doc_id = min({docs[row][0] for row in group} - {None}, default=None)
        yield doc_id, len(shingle_set), min_doc_id, doc_id == min_doc_id


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def test_near_duplicate_groups_match_brute_force(frame):
    long_text = generate_prose(1, 60_000)
    texts = [
        *[make_numbered_words("on", 0, end) for end in (79, 104)],
        *[make_numbered_words("under", 0, end) for end in (78, 104)],
        *[make_numbered_words("chain", 10 * i, 10 * i + 100) for i in range(12)],
        *[
            "Few Words",
            "few\twords\n",
            "words few",
            "É",
            "é",
            "a a a a a a a",
            "a a a a a",
            "a a",
        ],
        *[long_text, apply_random_edits(long_text, 100, 0)],
    ]
    docs = [(i * 7 % 53, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    docs += [(777, "A ROW without an id")]
    assert rows(find_near_duplicate_groups(frame(DOCS_SCHEMA, *docs))) == as_multiset(
        *brute_force_components(docs)
    )


def test_skewed_buckets_preserve_all_matches(frame, nothing_is_small):
    base = generate_prose(2, 120)
    boilerplate = generate_prose(3, 40)
    texts = [apply_random_edits(base, 2 + i % 4, i) for i in range(90)] + [
        base + "end"
    ] * 60
    texts += [
        f"{boilerplate} {make_numbered_words(f'own{i // 2}-', 0, 14 + i % 2)}"
        for i in range(80)
    ]
    docs = list(enumerate(texts))
    # Short bands produce oversized LSH buckets, and small tiles split most matching pairs.
    matcher = SimilarityMatcher(minhash=MinHash(bands=12, rows=1), tile_shingles=2000)
    assert rows(
        find_near_duplicate_groups(frame(DOCS_SCHEMA, *docs), matcher)
    ) == as_multiset(*brute_force_components(docs))


def test_link_tile_returns_fewer_edges_than_texts():
    matcher = SimilarityMatcher()
    texts = pa.array([f"{make_numbered_words('w', 0, 80)} own{i}" for i in range(200)])
    tile = pa.Table.from_struct_array(matcher.minhash.signatures(texts)).to_pydict()
    tile["shingles"] = [
        hashes.view(np.int64) for hashes in matcher.minhash.shingle_sets(texts)
    ]
    tile |= {"root": list(range(200)), "asking": [True] * 200, "asked": [True] * 200}
    assert matcher.link_tile(pa.table(tile)).to_pydict() == {
        "a": [0] * 199,
        "b": [*range(1, 200)],
    }


def test_drop_near_duplicates_keeps_one_row_per_group(frame):
    text = generate_prose(4, 200)
    docs = [
        (5, text, "a"),
        (3, text + "more", "b"),
        (3, text + "more", "b"),
        (3, text, "b"),
    ]
    docs += [(None, text, "c"), (7, None, "d"), (8, None, "e")]
    deduplicated_df = drop_near_duplicates(frame(f"{DOCS_SCHEMA}, key string", *docs))
    assert rows(deduplicated_df.drop("text")) == as_multiset(
        (3, "b"), (7, "d"), (8, "e")
    )


def test_odd_sketch_error_is_lower_at_high_similarity():
    minhash, errors = MinHash(), {}
    for n_shared in (300, 380):
        texts = [
            make_numbered_words(f"w{i}-", 0, 4 + n)
            for i in range(150)
            for n in (400, n_shared)
        ]
        sketches = np.array(
            minhash.signatures(pa.array(texts)).field("sketch").to_pylist()
        )
        estimates = minhash.estimate(sketches[::2], sketches[1::2])
        assert abs(estimates.mean() - n_shared / 400) < 0.01
        assert estimates.min() >= minhash.least_estimate(n_shared / 400)
        errors[n_shared] = estimates.std()
    assert errors[380] < 0.02 < errors[300] < 0.04


def test_connected_components_merge_across_partitions(frame, nothing_is_small):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(130, i) for i in range(100, 130)],
        (7, 7),
        (200, 200),
    ]
    components_df = connected_components(
        frame("a long, b long", *edges).repartition(8), task_edges=10
    )
    assert rows(components_df) == as_multiset(
        *[(i, 0) for i in range(1, 40)], *[(i, 100) for i in range(101, 131)]
    )
