import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimflow.llm.range_coder import MAX_ID, compress, decompress
from dimflow.llm.token_files import read_token_files, write_token_files
from dimflow.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder, broadcast_encoder
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_prose
from tests.support import fail_first_task_attempt

FRAGMENTS = [*"aZ7 .'\n\t\r\x1c\x00é \u0085 　 —漢", "  ", "'ll"]
FRAGMENTS += ["×", "ж", ".\n", "<|endoftext|>"]


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def test_encodes_all_printable_characters_when_cache_overflows(monkeypatch):
    monkeypatch.setattr("dimflow.llm.tokenizing._MAX_REMEMBERED_BYTES", 50_000)
    tokenizer_json = tokenizer_file().read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    chars = "".join(filter(str.isprintable, map(chr, range(0x110000))))
    for width in (40, 41, 40):
        text = " ".join(chars[i : i + width] for i in range(0, len(chars), width))
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference_tokenizer.encode(text).ids
        )


def test_broadcast_encoder_works_without_dimflow_installed(spark):
    script = (
        "import pickle, sys, pyarrow; sys.modules['dimflow'] = None;"
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['two words']))[1])"
    )
    pickled_encoder = Path(broadcast_encoder(spark)._path).read_bytes()
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled_encoder)
        == b"[0 2]\n"
    )


@pytest.mark.parametrize("n_ids", [0, 1, 2, 255, 257, 150_001])
@pytest.mark.parametrize("largest", [0, 1, 300, MAX_ID])
def test_compression_round_trip(n_ids, largest):
    ids = np.random.default_rng(n_ids).integers(0, largest + 1, n_ids).astype(np.uint32)
    assert np.array_equal(decompress(compress(ids)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        compressed = compress(ids)
        assert np.array_equal(decompress(compressed), ids)
        return 8 * len(compressed) / len(ids)

    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 16, 200_000) * 3000) < 4.8
    assert bits_per_id(np.tile(rng.permutation(999), 200)) < 1
    # Each bigram of 16 IDs occurs once per period, so predicting the next ID needs order-2 context.
    de_bruijn_sequence = [
        x
        for a in range(16)
        for x in [a, *(y for b in range(a + 1, 16) for y in (a, b))]
    ]
    assert bits_per_id(np.tile(de_bruijn_sequence, 5000)) < 1


def test_compress_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="between"):
        compress(np.array([MAX_ID + 1]))


def test_token_files_are_complete_and_ordered_after_task_retries(
    spark, frame, tmp_path
):
    texts = [(i * 37 % 101, generate_prose(i, 10 * i)) for i in range(60)] + [
        (500, generate_prose(1, 50_000))
    ]
    docs_df = fail_first_task_attempt(frame(DOCS_SCHEMA, *texts, *EDGE_CASE_ROWS))
    index_df = write_token_files(docs_df, str(tmp_path), end_id=2, block_tokens=2000)
    records = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    assert Counter(
        (r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in records
    ) == Counter(
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        )
        for doc_id, text in texts + EDGE_CASE_ROWS
    )
    doc_ids = [row.doc_id for row in records]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [r.start for r in records] == np.cumsum(
        [0] + [r.n_tokens for r in records[:-1]]
    ).tolist()
    assert index_df.count() > len(list(tmp_path.glob("*.tok"))) > 1


def test_token_files_reject_overwrite_and_detect_corruption(spark, frame, tmp_path):
    write_token_files(
        frame(DOCS_SCHEMA, (1, generate_prose(1, 100))), str(tmp_path), end_id=2
    )
    (shard,) = tmp_path.glob("*.tok")
    with pytest.raises(Exception, match="already exists"):
        write_token_files(frame(DOCS_SCHEMA, (2, "other")), str(tmp_path), end_id=2)
    assert [row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()] == [
        1
    ]

    # Flip one bit to simulate file corruption.
    shard_bytes = bytearray(shard.read_bytes())
    shard_bytes[-20] ^= 1
    shard.write_bytes(shard_bytes)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
