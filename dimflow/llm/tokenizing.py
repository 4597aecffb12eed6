"""Tokenize text with a ``tokenizers`` file, caching token ids so repeated words are encoded once.

A byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries.
Texts are split into segments at positions where that regex is guaranteed to split, the library
encodes each segment missing from the worker's cache, and the segments' ids are concatenated. The
result is identical to encoding the whole text, which is the fallback for other tokenizer types.
"""

from __future__ import annotations

import os
from codecs import charmap_decode
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dimflow.llm.arrays import binary_array, flatten_to_bytes, record
from dimflow.llm.frames import broadcast_object, with_text_fields

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BATCH_BYTES = 2 << 20

_MAX_REMEMBERED_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_IS_NON_WHITESPACE = bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
# Two-byte characters with these lead and continuation bytes are all Latin or Cyrillic letters.
_IS_LETTER_LEAD = bytes(
    0xC3 <= byte <= 0xC9 or byte in (0xD0, 0xD1) for byte in range(256)
)
_IS_LETTER_CONTINUATION = bytes(byte not in (0x97, 0xB7) for byte in range(256))
_WORD_PATTERN = r"^ ?\pL+$"
# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class TextEncoder:
    """Tokenizer wrapper with a bounded cache of encoded segments. Adds no special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self._memory: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = flatten_to_bytes(texts)
        split_offsets = self._cuts(texts, data, offsets)
        segments = binary_array(data, split_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _is_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(f"{token.strip()}x".isalpha() for token in self._added_tokens)
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets of text boundaries and of safe splits in texts with no added token."""
        split_mask = np.zeros(len(data) + 1, bool)
        if self._is_byte_level:
            raw = data.tobytes()
            _mark_safe_splits(raw, split_mask[:-1])
            # At a text's last byte the lookahead reads the next text, so a split there is unsafe.
            split_mask[offsets - 1] = False
            for token in (
                token for token in self._added_tokens if token.encode() in raw
            ):
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return the ids of distinct segments as bytes. A full cache evicts its newer half."""
        if sum(batch.nbytes for batch in self._memory) > _MAX_REMEMBERED_BYTES:
            del self._memory[len(self._memory) // 2 :]
        cache = pa.Table.from_batches(self._memory, _CACHE_SCHEMA)
        hit_positions = pc.index_in(cache["piece"], segments)
        cached_ids = cache["ids"].filter(hit_positions.is_valid())
        indices = np.full(len(segments), -1)
        indices[hit_positions.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = segments.filter(indices < 0)
        indices[indices < 0] = len(cached_ids) + np.arange(len(misses))
        new_batch = pa.record_batch(
            [misses, self._run_tokenizer(misses)], _CACHE_SCHEMA
        )
        # Compact only small batches, so large ones are never copied again.
        is_small = (
            self._memory and self._memory[-1].nbytes < _MAX_REMEMBERED_BYTES // 64
        )
        batches_to_merge = [self._memory.pop()] if is_small else []
        self._memory.append(pa.concat_batches([*batches_to_merge, new_batch]))
        return pa.concat_arrays([*cached_ids.chunks, new_batch["ids"]]).take(indices)

    def _run_tokenizer(self, segments: pa.Array) -> pa.Array:
        """Encode segments. Single words need no pre-tokenization, so they skip it for speed."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        data, offsets = flatten_to_bytes(segments)
        mapped_text = charmap_decode(data, None, _BYTE_TO_UNICODE)[0]
        bounds = offsets.tolist()
        word_mask = pc.match_substring_regex(
            segments.view(pa.large_string()), _WORD_PATTERN
        )
        ids, id_offsets = [], [0]
        for start, end, is_word in zip(
            bounds, bounds[1:], np.array(word_mask) & self._is_byte_level
        ):
            if is_word:
                ids += [token.id for token in tokenize(mapped_text[start:end])]
            else:
                text = data[start:end].tobytes().decode("utf-8", "replace")
                ids += encode([text], add_special_tokens=False)[0].ids
            id_offsets.append(len(ids))
        return binary_array(np.array(ids, np.uint32), np.array(id_offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast:
    """Broadcast an encoder for a tokenizer file, by default the one in ``$TOKENIZER_DIR``."""
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give a tokenizer_path, or set TOKENIZER_DIR")
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_object(spark, TextEncoder(Path(tokenizer_path).read_text("utf-8")))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, which includes an end-of-text token and so is 1 for null or empty text."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return record(n_tokens=np.diff(encoder.value.encode(texts)[1]) + 1)

    return with_text_fields(
        docs, count_batch_tokens, "n_tokens long", ENCODE_BATCH_BYTES
    )


def _mark_safe_splits(raw: bytes, split_mask: np.ndarray) -> None:
    """Mark splits before a word's leading space, after a word, and after an isolated newline."""
    data = np.frombuffer(raw, np.uint8)
    is_non_space, is_alphanumeric, is_lead, is_continuation = (
        np.frombuffer(raw.translate(table), bool)
        for table in (
            _IS_NON_WHITESPACE,
            _IS_ALPHANUMERIC,
            _IS_LETTER_LEAD,
            _IS_LETTER_CONTINUATION,
        )
    )
    is_symbol = (data < 128) & ~is_alphanumeric
    split_mask[:-1] = (data[:-1] == ord(" ")) & is_non_space[1:]
    split_mask[1:] |= is_alphanumeric[:-1] & is_symbol[1:]
    split_mask[2:] |= is_lead[:-2] & is_continuation[1:-1] & is_symbol[2:]
    split_mask[2:] |= (
        is_symbol[:-2]
        & is_non_space[:-2]
        & (data[1:-1] == ord("\n"))
        & is_non_space[2:]
    )
