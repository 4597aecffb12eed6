"""Write a corpus as range-coded token ids, and read it back.

A dataset is a folder of binary shards and a Parquet table ``index`` with one row per block: its
file, byte range, and global token offset. A block contains whole documents and is decoded
independently, which allows random access and isolates corruption. Numbers are little-endian:

==========  =================================================================================
12 bytes    ``TOK1``, the CRC-32 of the rest of the block, the CRC-32 of the ids as uint32
4 bytes     the number of documents
13 each     per document: document id (int64), null flag (1 byte), token count (uint32)
the rest    the token ids, encoded by :mod:`dimflow.llm.range_coder`
==========  =================================================================================

Every task attempt writes its own file. The index is written last and references only files from
successful attempts, so a lost executor or an aborted job cannot corrupt a dataset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.arrays import (
    binary_array,
    enable_memory_reuse,
    lengths_to_offsets,
    slice_bounds,
)
from dimflow.llm.frames import stage, estimate_task_count
from dimflow.llm.range_coder import compress, decompress
from dimflow.llm.tokenizing import ENCODE_BATCH_BYTES, TextEncoder, broadcast_encoder
from dimflow.operators.running import with_running_aggregates, sum_preceding
from dimflow.sources.filesystem import (
    make_arrow_fs_factory,
    make_folder,
    list_matching_folders,
)

_MAGIC = b"TOK1"
_FRAME_HEADER_FORMAT = "<4sI"  # magic, body checksum
_PAYLOAD_HEADER_FORMAT = "<II"  # token id checksum, document count
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = "shard long, file string, offset long, n_bytes long, n_documents long, n_tokens long"
_BLOCKS_PER_TASK = 2


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class Block(NamedTuple):
    """Metadata records for consecutive documents, and their concatenated token ids."""

    documents: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the block to its on-disk format."""
        header = struct.pack(
            _PAYLOAD_HEADER_FORMAT,
            zlib.crc32(self.ids.astype("<u4")),
            len(self.documents),
        )
        body = header + self.documents.tobytes() + compress(self.ids)
        return struct.pack(_FRAME_HEADER_FORMAT, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        """Deserialize a block, verifying the checksums of the stored bytes and the decoded ids."""
        body = data[struct.calcsize(_FRAME_HEADER_FORMAT) :]
        if not data.startswith(
            struct.pack(_FRAME_HEADER_FORMAT, _MAGIC, zlib.crc32(body))
        ):
            raise CorruptBlockError("the stored bytes do not match their checksum")
        ids_checksum, n_documents = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, body)
        documents = np.frombuffer(
            body, _DOCUMENT_DTYPE, n_documents, struct.calcsize(_PAYLOAD_HEADER_FORMAT)
        )
        ids = decompress(
            body[struct.calcsize(_PAYLOAD_HEADER_FORMAT) + documents.nbytes :]
        )
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return cls(documents, ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = 3 << 20,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, in ``doc_id`` order; return the index.

    A null or empty text produces only ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text hash. A block ends with the document that brings
    it to ``block_tokens``. If ``folder`` already contains a dataset, the write fails and leaves
    that dataset intact.
    """
    spark = docs.sparkSession
    if list_matching_folders(spark, folder, "index"):
        raise FileExistsError(f"a token dataset already exists in {folder}")
    encoder = broadcast_encoder(spark, tokenizer_path)
    fs_factory = make_arrow_fs_factory(spark, folder)
    make_folder(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _reblock(_tokenize(batches, encoder.value, end_id), block_tokens)
        if (first_block := next(blocks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        filename, (filesystem, base_path) = (
            f"shard-{shard:07}-{uuid.uuid4().hex}.tok",
            fs_factory(),
        )
        entries = []
        with filesystem.open_output_stream(f"{base_path}/{filename}") as out:
            for block in chain([first_block], blocks):
                byte_range = {
                    "offset": out.tell(),
                    "n_bytes": out.write(block.to_bytes()),
                }
                counts = {
                    "n_documents": len(block.documents),
                    "n_tokens": len(block.ids),
                }
                entries.append(
                    {"shard": shard, "file": filename, **byte_range, **counts}
                )
        yield pa.RecordBatch.from_pylist(entries)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = texts.repartitionByRange(
        estimate_task_count(docs, 16 << 20), *sort_keys
    )
    blocks_df = stage(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shard, _INDEX_SCHEMA
        )
    )
    shard_groups = [F.shiftright("shard", 10)]
    token_offset = sum_preceding(F.col("n_tokens"))
    index = with_running_aggregates(
        blocks_df, [], shard_groups, ["shard", "offset"], first_token=token_offset
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. A corrupt block fails the read.
    """
    index = spark.read.parquet(f"{folder}/index")
    fs_factory = make_arrow_fs_factory(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        filesystem, base_path = fs_factory()
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{entry['file']}") as file:
                block = Block.from_bytes(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            yield _block_to_record_batch(block, entry["first_token"])

    n_tasks = max(
        index.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return index.repartitionByRange(n_tasks, "first_token").mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Block]:
    for batch in batches:
        for start, end in slice_bounds(batch["text"], ENCODE_BATCH_BYTES):
            doc_ids, texts = batch[start:end].columns
            ids, offsets = encoder.encode(texts)
            documents = np.empty(len(texts), _DOCUMENT_DTYPE)
            documents["id"], documents["id_is_null"] = (
                doc_ids.fill_null(0),
                doc_ids.is_null(),
            )
            documents["n_tokens"] = np.diff(offsets) + 1
            yield Block(documents, np.insert(ids, offsets[1:], end_id))


def _reblock(blocks: Iterable[Block], block_tokens: int) -> Iterator[Block]:
    documents = np.empty(0, _DOCUMENT_DTYPE)
    ids = np.empty(0, np.uint32)
    for block in blocks:
        documents = np.append(documents, block.documents)
        ids = np.append(ids, block.ids)
        while len(ids) >= block_tokens:
            offsets = lengths_to_offsets(documents["n_tokens"])
            n_documents = np.searchsorted(offsets, block_tokens)
            yield Block(documents[:n_documents], ids[: offsets[n_documents]])
            documents = documents[n_documents:]
            ids = ids[offsets[n_documents] :]
    if len(documents):
        yield Block(documents, ids)


def _block_to_record_batch(block: Block, first_token: int) -> pa.RecordBatch:
    documents = block.documents
    offsets = lengths_to_offsets(block.documents["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["id"].copy(), mask=documents["id_is_null"].copy()
            ),
            "start": first_token + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_array(block.ids, offsets).cast(pa.binary()),
        }
    )
