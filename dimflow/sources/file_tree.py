"""List and write individually named files on the executors.

Spark's file scans skip empty files and some directories, and its writers generate their own file
names, so this module uses Arrow filesystems inside Spark tasks. Arrow resolves credentials from
the executor environment. The task functions are closures over plain values, so executors do not
need this package installed.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.session import create_local_df
from dimflow.sources.filesystem import (
    make_arrow_fs_factory,
    to_arrow_uri,
    list_matching_folders,
)

FILE_PATH = "file_path"

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 10_000


def list_files(
    spark: SparkSession,
    root: str,
    folder_glob: str = "",
    file_glob: str = "*",
    recursive: bool = True,
) -> DataFrame:
    """List the ``file_path`` (relative to ``root``) and ``size_bytes`` of matching files.

    Empty files are included, and no file is opened.
    """
    folders = list_matching_folders(spark, root, folder_glob)
    folders_df = create_local_df(
        spark, [(folder,) for folder in folders], f"{FILE_PATH} string"
    )
    entries_df = _expand_folders(folders_df, root, recursive=False)
    if recursive:
        # Repartition the subdirectories so that a large directory is listed by many tasks.
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, FILE_PATH
        )
        entries_df = _expand_folders(repartitioned_df, root, recursive=True)
    return entries_df.filter(F.isnotnull("size_bytes") & name_matches(file_glob))


def list_folders(
    spark: SparkSession, folders: Mapping[Sequence[str | None], str]
) -> DataFrame:
    """List the files in labelled directory URIs, non-recursively.

    Returns ``label``, ``file_path`` and ``size_bytes`` for each file.
    """
    locations = [
        (list(label), folder, to_arrow_uri(folder)) for label, folder in folders.items()
    ]
    schema = pa.schema(
        {
            "label": pa.list_(pa.string()),
            FILE_PATH: pa.string(),
            "size_bytes": pa.int64(),
        }
    )

    def list_partition(batches: Batches) -> Batches:
        for location in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = arrow_fs.FileSystem.from_uri(location["uri"])
            entries = filesystem.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True)
            )
            files = [info for info in entries if info.is_file]
            paths = [f"{location['folder']}/{info.base_name}" for info in files]
            columns = [
                [location["label"]] * len(files),
                paths,
                [info.size for info in files],
            ]
            yield pa.record_batch(columns, schema)

    folders_df = create_local_df(
        spark, locations, "label array<string>, folder string, uri string"
    )
    return folders_df.mapInArrow(
        list_partition, f"label array<string>, {FILE_PATH} string, size_bytes bigint"
    )


def name_matches(file_glob: str) -> Column:
    """Return a predicate that matches the base name of ``file_path`` against a glob pattern."""
    return F.substring_index(FILE_PATH, "/", -1).rlike(_glob_to_regex(file_glob))


def is_data_file() -> Column:
    """Return a predicate excluding marker, checksum and temporary files (``_`` or ``.`` prefix)."""
    return ~F.col(FILE_PATH).rlike(r"(^|/)[_.][^/]*\z")


def repartition_by_file(df: DataFrame, path_col: str = FILE_PATH) -> DataFrame:
    """Repartition by path into ``spark.sql.shuffle.partitions`` partitions, regardless of size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), path_col
    )


def write_files(chunks_df: DataFrame, root: str, header: str = "") -> DataFrame:
    """Write text chunks to their target files under ``root``, overwriting existing files.

    The first two columns of ``chunks_df`` are the relative path and the text. A file's chunks must
    be consecutive within one partition, as they are in a scan of unsplittable files. Chunks are
    streamed, so a file may be larger than memory. Each file is written to a temporary path and
    renamed once complete, which makes task retries safe.

    The write is lazy and runs only when the result is consumed. The result has a row with
    ``file_path`` and ``n_pieces`` for each file. Rows with null text pass through with their extra
    columns and a null ``n_pieces``, so one pass can both write records and report rejected ones.
    """
    fs_factory = make_arrow_fs_factory(chunks_df.sparkSession, root)

    def split_by_path(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[0]).run_ends.to_pylist()
            yield from (
                (batch[0][start].as_py(), batch[start:end])
                for start, end in pairwise([0, *run_ends])
            )

    def write_partition(batches: Batches) -> Batches:
        filesystem, base_path = fs_factory()
        chunk_counts: dict[str, int] = {}
        for path, file_batches in groupby(split_by_path(batches), key=itemgetter(0)):
            if path in chunk_counts:
                raise ValueError(f"the pieces of {path!r} are not consecutive")
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain relative path")
            target_path = f"{base_path}/{path}"
            folder = posixpath.dirname(target_path)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
            filesystem.create_dir(folder)
            chunk_counts[path] = 0
            with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as out:
                out.write(header.encode())
                for _, batch in file_batches:
                    chunks, metadata = batch[1].drop_null(), batch.remove_column(1)
                    joined = pc.binary_join(
                        pa.ListArray.from_arrays([0, len(chunks)], chunks), b""
                    )
                    out.write(joined[0].as_buffer())
                    chunk_counts[path] += len(chunks)
                    if batch[1].null_count:
                        yield metadata.filter(batch[1].is_null())
            filesystem.move(temp_path, target_path)
        if chunk_counts:
            file_stats = [
                {FILE_PATH: path, "n_pieces": n} for path, n in chunk_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(file_stats, metadata.schema)

    path_col, text_col, *extra_cols = chunks_df.columns
    encoded_df = chunks_df.select(
        F.col(path_col).alias(FILE_PATH),
        F.col(text_col).cast("binary"),
        F.lit(None).cast("bigint").alias("n_pieces"),
        *extra_cols,
    )
    output_schema = StructType(
        [encoded_df.schema[0], *encoded_df.schema[2:]]
    ).toNullable()
    return encoded_df.mapInArrow(write_partition, output_schema)


def unpack_files(files_df: DataFrame, root: str) -> int:
    """Write each (relative path, content) row as a file and return the number of files."""
    return write_files(repartition_by_file(files_df, files_df.columns[0]), root).count()


def _expand_folders(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each directory (an entry with no size) with its contents."""
    fs_factory = make_arrow_fs_factory(entries_df.sparkSession, root)
    schema = pa.schema({FILE_PATH: pa.string(), "size_bytes": pa.int64()})

    def expand_entries(batches: Batches) -> Iterator[dict]:
        filesystem, base_path = fs_factory()
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if entry.get("size_bytes") is not None:
                yield entry
                continue
            folder = f"{base_path}/{entry[FILE_PATH]}".rstrip("/")
            selector = arrow_fs.FileSelector(folder, recursive=recursive)
            for info in filesystem.get_file_info(selector):
                yield {
                    FILE_PATH: info.path[len(base_path) + 1 :],
                    "size_bytes": info.size,
                }

    def list_partition(batches: Batches) -> Batches:
        entries = expand_entries(batches)
        while chunk := list(islice(entries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return entries_df.mapInArrow(
        list_partition, f"{FILE_PATH} string, size_bytes bigint"
    )


def _glob_to_regex(glob: str) -> str:
    """Convert a file name glob to a regex. Only the ``*`` and ``?`` wildcards are supported."""
    if set(glob) & set("/\\[]{}"):
        raise ValueError(f"a file wildcard is one name with * or ?, not {glob!r}")
    wildcards = {"*": ".*", "?": "."}
    return r"(?s)\A" + "".join(wildcards.get(c) or re.escape(c) for c in glob) + r"\z"
