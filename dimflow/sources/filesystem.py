"""Path utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
_MAX_PARALLEL_RENAMES = 32


def is_path(target: str) -> bool:
    """Return whether ``target`` is a path or URI. Table names never contain a slash."""
    return "/" in target


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, without a trailing slash."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List folders matching a glob, relative to ``root``; an empty string denotes ``root``."""
    root = qualify_path(spark, root)
    filesystem, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(root)}/{pattern}"
    )
    return [
        status.getPath().toString()[len(root) + 1 :]
        for status in filesystem.globStatus(glob_path) or []
        if status.isDirectory()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move_data_files(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move the data files in each staging folder to its destination folder.

    Renames run concurrently because object stores implement them as server-side copies.
    """

    def list_staged_files(folder: str) -> list[tuple[Any, str]]:
        filesystem, glob_path = _resolve_hadoop_path(
            spark, f"{escape_glob(folder)}/part-*"
        )
        return [
            (status.getPath(), destinations[folder])
            for status in filesystem.globStatus(glob_path)
        ]

    def move_file(file: Any, destination: str) -> None:
        filesystem, target = _resolve_hadoop_path(
            spark, f"{destination}/{file.getName()}"
        )
        if not filesystem.rename(file, target):
            raise OSError(f"could not move {file.toString()} to {destination}")

    folders = [
        src
        for src, dst in destinations.items()
        if qualify_path(spark, src) != qualify_path(spark, dst)
    ]
    with ThreadPoolExecutor(_MAX_PARALLEL_RENAMES) as pool:
        moves = [
            move
            for folder_moves in pool.map(list_staged_files, folders)
            for move in folder_moves
        ]
        list(pool.map(move_file, *zip(*moves)))


def make_arrow_fs_factory(
    spark: SparkSession, root: str
) -> Callable[[], tuple[arrow_fs.FileSystem, str]]:
    """Return a factory that tasks call to get the Arrow file system and path for ``root``."""
    uri = to_arrow_uri(qualify_path(spark, root))
    return lambda: arrow_fs.FileSystem.from_uri(uri)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI, whose path is not percent-encoded, to an Arrow URI."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
