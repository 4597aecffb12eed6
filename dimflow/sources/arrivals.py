"""Stream the paths of newly arrived files without collecting them on the driver.

Spark's file source lists the entire monitored directory tree on every trigger and keeps all file
names on the driver. This module finds new paths with an anti join and writes them to Parquet
manifests, so the file source only has to monitor a few manifest files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.session import shared
from dimflow.sources.file_tree import FILE_PATH
from dimflow.sources.filesystem import escape_glob, make_folder

_MANIFEST_SCHEMA = f"{FILE_PATH} string, is_due boolean"
# The file source ignores files older than maxFileAge (default: 7 days) relative to the newest file.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class FileArrivalTracker:
    """Tracks the files discovered for a stream, recording each once in a manifest.

    Attributes:
        folder: Manifest directory. Must be retained as long as the stream's checkpoint.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all pending files.
    """

    folder: str
    files_per_batch: int | None = None

    def note(self, files_df: DataFrame, is_due: bool = True) -> None:
        """Record unseen ``file_path`` values in a manifest. They are streamed only if ``is_due``.

        Input paths must be distinct. Each call writes to its own directory. Paths left unrecorded
        by an interrupted call are treated as new by the next one.
        """
        spark = files_df.sparkSession
        seen_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            self._lists(spark), recursiveFileLookup=True
        )
        # Force a sort-merge join, since a broadcast would collect the seen paths on the driver.
        new_df = files_df.select(FILE_PATH).join(
            seen_df.hint("merge"), FILE_PATH, "left_anti"
        )
        with shared(new_df.withColumn("is_due", F.lit(is_due))) as manifest_df:
            if not manifest_df.isEmpty():
                writer = manifest_df.hint("rebalance").write
                writer = writer.option("maxRecordsPerFile", self.files_per_batch or 0)
                writer.parquet(f"{self.folder}/{uuid.uuid4().hex}")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream of the ``file_path`` values recorded with ``is_due`` set."""
        reader = spark.readStream.schema(_MANIFEST_SCHEMA)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        return reader.parquet(self._lists(spark)).filter("is_due").select(FILE_PATH)

    def _lists(self, spark: SparkSession) -> str:
        make_folder(spark, self.folder)
        return escape_glob(self.folder)
