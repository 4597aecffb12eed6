"""Read CSV directory trees and write fully quoted CSV files for data exchange.

Spark's CSV reader cannot be configured to preserve every character: it either normalizes line
endings inside quoted fields or leaves a CRLF's carriage return in the last field. It also skips
directories whose names start with ``_`` or ``.``. Instead, tasks list the files and split them at
record boundaries, and Spark parses the records with ``from_csv``.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimflow.operators.validation import REASONS
from dimflow.schema import Schema, as_struct
from dimflow.sources.arrivals import FileArrivalTracker
from dimflow.sources.file_tree import (
    FILE_PATH,
    Batches,
    repartition_by_file,
    is_data_file,
    list_files,
    name_matches,
)
from dimflow.sources.filesystem import (
    make_arrow_fs_factory,
    list_matching_folders,
    qualify_path,
)

MALFORMED = "malformed_record"

_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Dialect:
    """Format options for UTF-8 CSV files. Quoted fields may contain line breaks.

    Attributes:
        null_marker: String that represents null. By default, every empty field is null.
        quote_nulls: Whether to quote the null marker like any other value when copying files.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    header: bool = True
    null_marker: str = ""
    quote_nulls: bool = True

    def options(self) -> dict[str, str | bool]:
        """Return Spark CSV parser and writer options that preserve text unchanged."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "header": self.header,
            "nullValue": self.null_marker,
            "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def quoted_line(self, values: Sequence[Column]) -> Column:
        """Format a record as a CSV line with quoted fields."""
        fields = []
        for value in values:
            text = F.coalesce(value.cast("string"), F.lit(self.null_marker))
            for char in self._special_characters():
                text = F.replace(text, F.lit(char), F.lit(self.escape + char))
            quoted = F.concat(F.lit(self.quote), text, F.lit(self.quote))
            should_quote = value.isNotNull() | self.quote_nulls
            fields.append(F.when(should_quote, quoted).otherwise(self.null_marker))
        return F.concat(F.concat_ws(self.delimiter, *fields), F.lit("\n"))

    def header_line(self, columns: Sequence[str]) -> str:
        """Return the quoted header line, or an empty string if the dialect has no header."""
        escapes = str.maketrans(
            {c: self.escape + c for c in self._special_characters()}
        )
        fields = [self.quote + name.translate(escapes) + self.quote for name in columns]
        return self.delimiter.join(fields) + "\n" if self.header else ""

    def record_pattern(self) -> re.Pattern[bytes]:
        """Return a regex matching a record with its surrounding newlines, or the remaining input."""
        quote, escape, sep_end = map(
            re.escape, (self.quote, self.escape, self.delimiter[-1])
        )
        escaped = quote * 2 if self.escape == self.quote else f"{escape}.|{quote * 2}"
        quoted_field = (
            rf"(?<![^{sep_end}\n]){quote}(?:[^{quote}{escape}]++|{escaped})*+{quote}"
        )
        literal_quote = rf"(?<=[^{sep_end}\n]){quote}"
        record = rf"[\r\n]*+(?:[^{quote}\n]++|{quoted_field}|{literal_quote})++\n"
        return re.compile(f"{record}|.+".encode(), re.DOTALL)

    def _special_characters(self) -> list[str]:
        return list(dict.fromkeys([self.escape, self.quote]))


@dataclass(frozen=True)
class CsvTree:
    """Specifies which CSV files to read from a directory tree and their string fields.

    Directories may have any name and are never inferred as partition columns. Files whose names
    start with ``_`` or ``.`` are treated as markers or checksums and are not read.

    Attributes:
        root: Directory or storage URI. Returned paths are relative to it.
        fields: Field names, in positional order.
        folder_glob: Glob pattern for the directories to read, relative to ``root``.
        file_glob: Glob pattern for file names.
        recursive: Whether to read the matching directories recursively.
    """

    root: str
    fields: Sequence[str]
    folder_glob: str = ""
    file_glob: str = "*"
    recursive: bool = True
    dialect: Dialect = Dialect()


def scan_file_tree(spark: SparkSession, tree: CsvTree) -> DataFrame:
    """Read the selected files into ``file_path``, the string fields and ``malformed_record``.

    ``malformed_record`` holds the raw text of a record with too few or too many fields, and is
    otherwise null. Blank lines are skipped. Lines may end in LF or CRLF.
    """
    return _parse_records(
        _read_records(select_files(spark, tree), tree.root, tree.dialect), tree
    )


def select_files(spark: SparkSession, tree: CsvTree) -> DataFrame:
    """List the ``file_path`` and ``size_bytes`` of the selected files."""
    return list_files(
        spark, tree.root, tree.folder_glob, tree.file_glob, tree.recursive
    )


def discover_files(
    spark: SparkSession, tree: CsvTree, tracker: FileArrivalTracker
) -> None:
    """Register unseen data files for :func:`stream_file_tree`, regardless of their age."""
    tracker.note(select_files(spark, tree).filter(is_data_file()))


def stream_file_tree(
    spark: SparkSession, tree: CsvTree, tracker: FileArrivalTracker
) -> DataFrame:
    """Stream each discovered file once, with the same output as :func:`scan_file_tree`."""
    return _parse_records(
        _read_records(tracker.stream(spark), tree.root, tree.dialect), tree
    )


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Return malformed records with their file path and rejection reason, for quarantine."""
    return records_df.filter(F.isnotnull(MALFORMED)).select(
        FILE_PATH, MALFORMED, F.lit("wrong_field_count").alias(REASONS)
    )


def scan_delimited(
    spark: SparkSession, path: str, schema: Schema, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read a trusted CSV file or directory into typed columns.

    Lines may end in LF or CRLF. A malformed record fails the job.
    """
    root = qualify_path(spark, path)
    if list_matching_folders(spark, root, ""):
        files = list_files(spark, root)
    else:
        root, _, file_name = root.rpartition("/")
        files = list_files(spark, root, file_glob=file_name, recursive=False)
        if files.isEmpty():
            raise FileNotFoundError(path)
    parsed_fields = _parse_fields(
        as_struct(schema), {**dialect.options(), "mode": "FAILFAST"}
    )
    return _read_records(files, root, dialect).select(parsed_fields)


def write_delimited(
    df: DataFrame, path: str, dialect: Dialect = Dialect(), quote_all: bool = True
) -> None:
    """Write ``df`` to a new directory of ``.csv`` files, one per task."""
    writer = df.write.options(
        **dialect.options(), quoteAll=quote_all, emptyValue=dialect.quote * 2
    )
    writer.csv(path)


def lossless_dialect(df: DataFrame, dialect: Dialect = Dialect()) -> Dialect:
    r"""Return a copy of ``dialect`` whose null marker does not collide with any string in ``df``.

    This keeps nulls distinct from empty strings. The marker is the conventional ``\N``, with extra
    ``N`` characters appended as needed.
    """
    marker_lengths = [
        F.max(F.when(F.col(name).rlike(r"^\\N+\z"), F.length(name)))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    max_length = (
        df.agg(F.greatest(F.lit(1), *marker_lengths)).first()[0]
        if marker_lengths
        else 1
    )
    return replace(dialect, null_marker="\\" + "N" * max_length)


def _read_records(files: DataFrame, root: str, dialect: Dialect) -> DataFrame:
    """Read each file's records in order as ``(file_path, record)``, skipping headers and blanks."""
    fs_factory = make_arrow_fs_factory(files.sparkSession, root)
    pattern = dialect.record_pattern()
    n_headers = int(dialect.header)

    def iter_record_blocks(stream: pa.NativeFile) -> Iterator[list[bytes]]:
        remainder = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
        records = pattern.findall(remainder + stream.read(_READ_BYTES))
        while chunk := stream.read(_READ_BYTES):
            remainder = records.pop()
            if records:
                yield records
            records = pattern.findall(remainder + chunk)
        yield records

    def read_partition(batches: Batches) -> Batches:
        filesystem, base_path = fs_factory()
        for path in (path for batch in batches for path in batch[0].to_pylist()):
            with filesystem.open_input_stream(f"{base_path}/{path}") as stream:
                for block_index, block in enumerate(iter_record_blocks(stream)):
                    records = pa.array(block, pa.binary())[
                        0 if block_index else n_headers :
                    ]
                    paths = pa.repeat(path, len(records))
                    yield pa.record_batch({FILE_PATH: paths, "record": records})

    paths_df = repartition_by_file(files.filter(is_data_file()).select(FILE_PATH))
    raw_df = paths_df.mapInArrow(read_partition, f"{FILE_PATH} string, record binary")
    record = F.trim(F.col("record").cast("string"), F.lit("\r\n"))
    return raw_df.withColumn("record", record).filter(F.col("record") != "")


def _parse_records(records_df: DataFrame, tree: CsvTree) -> DataFrame:
    schema = StructType(
        [StructField(name, StringType()) for name in (*tree.fields, MALFORMED)]
    )
    options = {**tree.dialect.options(), "columnNameOfCorruptRecord": MALFORMED}
    return records_df.select(FILE_PATH, _parse_fields(schema, options))


def _parse_fields(schema: StructType, options: dict[str, str | bool]) -> Column:
    """Parse ``record`` into columns. The ``inline`` generator stops filters from reparsing it."""
    return F.inline(F.array(F.from_csv("record", schema.toDDL(), options)))
