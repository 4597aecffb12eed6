"""Reporting jobs over stored facts and dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.operators.temporal import join_at_date
from dimflow.session import materialize, run_concurrently, shared
from dimflow.sources.layout import list_table_files
from dimflow.sources.tables import Source, overwrite_table, scan_source, scan_table
from dimflow.spec import DimensionSpec


def join_facts_as_of(
    spark: SparkSession,
    facts: Source,
    dimension: Source,
    spec: DimensionSpec,
    reporting_date: date,
    columns: Sequence[str],
) -> DataFrame:
    """Enrich each fact with ``columns`` from its dimension version as of ``reporting_date``.

    ``dimension`` may be an insert-only history, in which case the latest load breaks ties.
    """
    dim = scan_source(spark, dimension)
    tie_break = [spec.load_seq] if spec.load_seq in dim.columns else None
    return join_at_date(
        scan_source(spark, facts),
        dim,
        spec,
        reporting_date,
        columns,
        tie_break=tie_break,
    )


def write_reports(
    enriched: DataFrame, reports: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> list[DataFrame]:
    """Write several tables from one expensive DataFrame, which is computed only once.

    ``reports`` maps each table name to the function that derives it. The shared DataFrame is
    released afterwards, even on failure. Returns the written tables.
    """
    with shared(enriched) as shared_df:
        writes = [
            partial(overwrite_table, build(shared_df), table)
            for table, build in reports.items()
        ]
        return run_concurrently(enriched.sparkSession, *writes)


def measure_load(
    spark: SparkSession, table: str, load: Callable[[], object], is_new_version: Column
) -> DataFrame:
    """Run ``load`` and return a one-row summary of the files, bytes and rows written to ``table``.

    ``is_new_version`` identifies the rows the load is meant to add. ``rows_per_version`` and
    ``bytes_per_version`` measure write amplification relative to those rows.
    """
    file_name = F.substring_index("file_path", "/", -1).alias("file_name")
    old_files = materialize(
        list_table_files(spark, table).select(file_name, "size_bytes")
    )
    load()
    after_load = scan_table(spark, table)
    metadata = after_load.metadataColumn("_metadata")
    file_stats = after_load.groupBy(metadata["file_name"].alias("file_name")).agg(
        F.max(metadata["file_size"]).alias("size_bytes"),
        F.count("*").alias("n_rows"),
        F.count_if(is_new_version).alias("n_versions"),
    )
    return (
        file_stats.join(old_files, "file_name", "left_anti")
        .agg(
            F.count("*").alias("files_written"),
            total("size_bytes").alias("bytes_written"),
            total("n_rows").alias("rows_written"),
            total("n_versions").alias("new_versions"),
        )
        .withColumns(
            {
                "table_bytes_before": old_files.agg(total("size_bytes")).scalar(),
                "rows_per_version": F.try_divide("rows_written", "new_versions"),
                "bytes_per_version": F.try_divide("bytes_written", "new_versions"),
            }
        )
    )
