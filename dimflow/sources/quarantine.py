"""Storage of rejected rows and their ``reasons`` in ``<table>_quarantine``.

The quarantine table is partitioned by ``load_id``. Rerunning a load overwrites only that load's
rejected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.rows import all_not_null
from dimflow.operators.validation import REASONS, is_accepted
from dimflow.sources.catalog import alter_table, sql_columns
from dimflow.sources.filesystem import make_folder
from dimflow.sources.partitions import replace_partitions
from dimflow.sources.tables import (
    Check,
    rebalance_by_partition,
    ensure_table,
    publish_folder,
    read_staged,
    scan_table,
    stage_files,
)

LOAD_ID = "load_id"
FULL_LOAD = "full"


def quarantine_table(table: str) -> str:
    """Return the name of the quarantine table for ``table``."""
    return f"{table}_quarantine"


def write_quarantine(
    rejected_df: DataFrame, table: str, load_id: object = FULL_LOAD
) -> None:
    """Write the rows rejected by one load of ``table`` to its quarantine table.

    Source schemas may differ between loads, so the quarantine schema evolves to add new columns.
    """
    spark = rejected_df.sparkSession
    quarantine_name = quarantine_table(table)
    output_df = rejected_df.withColumn(LOAD_ID, F.lit(str(load_id)))
    ensure_table(spark, quarantine_name, output_df.schema, [LOAD_ID])
    existing_dtypes = dict(spark.table(quarantine_name).dtypes)
    if added_cols := [
        (name, dtype) for name, dtype in output_df.dtypes if name not in existing_dtypes
    ]:
        alter_table(spark, quarantine_name, f"ADD COLUMNS ({sql_columns(added_cols)})")
    missing_cols = {
        c: F.lit(None).cast(dtype)
        for c, dtype in existing_dtypes.items()
        if c not in output_df.columns
    }
    replace_partitions(
        output_df.withColumns(missing_cols).hint("rebalance"),
        quarantine_name,
        scope=[(str(load_id),)],
    )


def quarantine_missing_keys(
    df: DataFrame, keys: Sequence[str], table: str, load_id: object = FULL_LOAD
) -> DataFrame:
    """Quarantine rows with a null in any key column, and return the remaining rows."""
    has_key = all_not_null(keys)
    write_quarantine(
        df.filter(~has_key).withColumn(REASONS, F.lit("missing_key")), table, load_id
    )
    return df.filter(has_key)


def store_validated(
    validated_df: DataFrame,
    table: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    check: Check | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the given ``columns`` of the accepted rows and quarantine the rest.

    A single write partitions the rows by validation result, so the input is read and validated
    only once. ``check`` runs on the accepted rows before they are published. Returns a fresh read
    of the table.
    """
    spark = validated_df.sparkSession
    staging_partition_by = ["passed", *partition_by]
    flagged_df = validated_df.withColumn("passed", is_accepted())
    folder = stage_files(
        (
            rebalance_by_partition(flagged_df, staging_partition_by)
            if partition_by
            else flagged_df
        ),
        table,
        staging_partition_by,
    )
    accepted_folder = f"{folder}/passed=true"
    rejected_folder = f"{folder}/passed=false"
    make_folder(spark, accepted_folder)
    make_folder(spark, rejected_folder)
    write_quarantine(
        read_staged(validated_df, table, rejected_folder).select(validated_df.columns),
        table,
    )
    if check:
        check(read_staged(validated_df.select(*columns), table, accepted_folder))
    publish_folder(
        spark,
        table,
        accepted_folder,
        validated_df.select(*columns).schema,
        partition_by,
    )
    return scan_table(spark, table)
