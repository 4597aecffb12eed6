"""Medallion pipeline (bronze, silver, gold) from raw facts to a reconciled daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import total
from dimflow.operators.dedup import latest_per_key, union_by_name
from dimflow.operators.reconcile import require_equal_totals
from dimflow.operators.sizing import tasks_sized_for
from dimflow.operators.temporal import join_point_in_time
from dimflow.operators.validation import required, validate
from dimflow.schema import Schema
from dimflow.sources.catalog import Warehouse
from dimflow.sources.quarantine import quarantine_table, store_validated
from dimflow.sources.tables import (
    Source,
    overwrite_table,
    scan_source,
    scan_parquet,
    scan_table,
)
from dimflow.spec import DimensionSpec, FactSpec


def layered_report(
    warehouse: Warehouse,
    source: str,
    schema: Schema,
    facts: FactSpec,
    dimension: Source,
    spec: DimensionSpec,
) -> DataFrame:
    """Build the ``bronze``, ``silver`` and ``gold`` tables in ``warehouse`` and return gold.

    * Bronze holds every row of the Parquet files at ``source``, with its file path and row index.
    * Silver holds each fact's latest revision joined to the dimension version valid on its date,
      partitioned by that date. Facts missing a dimension key, date or amount go to
      ``silver_quarantine``.
    * Gold holds ``n_facts``, ``n_members``, ``n_unversioned`` and the summed measure, grouped by
      date and tracked columns.

    Each layer is published only if it reconciles with the previous one.
    """
    spark = warehouse.spark
    bronze = build_bronze(
        scan_parquet(spark, source, schema), warehouse.table("bronze"), facts
    )
    silver = build_silver(
        bronze, scan_source(spark, dimension), warehouse.table("silver"), facts, spec
    )
    return build_gold(silver, warehouse.table("gold"), facts, spec)


def build_bronze(raw: DataFrame, table: str, facts: FactSpec) -> DataFrame:
    """Write the rows of a Parquet scan unchanged, adding source file and row lineage columns."""
    metadata = raw.metadataColumn("_metadata")
    rows = raw.withColumns(
        {"source_file": metadata["file_path"], "source_row": metadata["row_index"]}
    )

    def reconcile(bronze: DataFrame) -> None:
        require_equal_totals(
            {"source": _totals(raw, facts), "bronze": _totals(bronze, facts)}
        )

    return overwrite_table(rows, table, check=reconcile)


def build_silver(
    bronze: DataFrame, dim: DataFrame, table: str, facts: FactSpec, spec: DimensionSpec
) -> DataFrame:
    """Write each fact's latest revision, if valid, joined to its dimension version.

    An invalid revision is quarantined, with no fallback to an older one.
    """
    rules = required([*spec.keys, facts.day, facts.measure])
    current = validate(latest_per_key(bronze, facts.keys, [facts.revision]), rules)
    dim_columns = [*spec.tracked, spec.start]
    enriched = join_point_in_time(
        current, dim, spec, facts.day, dim_columns, profile=bronze
    )

    def reconcile(silver: DataFrame) -> None:
        """Compare against latest revisions only; other bronze rows are superseded or duplicates."""
        latest_amount = F.max_by(facts.measure, facts.revision).alias(facts.measure)
        rejected = scan_table(bronze.sparkSession, quarantine_table(table))
        require_equal_totals(
            {
                "current bronze rows": _totals(
                    bronze.groupBy(*facts.keys).agg(latest_amount), facts
                ),
                "silver and quarantine": _totals(
                    union_by_name(silver, rejected), facts
                ),
            }
        )

    with tasks_sized_for(bronze, dim):
        return store_validated(
            enriched, table, [*bronze.columns, *dim_columns], [facts.day], reconcile
        )


def build_gold(
    silver: DataFrame, table: str, facts: FactSpec, spec: DimensionSpec
) -> DataFrame:
    """Write daily totals grouped by the tracked columns."""
    daily_totals = silver.groupBy(facts.day, *spec.tracked).agg(
        F.count("*").alias("n_facts"),
        F.count_distinct(*spec.keys).alias("n_members"),
        F.count_if(F.isnull(spec.start)).alias("n_unversioned"),
        F.sum(facts.measure).alias(facts.measure),
    )

    def reconcile(gold: DataFrame) -> None:
        require_equal_totals(
            {
                "silver": _totals(silver, facts),
                "gold": _totals(gold, facts, total("n_facts")),
            }
        )

    return overwrite_table(daily_totals, table, check=reconcile)


def _totals(df: DataFrame, facts: FactSpec, count: Column | None = None) -> DataFrame:
    count = F.count("*") if count is None else count
    return df.agg(count.alias("n_facts"), total(facts.measure).alias(facts.measure))
