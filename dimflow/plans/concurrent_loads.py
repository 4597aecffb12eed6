"""Prepare multiple loads of one dimension in parallel using optimistic concurrency.

Change detection is most of a load's work, so it runs concurrently for all loads against the
current dimension. A load's results stay valid unless an earlier load changes one of its keys.
These conflicts are detected with a join, and only the conflicting records are compared again. A
single writer commits the loads in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.changes import CHANGE_TYPE, UNCHANGED, classify_changes
from dimflow.operators.dedup import union_by_name
from dimflow.operators.scd2 import prepare_batch
from dimflow.operators.temporal import active_rows
from dimflow.plans.dimension_loads import store_merge
from dimflow.session import materialize, run_concurrently
from dimflow.sources.append import open_for_update
from dimflow.sources.catalog import set_table_properties, table_properties
from dimflow.sources.quarantine import quarantine_missing_keys
from dimflow.sources.tables import overwrite_table, scan_table
from dimflow.spec import DimensionSpec


@dataclass(frozen=True)
class BatchLoad:
    """A batch to merge, with a name that is unique per load date."""

    name: str
    batch: DataFrame
    load_date: date
    order_by: Sequence[str] = ()

    @property
    def receipt(self) -> str:
        """The table property key that marks this load as committed."""
        return f"dimflow.load.{self.load_date}.{self.name}"


def load_concurrently(
    spark: SparkSession, table: str, spec: DimensionSpec, loads: Sequence[BatchLoad]
) -> DataFrame:
    """Merge ``loads`` as if they ran sequentially and return the dimension.

    ``<table>_conflicts`` lists the keys that had to be compared again for each ``load``. A restart
    skips loads that are already committed.
    """
    active = active_rows(open_for_update(spark, table), spec)
    keys = list(spec.keys)
    properties = table_properties(spark, table)
    pending = [load for load in loads if load.receipt not in properties]

    def detect_changes(load: BatchLoad) -> DataFrame:
        valid_records = quarantine_missing_keys(
            load.batch, keys, f"{table}_{load.name}", load.load_date
        )
        records = prepare_batch(valid_records, active, spec, load.order_by)
        return materialize(classify_changes(records, active, spec))

    merged_keys = active.select(keys).limit(0)
    conflicts = []
    for load, classified in zip(
        pending,
        run_concurrently(spark, *[partial(detect_changes, load) for load in pending]),
    ):
        flagged = classified.join(
            merged_keys.distinct().withColumn("_retry", F.lit(True)), keys, "left"
        )
        batch = flagged.filter((F.col(CHANGE_TYPE) != UNCHANGED) | F.col("_retry"))
        store_merge(batch, table, spec, load.load_date)
        set_table_properties(spark, table, {load.receipt: "stored"})
        merged_keys = merged_keys.union(batch.select(keys))
        conflicts.append(
            flagged.filter("_retry").select(F.lit(load.name).alias("load"), *keys)
        )
    if conflicts:
        overwrite_table(union_by_name(*conflicts), f"{table}_conflicts")
    return scan_table(spark, table)
