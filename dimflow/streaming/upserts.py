"""Streaming upserts for current-state tables, SCD Type 2 histories and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.operators.backfill import scd2_backfill
from dimflow.operators.dedup import latest_per_key
from dimflow.operators.joins import adaptive_join
from dimflow.operators.validation import is_accepted, required, validate
from dimflow.sources.quarantine import write_quarantine, quarantine_missing_keys
from dimflow.spec import DimensionSpec, FactSpec
from dimflow.streaming.keyed_table import REPLACED, KeyedTable
from dimflow.streaming.runner import FIVE_MINUTES, run_micro_batches


def stream_merge(
    stream: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    order_by: Sequence[str],
    *,
    initial: DataFrame | None = None,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Upsert each micro-batch into a table with one row per key, seeded from ``initial``.

    A row replaces the stored row only if its ``order_by`` value is greater, so stale and duplicate
    rows have no effect. Rows with a missing key are quarantined.
    """
    target.create(stream.sparkSession, stream.schema, initial)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = quarantine_missing_keys(batch_df, target.keys, target.name, batch_id)
        target.upsert(valid_df, batch_id, order_by)

    return run_micro_batches(
        stream, process_batch, target.changes, checkpoint, interval
    )


def stream_history(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    spec: DimensionSpec,
    date_col: str,
    order_by: Sequence[str],
    *,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Maintain an SCD Type 2 history from dated records that may arrive out of order.

    A late record can turn a previously unchanged record into a new version, so versions alone are
    not enough state. The latest record per member and day is stored in ``<table>_observations``,
    and the history is rebuilt only for members whose observations changed in the batch.
    """
    spark = stream.sparkSession
    observations_table = KeyedTable(f"{table}_observations", [*spec.keys, date_col])
    history_table = KeyedTable(table, spec.keys)
    observations_table.create(spark, stream.schema)
    history_table.create(spark, scd2_backfill(stream, spec, date_col, order_by).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = quarantine_missing_keys(batch_df, spec.keys, table, batch_id)
        changed_keys_df = observations_table.upsert(
            valid_df, batch_id, order_by
        ).select(*spec.keys)
        observations_df = observations_table.rows_after(batch_id, like=changed_keys_df)
        history_table.put(
            scd2_backfill(observations_df, spec, date_col, order_by), batch_id
        )

    return run_micro_batches(
        stream, process_batch, history_table.changes, checkpoint, interval
    )


def stream_totals(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    facts: FactSpec,
    snapshot: DataFrame,
    spec: DimensionSpec,
    *,
    interval: str | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Maintain ``n_facts`` and the measure total by day and the tracked columns of ``snapshot``.

    The latest revision of each fact is stored in ``<table>_facts``. A correction retracts that
    revision's contribution and adds its own. A row with a missing dimension key, day or measure is
    quarantined and excluded from the totals, but it still supersedes older revisions of its fact.
    """
    spark = stream.sparkSession
    group_cols = [facts.day, *spec.tracked]
    validated_df = validate(stream, required([*spec.keys, facts.day, facts.measure]))
    dimension_df = snapshot.select(*spec.keys, *spec.tracked)

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.filter(is_accepted()).select(
            *group_cols,
            F.lit(sign).cast("bigint").alias("n_facts"),
            (sign * F.col(facts.measure)).alias(facts.measure),
        )

    facts_table = KeyedTable(f"{table}_facts", facts.keys)
    totals_table = KeyedTable(table, group_cols)
    enriched_df = validated_df.join(dimension_df, list(spec.keys), "left")
    sum_exprs = [F.sum(name).alias(name) for name in ("n_facts", facts.measure)]
    facts_table.create(spark, enriched_df.schema)
    totals_table.create(
        spark,
        compute_deltas(enriched_df, 1).groupBy(group_cols).agg(*sum_exprs).schema,
        visible="n_facts > 0",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_quarantine(batch_df.filter(~is_accepted()), table, batch_id)
        latest_df = latest_per_key(batch_df, facts.keys, [facts.revision])
        enriched_batch_df = adaptive_join(
            latest_df, dimension_df, spec.keys, profile=batch_df
        )
        changes_df = facts_table.upsert(enriched_batch_df, batch_id, [facts.revision])
        retractions_df = compute_deltas(changes_df.select(f"{REPLACED}.*"), -1)
        totals_table.add(
            compute_deltas(changes_df, 1).unionByName(retractions_df), batch_id
        )

    return run_micro_batches(
        validated_df, process_batch, totals_table.changes, checkpoint, interval
    )
