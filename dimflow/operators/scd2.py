"""Apply a batch to an SCD Type 2 dimension stored as a table, an append-only log or a snapshot.

Every operator derives its whole result from the pre-load state, so expirations and inserts are
stored in a single write and a failure cannot separate them. Keys absent from a batch stay
active, changes to untracked columns are ignored, and applying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.changes import get_pending_records
from dimflow.operators.dedup import ensure_unique_keys, subtract_rows, union_by_name
from dimflow.operators.history_log import resolve_log
from dimflow.operators.joins import adaptive_join
from dimflow.operators.merge import merge_update
from dimflow.operators.sizing import fits_broadcast
from dimflow.operators.temporal import active_rows
from dimflow.schema import require_columns
from dimflow.spec import ACTIVE, INACTIVE, DimensionSpec


def open_versions(df: DataFrame, spec: DimensionSpec, load_date: date) -> DataFrame:
    """Mark records as active, open-ended versions effective from ``load_date``."""
    return df.withColumns(
        {
            spec.start: F.lit(load_date),
            spec.end: F.lit(spec.open_end),
            spec.flag: F.lit(ACTIVE),
        }
    )


def close_versions(df: DataFrame, spec: DimensionSpec, load_date: date) -> DataFrame:
    """Expire versions that are superseded on ``load_date``."""
    return df.withColumns(_closing_values(spec, load_date))


def prepare_batch(
    batch: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
) -> DataFrame:
    """Reduce a batch to one record per key, keeping the columns of ``dim`` plus ``new_columns``."""
    spec.check(batch)
    require_columns(batch, [*order_by, *new_columns])
    shared_columns = [c for c in spec.record_columns(dim) if c in batch.columns]
    columns = list(dict.fromkeys([*shared_columns, *new_columns]))
    projected = batch.select(*dict.fromkeys([*columns, *order_by]))
    return ensure_unique_keys(projected, spec.keys, order_by).select(columns)


def scd2_merge(
    dim: DataFrame,
    batch: DataFrame,
    spec: DimensionSpec,
    load_date: date,
    *,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
    add_new_keys: bool = True,
    close_absent: bool = False,
) -> DataFrame:
    """Return the full dimension with superseded versions expired in place and new versions added.

    Args:
        order_by: Batch columns used to deduplicate by key; the row with the highest values is kept.
        new_columns: Batch columns to add to the dimension; they are null on existing rows.
        add_new_keys: Whether keys without an active row are inserted or ignored.
        close_absent: Treat the batch as a full snapshot and expire keys that are missing from it.
    """
    records = prepare_batch(batch, dim, spec, order_by, new_columns)
    pending = get_pending_records(records, active_rows(dim, spec), spec, add_new_keys)
    keys_to_expire = pending.select(*spec.keys)
    if close_absent:
        active_keys = (
            active_rows(dim, spec).filter(spec.has_key()).select(*spec.keys).distinct()
        )
        keys_to_expire = keys_to_expire.union(
            active_keys.join(records, list(spec.keys), "left_anti")
        )
    replaced_same_day = _is_replaced_same_day(spec, load_date)
    updated = merge_update(
        dim.withColumn("_replaced", F.lit(False)),
        keys_to_expire,
        spec.keys,
        spec.is_active(),
        {**_closing_values(spec, load_date), "_replaced": replaced_same_day},
    )
    retained_rows = updated.filter(~F.col("_replaced")).drop("_replaced")
    return union_by_name(retained_rows, open_versions(pending, spec, load_date))


def undo_merge(
    dim: DataFrame,
    rollback_keys: DataFrame,
    replaced: DataFrame,
    spec: DimensionSpec,
    load_date: date,
) -> DataFrame:
    """Roll back the latest merge for ``rollback_keys``, restoring the ``replaced`` active rows."""
    inactive_rows = adaptive_join(
        dim.filter(~spec.is_active()), rollback_keys, spec.keys, "left_semi"
    )
    prior_versions = replaced.filter(~_is_replaced_same_day(spec, load_date))
    expired = close_versions(prior_versions, spec, load_date)
    unaffected = adaptive_join(dim, rollback_keys, spec.keys, "left_anti")
    return union_by_name(
        unaffected, subtract_rows(inactive_rows, expired), replaced
    ).select(dim.columns)


def scd2_append_only(
    log: DataFrame,
    batch: DataFrame,
    spec: DimensionSpec,
    load_date: date,
    load_seq: int,
    *,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to add to an append-only history: expiry rows and new versions.

    Changes are detected against the resolved log, because superseded rows keep their active flag.
    The log is scanned once: a single join matches each record to its key's active rows (at most
    one per start date), and both kinds of entry are derived from the result.
    """
    keys = list(spec.keys)
    records = prepare_batch(batch, log, spec, order_by)
    filtered_log = log
    if fits_broadcast(batch.select(keys)):
        filtered_log = log.join(F.broadcast(batch.select(keys)), keys, "left_semi")
    existing = active_rows(resolve_log(filtered_log, spec), spec).select(
        *keys,
        spec.tracked_value(log).alias("_stored"),
        F.struct(*log.columns).alias("_old"),
    )
    new_versions = union_by_name(open_versions(records, spec, load_date), log.limit(0))
    incoming = new_versions.select(
        *keys,
        spec.tracked_value(new_versions).alias("_sent"),
        F.struct(*log.columns).alias("_new"),
    )
    key_window = Window.partitionBy(keys)
    old_start = F.col("_old")[spec.start]
    joined = incoming.join(existing, keys, "left").withColumns(
        {
            "_changed": F.bool_or(~F.equal_null("_sent", "_stored")).over(key_window),
            "_first": F.row_number().over(key_window.orderBy(old_start)) == 1,
        }
    )
    new_and_old = F.array(
        F.when(F.col("_first"), F.col("_new")),
        F.when(old_start != load_date, F.col("_old")),
    )
    entries = joined.filter("_changed").select(
        F.posexplode(new_and_old).alias("_closes", "_entry")
    )
    expiry_columns = {
        name: F.when(F.col("_closes") == 1, value).otherwise(F.col(name))
        for name, value in _closing_values(spec, load_date).items()
    }
    return (
        entries.filter(F.isnotnull("_entry"))
        .select("_closes", "_entry.*")
        .withColumns({**expiry_columns, spec.load_seq: F.lit(load_seq).cast("bigint")})
        .drop("_closes")
    )


def build_log_entries(
    log: DataFrame,
    versions: DataFrame,
    spec: DimensionSpec,
    load_date: date,
    load_seq: int,
) -> DataFrame:
    """Return log entries for ``versions``, plus expiry rows for the versions they replace.

    A version that started on the load date needs no expiry row, as the new one supersedes it.
    """
    prior_entries = log.filter(F.col(spec.start) != load_date)
    affected = adaptive_join(
        prior_entries, versions.select(*spec.keys), spec.keys, "left_semi"
    )
    replaced = active_rows(resolve_log(affected, spec), spec)
    entries = union_by_name(close_versions(replaced, spec, load_date), versions)
    return entries.withColumn(spec.load_seq, F.lit(load_seq).cast("bigint")).select(
        log.columns
    )


def build_next_versions(
    active: DataFrame,
    batch: DataFrame,
    spec: DimensionSpec,
    load_date: date,
    *,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
    add_new_keys: bool = True,
) -> DataFrame:
    """Return one active version for each new or changed key in the batch."""
    records = prepare_batch(batch, active, spec, order_by, new_columns)
    return open_versions(
        get_pending_records(records, active, spec, add_new_keys), spec, load_date
    )


def upsert_snapshot(
    snapshot: DataFrame, versions: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Upsert ``versions`` into a snapshot that has one row per key."""
    unchanged = snapshot.join(versions, list(spec.keys), "left_anti").select(
        snapshot.columns
    )
    return union_by_name(unchanged, versions)


def rebuild_snapshot(
    snapshot: DataFrame,
    batch: DataFrame,
    spec: DimensionSpec,
    load_date: date,
    *,
    order_by: Sequence[str] = (),
    new_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the reporting snapshot after applying a batch: unchanged, changed and new rows."""
    versions = build_next_versions(
        snapshot, batch, spec, load_date, order_by=order_by, new_columns=new_columns
    )
    return upsert_snapshot(snapshot, versions, spec)


def _is_replaced_same_day(spec: DimensionSpec, load_date: date) -> Column:
    return F.lit(spec.strict_dates) & (F.col(spec.start) == load_date)


def _closing_values(spec: DimensionSpec, load_date: date) -> dict[str, Column]:
    end = spec.end_before(F.lit(load_date))
    if spec.strict_dates:
        message = F.concat(
            F.lit(f"the load date {load_date} is before the active version of "),
            F.to_json(F.struct(*spec.keys)),
        )
        end = F.when(F.col(spec.start) > load_date, F.raise_error(message)).otherwise(
            end
        )
    return {spec.end: end, spec.flag: F.lit(INACTIVE)}
