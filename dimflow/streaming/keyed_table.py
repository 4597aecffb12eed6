"""A table that supports streaming upserts without rewriting existing data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dimflow.operators.dedup import union_by_name
from dimflow.sources.catalog import sql_column, sql_name
from dimflow.sources.partition_catalog import (
    Partition,
    publish_staged_partitions,
    list_partitions,
)
from dimflow.sources.tables import (
    rebalance_by_partition,
    ensure_table,
    read_staged,
    scan_table,
    stage_files,
)
from dimflow.streaming.runner import BATCH_ID_FIELD

REPLACED = "replaced"
KEY_PARTITION_FIELD = StructField("key_part", IntegerType())

_PARTITION_COLUMNS = (KEY_PARTITION_FIELD.name, BATCH_ID_FIELD.name)
_INITIAL_BATCH = -1
# Maximum number of keys whose 8-byte hashes are broadcast to filter the stored rows.
_MAX_BROADCAST_KEYS = 1_000_000
# Maximum fraction of key partitions compacted per batch.
_COMPACTION_FRACTION = 1 / 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the current rows for each key.

    Rewriting the files that contain a micro-batch's keys would rewrite the table every few minutes.
    Instead, each batch writes only its changed rows to ``<name>_changes``, and the view ``name``
    returns the latest rows per key. A batch reads only the partitions of earlier batches and
    overwrites its own, so replays are idempotent. Write methods return the rows they wrote.

    The table is partitioned on the first key column. A batch scans only the partitions of its own
    keys, and compaction is incremental, so neither reads nor writes span the whole table.

    Attributes:
        fold_after: Number of batches a key partition accumulates before it is compacted.
        n_parts: Number of key partitions. Like ``stripe``, it must not change after table creation.
        stripe: Number of consecutive integer keys that share a partition, so that recent IDs touch
            few partitions. Dates and timestamps are grouped by day, and other keys are hashed.
    """

    name: str
    keys: Sequence[str]
    fold_after: int = 48
    n_parts: int = 64
    stripe: int = 1 << 22

    @property
    def changes(self) -> str:
        """The name of the change table that backs the view."""
        return f"{self.name}_changes"

    def create(
        self,
        spark: SparkSession,
        schema: StructType,
        initial: DataFrame | None = None,
        visible: str = "true",
    ) -> None:
        """Create the table and view if missing. The SQL predicate ``visible`` filters the view."""
        if spark.catalog.tableExists(self.name) and spark.catalog.tableExists(
            self.changes
        ):
            return
        ensure_table(
            spark,
            self.changes,
            StructType([*schema, KEY_PARTITION_FIELD, BATCH_ID_FIELD]),
            _PARTITION_COLUMNS,
        )
        if initial is not None:
            self.put(initial.to(schema), _INITIAL_BATCH)
        spark.sql(
            f"CREATE VIEW {sql_name(self.name)} AS "
            f"SELECT {', '.join(map(sql_column, schema.names))} "
            f"FROM (SELECT *, {self._age()} AS _age FROM {sql_name(self.changes)}) "
            f"WHERE _age = 1 AND ({visible})"
        )

    def upsert(
        self, df: DataFrame, batch_id: int, order_by: Sequence[str]
    ) -> DataFrame:
        """Insert new keys, and update existing ones if the incoming ``order_by`` is greater.

        All other rows are ignored. Each returned row includes its previous values in ``replaced``.
        """
        value_cols = [
            *order_by,
            *[c for c in df.columns if c not in (*self.keys, *order_by)],
        ]
        record = F.struct(*value_cols)
        paired_df = self._with_stored(df, batch_id).agg(
            F.max(F.when(_is_incoming(), record)).alias("_incoming"),
            F.max_by(record, BATCH_ID_FIELD.name).alias(REPLACED),
        )
        new_version, old_version = (
            F.struct(*[f"{struct_col}.{c}" for c in order_by])
            for struct_col in ("_incoming", REPLACED)
        )
        upserts_df = paired_df.filter(F.isnull(REPLACED) | (new_version > old_version))
        output_cols = [c if c in self.keys else f"_incoming.{c}" for c in df.columns]
        return self.put(upserts_df.select(*output_cols, REPLACED), batch_id)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add the non-key columns of ``df`` to the stored totals for each key."""
        return self._combine(
            df, batch_id, F.sum, lambda new, old: new + F.zeroifnull(old)
        )

    def keep_least(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Maintain the running minimum of each non-key column per key.

        Each returned row includes its values from before the batch in ``replaced``.
        """
        return self._combine(df, batch_id, F.min, F.least)

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Replace the current rows for the keys in ``df``. A key may have multiple rows."""
        spark = df.sparkSession
        partitions = list_partitions(spark, self.changes, _PARTITION_COLUMNS)
        batch_partitions = [
            partition for partition in partitions if int(partition[1]) == batch_id
        ]
        written_df = self._write(df, batch_id, replacing=batch_partitions)
        self._fold(
            spark,
            [partition for partition in partitions if int(partition[1]) < batch_id],
        )
        return written_df

    def rows_after(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Return the rows current after ``batch_id`` whose leading key columns match ``like``."""
        lookup_df = like.distinct().select(F.struct("*").alias("_wanted"))
        join_condition = F.struct(*like.columns) == F.col("_wanted")
        return self._newest(
            self.stored_near(like, batch_id + 1).join(
                lookup_df, join_condition, "left_semi"
            )
        )

    def stored_near(self, keys: DataFrame, before_batch: int) -> DataFrame:
        """Read earlier batches for ``keys`` with partition pruning; may also return other keys."""
        spark = keys.sparkSession
        key_hash = F.xxhash64(*keys.columns)
        partition_ids, n_keys = keys.agg(
            F.collect_set(self._part(keys)), F.count("*")
        ).first()
        partition_filter = F.col(KEY_PARTITION_FIELD.name).isin(partition_ids) & (
            F.col(BATCH_ID_FIELD.name) < before_batch
        )
        stored_df = (
            scan_table(spark, self.changes)
            .filter(partition_filter)
            .drop(KEY_PARTITION_FIELD.name)
        )
        if n_keys > _MAX_BROADCAST_KEYS:
            return stored_df
        key_hashes_df = F.broadcast(keys.select(key_hash.alias("_wanted")))
        return stored_df.join(key_hashes_df, key_hash == F.col("_wanted"), "left_semi")

    def _combine(
        self,
        df: DataFrame,
        batch_id: int,
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        old_values = {
            c: F.max_by(c, BATCH_ID_FIELD.name)
            for c in df.columns
            if c not in self.keys
        }
        merged_values = [
            merge(aggregate(F.when(_is_incoming(), F.col(c))), old_values[c]).alias(c)
            for c in old_values
        ]
        replaced = F.struct(*[value.alias(c) for c, value in old_values.items()]).alias(
            REPLACED
        )
        has_incoming = F.bool_or(_is_incoming()).alias("_touched")
        merged_df = self._with_stored(df, batch_id).agg(
            *merged_values, replaced, has_incoming
        )
        return self.put(merged_df.filter("_touched").drop("_touched"), batch_id)

    def _with_stored(self, df: DataFrame, batch_id: int) -> GroupedData:
        stored_df = self.stored_near(df.select(*self.keys), batch_id)
        return union_by_name(df, stored_df).groupBy(*self.keys)

    def _fold(self, spark: SparkSession, committed_partitions: list[Partition]) -> None:
        """Compact key partitions into their latest batch, so older batches are safe to drop."""
        batch_ids = defaultdict(list)
        for partition_id, batch_id in committed_partitions:
            batch_ids[int(partition_id)].append(int(batch_id))
        candidates = [
            partition_id
            for partition_id in batch_ids
            if len(batch_ids[partition_id]) >= max(self.fold_after, 2)
        ]
        candidates.sort(
            key=lambda partition_id: (-len(batch_ids[partition_id]), partition_id)
        )
        for partition_id in candidates[
            : max(1, int(self.n_parts * _COMPACTION_FRACTION))
        ]:
            latest_batch_id = max(batch_ids[partition_id])
            partition_filter = (F.col(KEY_PARTITION_FIELD.name) == partition_id) & (
                F.col(BATCH_ID_FIELD.name) <= latest_batch_id
            )
            current_df = self._newest(
                scan_table(spark, self.changes).filter(partition_filter)
            )
            self._write(
                current_df,
                latest_batch_id,
                [
                    (str(partition_id), str(batch_id))
                    for batch_id in batch_ids[partition_id]
                ],
            )

    def _write(
        self, df: DataFrame, batch_id: int, replacing: list[Partition]
    ) -> DataFrame:
        output_df = df.withColumns(
            {
                KEY_PARTITION_FIELD.name: self._part(df),
                BATCH_ID_FIELD.name: F.lit(batch_id),
            }
        )
        staging_dir = stage_files(
            rebalance_by_partition(output_df, [KEY_PARTITION_FIELD.name]),
            self.changes,
            _PARTITION_COLUMNS,
        )
        publish_staged_partitions(
            df.sparkSession, self.changes, _PARTITION_COLUMNS, staging_dir, replacing
        )
        return read_staged(output_df, self.changes, staging_dir).drop(
            *_PARTITION_COLUMNS
        )

    def _part(self, df: DataFrame) -> Column:
        first_key = F.col(self.keys[0])
        key_type = df.schema[self.keys[0]].dataType
        if isinstance(key_type, IntegralType):
            bucket = F.call_function("div", first_key, F.lit(self.stripe))
        elif isinstance(key_type, TimestampType):
            bucket = F.floor(F.unix_seconds(first_key) / 86_400)
        elif isinstance(key_type, (DateType, TimestampNTZType)):
            bucket = F.unix_date(F.to_date(first_key))
        else:
            bucket = F.xxhash64(first_key)
        return F.pmod(F.zeroifnull(bucket), F.lit(self.n_parts)).cast(
            KEY_PARTITION_FIELD.dataType
        )

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        ranked_df = stored_df.withColumn("_age", F.expr(self._age()))
        return ranked_df.filter("_age = 1").drop("_age", *_PARTITION_COLUMNS)

    def _age(self) -> str:
        keys = ", ".join(map(sql_column, self.keys))
        return f"rank() OVER (PARTITION BY {keys} ORDER BY {BATCH_ID_FIELD.name} DESC)"


def _is_incoming() -> Column:
    return F.isnull(BATCH_ID_FIELD.name)
