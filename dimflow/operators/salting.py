"""Key salting, so that no task receives all rows of a hot key.

The large side distributes each hot key's rows across its salt values, and the other side is
replicated once per salt. Shuffling both by key and salt matches the same rows as shuffling by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.arithmetic import ceil_div
from dimflow.functions.rows import all_not_null, row_distribution_hash

SALT = "_salt"
N_SALTS = "n_salts"
DEFAULT_TASKS = 200
DEFAULT_MAX_SALTS = 16


def build_salt_plan(
    df: DataFrame,
    keys: Sequence[str],
    tasks: int = DEFAULT_TASKS,
    max_salts: int = DEFAULT_MAX_SALTS,
) -> DataFrame:
    """Choose the number of salts for each key with more rows than an average task.

    The average is the total row count divided by ``tasks``. Fewer than ``tasks`` keys can
    exceed it, which bounds the size of the plan regardless of the size of the table.

    Returns the keys with ``n_rows``, ``n_salts``, ``capped`` (limited by ``max_salts``)
    and ``rows_per_salt``.
    """
    if tasks < 1 or max_salts < 1:
        raise ValueError("tasks and max_salts must be at least 1")
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    rows_per_task = counts.agg(ceil_div(F.sum("n_rows"), tasks)).scalar()
    # Making the keys depend on the count blocks predicate pushdown to the scan. The counts and
    # their total then share the same subplan, which Spark runs only once.
    guarded_keys = {key: F.when(F.col("n_rows") > 0, F.col(key)) for key in keys}
    n_salts = F.least("_wanted", F.lit(max_salts)).cast("int")
    return (
        counts.withColumns(
            {**guarded_keys, "_wanted": ceil_div(F.col("n_rows"), rows_per_task)}
        )
        .filter(all_not_null(keys) & (F.col("_wanted") > 1))
        .select(
            *keys,
            "n_rows",
            n_salts.alias(N_SALTS),
            (F.col("_wanted") > max_salts).alias("capped"),
            ceil_div(F.col("n_rows"), n_salts).alias("rows_per_salt"),
        )
    )


def with_salt_cost(plan: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``extra_dimension_rows`` to a salt plan: the ``dim`` rows replication adds per key."""
    dim_counts = dim.groupBy(*keys).agg(F.count("*").alias("_dim_rows"))
    extra_rows = (F.col(N_SALTS) - 1) * F.coalesce("_dim_rows", F.lit(0))
    return plan.join(dim_counts, list(keys), "left").select(
        *plan.columns, extra_rows.alias("extra_dimension_rows")
    )


def explode_salts(n_salts: Column) -> Column:
    """Generate one row for each salt value from 0 to ``n_salts - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))


class HotKeys:
    """The hot keys of one table, used to salt both sides of a shuffle.

    By default each salt holds about one shuffle partition's worth of rows, with no cap on salts
    per key. The plan is broadcast; :func:`build_salt_plan` keeps it below ``tasks`` rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        tasks: int | None = None,
        max_salts: int | None = None,
    ) -> None:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._keys = list(keys)
        self._tasks = max(shuffle_partitions, DEFAULT_TASKS) if tasks is None else tasks
        plan = build_salt_plan(
            df, keys, self._tasks, self._tasks if max_salts is None else max_salts
        )
        self._plan = F.broadcast(plan.select(*keys, F.col(N_SALTS).alias("_slices")))

    def deal(self, fact: DataFrame, count_as: str | None = None) -> DataFrame:
        """Assign a salt to each row; ``count_as`` names a column for the key's number of salts.

        Rows with a null key never match, so they are spread across tasks without replication.
        """
        n_salts = F.coalesce("_slices", F.lit(1))
        modulus = F.when(all_not_null(self._keys), n_salts).otherwise(self._tasks)
        salt_columns = {
            SALT: F.pmod(SALT, modulus),
            **({count_as: n_salts} if count_as else {}),
        }
        joined = fact.withColumn(SALT, row_distribution_hash(fact)).join(
            self._plan, self._keys, "left"
        )
        return joined.withColumns(salt_columns).drop("_slices")

    def copy(self, dim: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        joined = dim.join(self._plan, self._keys, "left")
        return joined.withColumn(
            SALT, explode_salts(F.coalesce("_slices", F.lit(1)))
        ).drop("_slices")
