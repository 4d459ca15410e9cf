"""Skew-resistant joins for data where one key holds a large share of the rows.

Each row gets a salt, and the other side is replicated only for the salts that occur for its key.
This spreads hot keys across all partitions without replicating rare keys or knowing the hot keys in
advance. Salts are hash-based, so they are deterministic across task retries.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 << 20
# Uncompressed text per parsing task: enough to justify task startup, at most a few minutes of work.
MIN_TASK_BYTES = 256 << 10
MAX_TASK_BYTES = 1 << 30
# Sorting or grouping this many narrow rows, such as facts, takes about 100 MB per task.
ROWS_PER_TASK = 600_000

_SALT = "_salt"
_SALTS_PER_PARTITION = 4
# With more readers per split, repeated decompression would cost as much as parsing.
_MAX_READERS = 16


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, salt_from: Sequence[str]) -> DataFrame:
    n_salts = _SALTS_PER_PARTITION * _shuffle_partitions(rows)
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(*salt_from), n_salts))


def _join_on_salt(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_other{index}" for index, name in enumerate([*keys, _SALT])}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        _SALT, *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_from: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join on skewed `rows`, salted by a hash of `salt_from`.

    The `salt_from` columns should distinguish rows that share a join key.
    """
    salted_df = _with_salt(rows, salt_from)
    salts_df = salted_df.groupBy(*keys).agg(F.collect_set(_SALT).alias(_SALT))
    replicated_df = salts_df.join(lookup_df, list(keys)).withColumn(
        _SALT, F.explode(_SALT)
    )
    return _join_on_salt(salted_df, replicated_df, keys, how)


class Lookup:
    """A lookup table, materialized and sized once. Joins broadcast it if small, else use salting."""

    def __init__(self, table: DataFrame, key: str):
        self._table, self._key = materialize(table), key
        size_bytes = self._table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        self._is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, salt_from: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join `rows` to the lookup table; see `salted_join`."""
        if self._is_small:
            return rows.join(F.broadcast(self._table), self._key, how)
        return salted_join(rows, self._table, [self._key], salt_from, how)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_from: Sequence[str]
) -> DataFrame:
    """Left-join `rows` to a single-use `Lookup`."""
    return Lookup(lookup_df, key).join(rows, salt_from, "left")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_from: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window but without moving a group into one task.

    Null keys form their own group.
    """
    salted_df = _with_salt(rows, salt_from)
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    groups_df = salted_df.groupBy(*keys).agg(
        F.collect_set(_SALT).alias(_SALT), *aggregates
    )
    return _join_on_salt(
        salted_df, groups_df.withColumn(_SALT, F.explode(_SALT)), keys, "inner"
    )


def repartition_by_keys(
    rows: DataFrame, *keys: str, n_tasks: int | None = None
) -> DataFrame:
    """Hash-partition by `keys` into `n_tasks` partitions (default: the shuffle partition count).

    Use before a step with a high per-row cost, whose tasks Spark would otherwise size by its small
    input. Rows with equal `keys` stay in the same partition.
    """
    return rows.repartition(n_tasks or _shuffle_partitions(rows), *keys)


def with_hot_key_salt(
    rows: DataFrame, key: str, salt_from: str, rows_per_salt: int
) -> DataFrame:
    """Add a salt column, `lane`, that splits hot keys into buckets of about `rows_per_salt` rows.

    Other keys get 0. The `key` column is scanned twice. Only keys that need more than one bucket
    are broadcast.
    """
    salt_counts_df = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_n_lanes")
    )
    joined_df = rows.join(
        F.broadcast(salt_counts_df.filter("_n_lanes > 1")), key, "left"
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(salt_from), F.col("_n_lanes")))
    return joined_df.select(*rows.columns, salt.alias("lane"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to sort or group `n_rows` narrow rows in memory using all cores.

    Spark sizes tasks by compressed bytes, which can be a tenth of the in-memory size, and never
    exceeds the session's shuffle partition count.
    """
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_scan(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Split a scan into tasks sized by the uncompressed bytes of the `text` column to be parsed.

    Spark sizes scan tasks by compressed bytes, before filtering, and can't split a row group. This
    measures the text and assigns each split enough readers to balance the load across all cores.
    Each reader keeps one hash bucket of `key`. Decompression is much cheaper than parsing, and no
    text is shuffled.
    """
    splits_df = rows.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length(text)).alias("size")
    )
    total_bytes, max_split_bytes = (
        size or 1 for size in splits_df.agg(F.sum("size"), F.max("size")).first()
    )
    bytes_per_core = total_bytes / rows.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    n_readers = min(math.ceil(max_split_bytes / task_bytes), _MAX_READERS)
    bucket = F.pmod(F.xxhash64(key), n_readers)
    return reduce(
        DataFrame.union, [rows.filter(bucket == index) for index in range(n_readers)]
    )
