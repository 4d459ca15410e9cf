"""Deduplicate, filter and merge rows by key."""

import math
from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000
# Maximum Bloom filter size in 64-bit words, enough for about 30 million keys.
_FILTER_WORDS = 2**22
# Maximum key ranges pushed down to a scan. Gaps below `_MIN_GAP` are too small to skip any data.
MAX_RANGES = 32
_MIN_GAP = 64
# Blocks with fewer keys don't justify a separate task and output file.
_MIN_KEYS_PER_BLOCK = 128
# Each key has a few hundred rows, and a task aggregates its whole block in memory.
MAX_KEYS_PER_BLOCK = 2000
KEY_BLOCK = "_key_block"


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*keys).agg(
        pick(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduped.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation shuffles one row per key per task."""
    return _select_one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, using partial aggregation like `first_per_key`."""
    return _select_one_per_key(rows, keys, order, F.max_by)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in the column named by `rank`.

    Spark also applies a small row number limit before the shuffle, so hot keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Count integer keys for a semi or anti join and add a broadcast hint if within the limit."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def covering_ranges(ranges: ArrayLike) -> list[list[int]]:
    """Merge (low, high) ranges into at most `MAX_RANGES` ranges, splitting at the widest gaps."""
    ranges = np.array(ranges, np.int64).reshape(-1, 2)
    lows, highs = ranges[np.argsort(ranges[:, 0])].T
    highs = np.maximum.accumulate(highs)
    gaps = lows[1:].astype(float) - highs[:-1]
    widest = np.sort(np.argsort(-gaps)[: MAX_RANGES - 1])
    splits = widest[gaps[widest] >= _MIN_GAP]
    return np.column_stack(
        [[*lows[:1], *lows[splits + 1]], [*highs[splits], *highs[-1:]]]
    ).tolist()


class KeySet:
    """A set of keys from one integer column, used to filter large tables.

    A few range predicates covering the keys are pushed down to the scan, which then skips files,
    row groups and pages outside them. The keys themselves are broadcast only if the set is small.
    """

    def __init__(self, keys: DataFrame, count: int, ranges: ArrayLike):
        [self._name], self._keys, self._are_few = (
            keys.columns,
            keys,
            count <= MAX_BROADCAST_KEYS,
        )
        self._count, self._ranges = count, ranges
        merged_ranges = covering_ranges(ranges)
        key = self._name
        predicates = [
            f"{key} >= {low}L AND {key} <= {high}L" for low, high in merged_ranges
        ]
        self._is_in_range = F.expr(" OR ".join(predicates) or "false")

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build from a single-column DataFrame of non-null keys that is cheap to re-evaluate."""
        collected = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()[0].to_numpy()
        if len(collected) <= MAX_BROADCAST_KEYS:
            return cls(keys, len(collected), np.column_stack([collected, collected]))
        return cls(
            keys, len(collected), keys.agg(F.min(keys[0]), F.max(keys[0])).collect()
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, prefiltering so few other rows are shuffled."""
        candidates = rows.filter(self._is_in_range)
        return self._join(
            candidates if self._are_few else bloom_semi_join(candidates, self._keys),
            "left_semi",
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return self._join(rows, "left_anti")

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows into ascending blocks of equal key count, numbered in `KEY_BLOCK`.

        Boundaries come from the key set, whereas `repartitionByRange` would evaluate the rows again
        to sample them. Grouping by `KEY_BLOCK` plus other columns needs no further shuffle.
        """
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_keys = self._count if self._are_few else self._keys.count()
        bounds = self._borders(
            max(n_partitions, math.ceil(n_keys / MAX_KEYS_PER_BLOCK))
        )
        bounds_sql = f"array({', '.join(f'{bound}L' for bound in bounds)})"
        rows = rows.withColumn(KEY_BLOCK, F.lit(0))
        # Binary search, so thousands of boundaries cost only about a dozen comparisons per row.
        for step in (2**power for power in reversed(range(len(bounds).bit_length()))):
            predicate = f"get({bounds_sql}, {KEY_BLOCK} + {step - 1}) <= {self._name}"
            rows = rows.withColumn(
                KEY_BLOCK, F.expr(f"{KEY_BLOCK} + if({predicate}, {step}, 0)")
            )
        return (
            rows.repartitionById(len(bounds) + 1, KEY_BLOCK)
            if bounds
            else rows.repartition(1)
        )

    def _borders(self, max_blocks: int) -> list[int]:
        """Return the lower bound of each block except the first."""
        if self._are_few:
            n_blocks = min(max_blocks, self._count // _MIN_KEYS_PER_BLOCK)
            lows = np.sort(np.array(self._ranges, np.int64).reshape(-1, 2)[:, 0])
            return [
                int(lows[len(lows) * block // n_blocks]) for block in range(1, n_blocks)
            ]
        fractions = [block / max_blocks for block in range(max_blocks)]
        quantiles = F.percentile_approx(
            self._name, fractions, max(10_000, 10 * max_blocks)
        )
        return self._keys.agg(quantiles).first()[0][1:]

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = F.broadcast(self._keys) if self._are_few else self._keys
        return rows.join(keys, self._name, how).select(*rows.columns)


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all its columns, possibly with false positives.

    The rows are not shuffled. The keys are broadcast as a blocked Bloom filter of bounded size,
    so exceeding its capacity only raises the false positive rate.
    """
    return _join_bloom_filter(rows, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return _join_bloom_filter(rows, keys, "left_anti")


def _join_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, _FILTER_WORDS)
    mask = F.lit(0).cast("bigint")
    for shift in (40, 46, 52, 58):
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _extract_six_bits(key_hash, shift)
        )
        mask = mask.bitwiseOR(bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _extract_six_bits(value: Column, shift: int) -> Column:
    return F.shiftright(value, shift).bitwiseAND(63).cast("int")


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace existing rows with incoming rows that have the same key, and insert the rest."""
    return existing.join(incoming, list(keys), "left_anti").unionByName(incoming)


def update_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows with the columns in `updates`, including nulls. Ignore unknown keys."""
    update_cols = [name for name in updates.columns if name not in keys]
    packed = updates.select(*keys, F.struct(*update_cols).alias("_new"))
    new = F.col("_new")
    values = {
        name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
        for name in update_cols
    }
    return (
        existing.join(packed, list(keys), "left")
        .withColumns(values)
        .select(*existing.columns)
    )
