"""Skew-resistant window operations over groups of any size.

A plain window sorts a whole group in one task. Here, rows are range-partitioned by group and order
into similarly sized blocks, each block is windowed independently, and the carry-over between blocks
is applied afterwards. Only a block's first and last groups can span other blocks, so the carry
table has at most two rows per block and is safe to broadcast.

The `order` columns must uniquely identify rows within a group. Null keys form a regular group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.sources.folders import materialize

_BLOCK = "_block"
_GROUP = "_group"


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))


def _join_carry(blocks: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A struct join key makes the comparison null-safe.
    join_key = F.struct(*keys, _BLOCK)
    carry = carry.withColumn(_GROUP, join_key).drop(*keys, _BLOCK)
    return (
        blocks.withColumn(_GROUP, join_key)
        .join(F.broadcast(carry), _GROUP, "left")
        .drop(_GROUP)
    )


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `weight` per group, and the group `total`."""
    blocks = _range_partition(rows.withColumn("_weight", weight), keys, order)
    group_window = Window.partitionBy(*keys)
    weight_col = F.col("_weight")
    carry = (
        blocks.groupBy(*keys, _BLOCK)
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn(
            "_before", F.sum(weight_col).over(group_window.orderBy(_BLOCK)) - weight_col
        )
        .withColumn("_elsewhere", F.sum(weight_col).over(group_window) - weight_col)
        .filter((F.col("_before") != 0) | (F.col("_elsewhere") != 0))
        .drop("_weight")
    )
    block_window = Window.partitionBy(*keys, _BLOCK)
    running_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _join_carry(blocks, carry, keys).select(
        *rows.columns,
        (F.sum(weight_col).over(running_window) + F.zeroifnull("_before")).alias(
            "running"
        ),
        (F.sum(weight_col).over(block_window) + F.zeroifnull("_elsewhere")).alias(
            "total"
        ),
    )


def number_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `position`, a consecutive global row number from 1. Only block sizes are collected."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low 33 bits of this id are the row index within the partition.
    offset = F.monotonically_increasing_id() % 2**33
    blocks = materialize(
        sorted_rows.withColumns({_BLOCK: F.spark_partition_id(), "_offset": offset})
    )
    sizes = dict(blocks.groupBy(_BLOCK).count().collect())
    starts = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=1
    )
    block_start = F.expr(f"array({', '.join(map(str, starts))})")[F.col(_BLOCK)]
    return blocks.select(
        *rows.columns, (block_start + F.col("_offset")).alias("position")
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous`, the lag of `value_col` within each group; null for the group's first row."""
    blocks = _range_partition(rows, keys, order)
    carry = (
        blocks.groupBy(*keys, _BLOCK)
        .agg(F.max_by(value_col, F.struct(*order)).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BLOCK))
        )
        .filter(F.col("_last").isNotNull())
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    is_block_start = F.row_number().over(block_window) == 1
    previous = F.when(is_block_start, F.col("_last")).otherwise(
        F.lag(value_col).over(block_window)
    )
    return _join_carry(blocks, carry, keys).select(
        *rows.columns, previous.alias("previous")
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact `median` and `n_values`, ignoring nulls.

    Avoids Spark's built-in median, which holds all of a group's values in one task's memory.
    """
    counts = rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative_counts = running_total(counts, keys, [value_col], F.col("count"))
    # The group's midpoint falls either within one value's rank range or between two values.
    preceding = F.col("running") - F.col("count")
    running = F.col("running")
    total = F.col("total")
    middle = cumulative_counts.filter((2 * preceding <= total) & (2 * running >= total))
    return middle.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max(total).alias("n_values")
    )
