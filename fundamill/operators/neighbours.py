"""Approximate nearest neighbours in up to four dimensions, in linear time.

Points are sorted along several randomly shifted Z-order curves (Zhang, Li and Jestes, 2012), and
each is compared with a fixed number of preceding and following points on each curve. Points are not
bucketed by value, so dense regions and duplicate points cost no more than sparse regions.
"""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.operators.keyed import top_n_per_key
from fundamill.operators.ordered import running_total

# Coordinates are quantised to 30 bits for sorting: steps of 2**-20 between -512 and 512.
_STEPS_PER_UNIT = 2**20
_HALF_BITS = 15
_BLOCK_SIZE = 4096


def euclidean(left: list[Column], right: list[Column]) -> Column:
    """Return the Euclidean distance between two points."""
    return F.sqrt(sum((a - b) * (a - b) for a, b in zip(left, right)))


def _z_order(coordinates: list[Column]) -> Column:
    """Build a Z-order sort key by interleaving the bits of the coordinates."""
    midpoint = 2 ** (2 * _HALF_BITS - 1)
    half_modulus = 2**_HALF_BITS
    cells = [F.floor(value * _STEPS_PER_UNIT) + midpoint for value in coordinates]
    cells = [
        F.least(F.greatest(cell, F.lit(0)), F.lit(2 * midpoint - 1)) for cell in cells
    ]

    def interleave(halves: list[Column]) -> Column:
        # Parsing binary digits as hexadecimal inserts three zero bits between adjacent bits.
        spaced = [F.conv(F.bin(bits), 16, 10).cast("bigint") for bits in halves]
        return sum(F.shiftleft(bits, axis) for axis, bits in enumerate(spaced))

    high = interleave([F.shiftright(cell, _HALF_BITS) for cell in cells])
    return F.struct(
        high.alias("high"),
        interleave([cell % half_modulus for cell in cells]).alias("low"),
    )


def nearest_neighbours(
    points: DataFrame,
    key: str,
    axes: list[str],
    k: int,
    n_curves: int = 8,
    half_window: int = 16,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per `key` as (rank, neighbour, distance).

    The `axes` should be standardised. Increasing `n_curves` or `half_window` (the number of points
    compared on each side) improves recall. Distances are always exact.
    """
    rng = random.Random(0)
    half_window = max(half_window, k)
    shifted = [
        F.col(axis)
        + F.lit([rng.uniform(0, 8) for _ in range(n_curves)])[F.col("curve")]
        for axis in axes
    ]
    curve_points = points.select(
        key, *axes, F.explode(F.lit(list(range(n_curves)))).alias("curve")
    )
    curve_points = curve_points.withColumn("z_order", _z_order(shifted))
    curve_points = running_total(curve_points, ["curve"], ["z_order", key], F.lit(1))

    # Points near a block boundary are replicated to the adjacent block, as candidates only.
    def get_block_index(offset: int) -> Column:
        return F.floor((F.col("running") + offset) / _BLOCK_SIZE)

    def score_candidate(candidate: Column) -> Column:
        distance = euclidean(
            [F.col(axis) for axis in axes], [candidate[axis] for axis in axes]
        )
        return F.struct(distance.alias("distance"), candidate[key].alias("neighbour"))

    window = (
        Window.partitionBy("curve", "block")
        .orderBy("running")
        .rowsBetween(-half_window, half_window)
    )
    nearest = F.slice(F.sort_array(F.transform("around", score_candidate)), 1, k + 1)
    candidates = (
        curve_points.withColumn(
            "block",
            F.explode(
                F.sequence(get_block_index(-half_window), get_block_index(half_window))
            ),
        )
        .withColumn("around", F.collect_list(F.struct(key, *axes)).over(window))
        .filter(F.col("block") == get_block_index(0))
        .select(key, F.inline(nearest))
        .filter(F.col("neighbour") != F.col(key))
        .repartition(key)
        .distinct()
    )
    ranked = top_n_per_key(candidates, [key], ["distance", "neighbour"], k, "rank")
    return ranked.select(key, "rank", "neighbour", "distance")
