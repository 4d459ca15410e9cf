"""General-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluated once; Spark lambdas lack subexpression elimination."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a one-row generator, for a top-level `select` or `withColumn` expression.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse a page several times. Generators are never inlined.
    """
    return F.explode(F.array(value))


def array_tail(items: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(items, 2, F.greatest(F.size(items), F.lit(0)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def null_if_zero(value: Column) -> Column:
    """Replace 0 with null, since a stored 0 may represent a missing value."""
    return F.when(value != 0, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
