"""Counting expressions that avoid precision loss on large values and nulls on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_count(size: Column) -> Column:
    """Return ``size * (size - 1) / 2``, halving the even factor first to avoid early overflow."""
    return half(size) * (size - 1).bitwiseOR(1)


def half(count: Column) -> Column:
    """Floor-divide a count by 2 without converting to floating point."""
    return F.shiftright(count, 1)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
