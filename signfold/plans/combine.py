"""Helpers for combining partial results without joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from signfold.functions.counts import total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union tables of counts and sum every non-key column per key. Missing values count as 0."""
    combined = union_all(dfs)
    return combined.groupBy(*by).agg(
        *[total(name).alias(name) for name in combined.columns if name not in by]
    )
