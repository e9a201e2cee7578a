"""Salted joins for data skewed by hub vertices or very large clusters.

Aggregations do not need salting because Spark combines them on the map side, but joins do. Adaptive
query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle and
nothing downstream relies on the join's partitioning, which is rarely true in graph code. This
module samples the data to find and salt the most frequent keys, and leaves milder skew to AQE.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.plans.limits import (
    estimate_input_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)

Key = str | Sequence[str]

# Maps the hash of each hot key to its number of salt values, most frequent key first.
HotKeys = Mapping[int, int]

MAX_HOT_KEYS = 1000

_SAMPLES_PER_HOT_KEY = 100
_BYTES_PER_TASK_ROW = 32
# Salted keys are hash-partitioned, so it takes many small groups to balance the load.
_SALTS_PER_PARTITION = 32
_SALT_COLUMN = "_lane"


def hot_keys(rows: DataFrame, *keys: Key) -> HotKeys:
    """Detect key values whose row count exceeds the per-task limit.

    Multiple keys of the same type, such as both endpoints of an edge, are counted together in one
    pass, which is skipped if the input is too small to overload a task. Salts are allocated in
    proportion to each value's share of the rows, so their total depends only on the partition
    count. Only the `MAX_HOT_KEYS` most frequent values are collected; any other has under 0.1% of
    the rows. This only affects partitioning, so a missed key costs time but never changes a result.
    """
    spark = rows.sparkSession
    max_task_rows = get_max_task_rows(spark)
    if estimate_input_bytes(rows) <= max_task_rows * _BYTES_PER_TASK_ROW:
        return {}
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_task_rows)
    key_hashes = F.explode(F.array(*[_hash_key(key) for key in keys])).alias(
        "fingerprint"
    )
    sampled_keys = rows.sample(fraction, seed=0).select(
        key_hashes, F.lit(1).alias("n_rows")
    )
    return _allocate_salts(sampled_keys, max_task_rows * fraction, len(keys))


def hot_keys_from_counts(counts: DataFrame, key: Key, count_col: str) -> HotKeys:
    """Detect hot keys from a materialized table of per-key row counts. See `hot_keys`."""
    key_counts = counts.select(
        _hash_key(key).alias("fingerprint"), F.col(count_col).alias("n_rows")
    )
    return _allocate_salts(key_counts, get_max_task_rows(counts.sparkSession), 1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Key,
    how: str = "left",
    hot: HotKeys | None = None,
    *,
    by: Sequence[str] = (),
    keep_lane: bool = False,
) -> DataFrame:
    """Equi-join skewed ``rows`` to a ``lookup`` table that has few rows per key.

    Rows with a hot key are salted, and the matching lookup rows are replicated for every salt
    value. Spark still broadcasts the lookup table if its measured size is small enough.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``. If every row has a match,
            prefer ``left``, which keeps Spark from broadcasting ``rows`` instead.
        hot: The result of `hot_keys`. Pass it when ``rows`` is expensive to recompute or is
            joined repeatedly. By default ``rows`` is sampled.
        by: Additional join keys, such as a trial number, that are not used to detect hot keys.
        keep_lane: Keep the salt column for an immediately following `salted_join` with the same
            ``hot``, so that duplicate rows stay as finely distributed as they are here.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    # Spark sorts fastest when the first column decides most comparisons.
    join_keys = [*_columns(on), *by]
    if hot is None:
        hot = hot_keys(rows, on)
    if not hot:
        return rows.join(lookup, join_keys, how)

    # Equal values of different types hash differently, so cast to get the same hot keys on each side.
    lookup_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in _columns(on)]
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), _salt_count(lookup_hash, hot) - 1))
    )
    joined = rows.withColumn(_SALT_COLUMN, compute_salt(rows, on, hot)).join(
        replicated_lookup, [*join_keys, _SALT_COLUMN], how
    )
    return joined if keep_lane else joined.drop(_SALT_COLUMN)


def repartition_unless_skewed(rows: DataFrame, key: Key, hot: HotKeys) -> DataFrame:
    """Repartition for a chain of aggregations on ``key`` or a superset, unless there are hot keys.

    Without hot keys, one shuffle by ``key`` serves the whole chain. Otherwise the input is returned
    unchanged, so that each aggregation combines rows on the map side before its own shuffle.
    """
    return rows if hot else rows.repartition(*_columns(key))


def compute_salt(rows: DataFrame, key: Key, hot: HotKeys) -> Column:
    """Return a salt that distributes the rows of each hot key and is 0 for all other keys.

    The salt hashes a row's integer columns and its input partition id. This separates even exact
    duplicates and, unlike a random salt, is deterministic across task retries.
    """
    if not hot:
        return F.lit(0)
    integer_cols = [
        name for name, data_type in rows.dtypes if data_type in ("int", "bigint")
    ]
    return F.pmod(
        F.hash(F.spark_partition_id(), *integer_cols), _salt_count(_hash_key(key), hot)
    )


def salt_count(value: Column, hot: HotKeys) -> Column:
    """Return the number of salts for a key value, which is 1 unless the key is hot."""
    return _salt_count(F.xxhash64(value), hot) if hot else F.lit(1)


def _allocate_salts(key_counts: DataFrame, threshold: float, n_keys: int) -> HotKeys:
    top_keys = (
        key_counts.rollup("fingerprint")
        .agg(F.sum("n_rows").alias("seen"))
        .filter(F.col("seen") > threshold)
        .orderBy(F.desc("seen"))
        .limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys.collect())
    total_count = counts.pop(None, 0)
    salt_budget = (
        _SALTS_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession) * n_keys
    )
    salt_counts = {
        key_hash: math.ceil(salt_budget * count / total_count)
        for key_hash, count in counts.items()
    }
    return {
        key_hash: n_salts for key_hash, n_salts in salt_counts.items() if n_salts > 1
    }


def _salt_count(key_hash: Column, hot: HotKeys) -> Column:
    salt_counts = F.expr(
        "map({})".format(", ".join(f"{value}L, {n}" for value, n in hot.items()))
    )
    # Map lookups are linear scans, so check set membership first to skip them for non-hot keys.
    return F.when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)


def _hash_key(key: Key) -> Column:
    return F.xxhash64(*_columns(key))


def _columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
