"""Per-task row limits and partition sizing."""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.signfold.taskRows"
DEFAULT_TASK_ROWS = 250_000

_BYTES_PER_HEAVY_TASK = 256 * 1024
_BYTES_PER_HASH_PARTITION = 16 * 1024 * 1024
_BYTES_PER_PREPARTITIONED_PARTITION = 8 * 1024 * 1024
_UNKNOWN_BYTES = 2**62
_MIN_PARTITIONS_TO_COMPACT = 16


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key or graph block is split across tasks.

    The setting affects how work is distributed, but never changes an exactly defined result.
    """
    max_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if max_rows < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1, got {max_rows}")
    return max_rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's input tables. Spark reports an unknown size as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before work that is compute-intensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce these into too few tasks.
    """
    return df.repartition(_estimate_compute_partitions(df), *keys)


def estimate_hash_partitions(df: DataFrame) -> int:
    """Return the `repartition_for_compute` partition count, raised so that each fits in a task."""
    return max(
        _estimate_compute_partitions(df),
        math.ceil(estimate_input_bytes(df) / _BYTES_PER_HASH_PARTITION),
    )


def resident_parts(df: DataFrame) -> int:
    """Return a partition count that uses every core and keeps partitions small as input grows."""
    spark = df.sparkSession
    n_bytes = estimate_input_bytes(df)
    if n_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    parallelism = min(
        _estimate_compute_partitions(df), spark.sparkContext.defaultParallelism
    )
    return parallelism * max(
        1, math.ceil(n_bytes / (parallelism * _BYTES_PER_PREPARTITIONED_PARTITION))
    )


def compact_small_partitions(df: DataFrame) -> DataFrame:
    """Repartition shuffle output to `resident_parts` before a write, if that count is much lower.

    Even an empty write task costs several times as much as a shuffle task, and every later read
    has to open its file. Unlike ``coalesce``, this preserves the parallelism of upstream joins and
    aggregations. Large results are not shuffled again.
    """
    n_partitions = resident_parts(df)
    if n_partitions * _MIN_PARTITIONS_TO_COMPACT > get_shuffle_partitions(
        df.sparkSession
    ):
        return df
    return df.repartition(n_partitions)


def _estimate_compute_partitions(df: DataFrame) -> int:
    target_partitions = math.ceil(estimate_input_bytes(df) / _BYTES_PER_HEAVY_TASK)
    return max(1, min(target_partitions, get_shuffle_partitions(df.sparkSession)))
