"""Spark session configuration for iterative graph jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
TUNING_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Most joins feed an aggregation, where AQE would skip skew handling to avoid an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, shuffles of more than 2000 partitions report only average block sizes.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Vertex tables are far smaller than edge tables, so a hash join is cheaper than sort-merge.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Later iterations process little data but still have enough work for every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Every iteration generates the same classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Iterative jobs build many plans; debug info and detailed explain output add overhead to each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "signfold",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` conf override `TUNING_CONFIG`."""
    overrides = dict(settings or {})
    if master is not None:
        overrides["spark.master"] = master
    # The spark-submit settings can only be read after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in TUNING_CONFIG.items()
        if not submit_conf.contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | overrides)
        .getOrCreate()
    )
