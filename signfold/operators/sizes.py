"""Cluster counts and size statistics for an assignment.

With ``by``, the input holds one assignment per group, and every metric is computed per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signfold.functions.counts import total


def cluster_sizes(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of vertices in each cluster as ``(cluster_id, size)``."""
    return assignment.groupBy(*by, "cluster_id").agg(F.count("*").alias("size"))


def cluster_count(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact number of distinct labels as ``n_clusters``."""
    return (
        cluster_sizes(assignment, by).groupBy(*by).agg(F.count("*").alias("n_clusters"))
    )


def largest_clusters(
    assignment: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` largest clusters as ``(place, cluster_id, size)``.

    Ties go to the smaller label.
    """
    sizes = cluster_sizes(assignment, by)
    order = (F.desc("size"), F.asc("cluster_id"))
    if by:
        # Spark also applies this limit map-side, so no task receives all of a group's clusters.
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = sizes.select(*by, rank.alias("place"), "cluster_id", "size")
        return ranked.filter(F.col("place") <= k)

    entry = F.struct((-F.col("size")).alias("falling_size"), "cluster_id", "size")
    top_k = (
        sizes.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
    )
    return top_k.select(F.posexplode("top").alias("index", "entry")).select(
        (F.col("index") + 1).alias("place"), "entry.cluster_id", "entry.size"
    )


def cluster_size_summary(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact ``(n_vertices, n_clusters, n_singletons, median_size, max_size)`` statistics.

    The median is the smallest size whose cumulative count covers at least half of the clusters. It
    comes from a histogram, which is small: n vertices allow fewer than sqrt(2n) distinct sizes.
    """
    size, freq = F.col("size"), F.col("clusters")
    window = Window.partitionBy(*by)
    covers_half = 2 * F.sum(freq).over(window.orderBy(size)) >= F.sum(freq).over(window)
    return (
        cluster_sizes(assignment, by)
        .groupBy(*by, size)
        .agg(F.count("*").alias("clusters"))
        .withColumn("covers_half", covers_half)
        .groupBy(*by)
        .agg(
            total(size * freq).alias("n_vertices"),
            total(freq).alias("n_clusters"),
            total(F.when(size == 1, freq)).alias("n_singletons"),
            F.min(F.when(F.col("covers_half"), size)).alias("median_size"),
            F.max(size).alias("max_size"),
        )
    )
