"""Queries that run clustering algorithms or their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.functions.ranks import DEFAULT_WIDTH
from signfold.operators import bucket, merges, pivot
from signfold.operators.certificate import certified_clustering
from signfold.operators.cooccurrence import cooccurrence_edges
from signfold.operators.graph import graph_vertices
from signfold.operators.labels import label_vertices
from signfold.operators.local_search import refine_by_local_search
from signfold.operators.sizes import largest_clusters
from signfold.queries import sql
from signfold.queries.inputs import (
    read_current_labels,
    read_signed_graph,
    read_social_graph,
)
from signfold.sources.tables import read_table

COMPARED_WIDTHS = (1, 1 / 2, 1 / 4, DEFAULT_WIDTH, 1 / 16)


def merge_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merge gain per destination cluster for each vertex labelled with its own id."""
    return merges.merge_gains(
        read_signed_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


MERGE_GAINS_SQL = f"""
SELECT src_cluster, dst_cluster, count(*) FILTER (sign = 1) AS n_pos,
       count(*) FILTER (sign = -1) AS n_neg, sum(sign)::BIGINT AS gain
FROM {sql.labelled_edges(sql.SIGNED_GRAPH, sql.CURRENT_LABELS)} WHERE src = src_cluster GROUP BY ALL"""


def best_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-gain merge for each vertex labelled with its own id."""
    return merges.best_merges(merge_gains(spark, data_dir))


BEST_MERGES_SQL = f"""
SELECT src_cluster, dst_cluster, gain FROM ({MERGE_GAINS_SQL}) WHERE gain >= 0
QUALIFY row_number() OVER (PARTITION BY src_cluster ORDER BY gain DESC, dst_cluster) = 1"""


def apply_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all best merges simultaneously and return the signed graph's updated vertex labels."""
    vertices = graph_vertices(read_signed_graph(spark, data_dir))
    assignment = label_vertices(vertices, read_current_labels(spark, data_dir))
    return merges.apply_merges(assignment, best_merges(spark, data_dir))


APPLY_MERGES_SQL = f"""
SELECT id, coalesce(dst_cluster, cluster_id) AS cluster_id
FROM {sql.members(sql.vertices(sql.SIGNED_GRAPH), sql.CURRENT_LABELS)}
LEFT JOIN ({BEST_MERGES_SQL}) ON src_cluster = cluster_id"""


def bucket_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments from five independent bucket sweeps of the signed graph."""
    return bucket.bucket_trials(read_signed_graph(spark, data_dir))


BUCKET_TRIALS_SQL = (
    f"SELECT trial, id, cluster_id FROM {sql.bucket_sweeps(sql.SIGNED_GRAPH)}"
)


def bucket_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best of five bucket sweeps of the signed graph, including registered vertices."""
    vertices = read_table(spark, data_dir, "vertices")
    return bucket.bucket_clustering(
        read_signed_graph(spark, data_dir), vertices=vertices
    )


BUCKET_CLUSTERING_SQL = f"""
SELECT id, cluster_id
FROM {sql.members(sql.REGISTERED_OR_SIGNED, sql.lowest_cost_trial(sql.SIGNED_GRAPH, sql.bucket_sweeps(sql.SIGNED_GRAPH)))}"""


def undirected_bucket_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best of five bucket sweeps, treating signed edges as undirected."""
    return bucket.bucket_clustering(read_signed_graph(spark, data_dir), directed=False)


_BOTH_WAYS = f"""(
    SELECT src, dst, sign FROM {sql.SIGNED_GRAPH}
    UNION ALL SELECT dst, src, sign FROM {sql.SIGNED_GRAPH} WHERE src <> dst)"""

UNDIRECTED_BUCKET_CLUSTERING_SQL = f"""
SELECT id, cluster_id FROM {sql.lowest_cost_trial(sql.SIGNED_GRAPH, sql.bucket_sweeps(_BOTH_WAYS))}"""


def multilevel_bucket_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bucket sweeps on successively coarser signed graphs while each lowers cost by over 1%."""
    return bucket.multilevel_bucket_clustering(read_signed_graph(spark, data_dir))


def bucket_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five bucket sweeps of the social graph by signed cost and complete cost."""
    edges = read_social_graph(spark, data_dir)
    return bucket.bucket_trial_scores(edges).filter(F.col("n_clusters") > 0)


BUCKET_TRIAL_SCORES_SQL = f"""
WITH runs AS MATERIALIZED (FROM {sql.bucket_sweeps(sql.SOCIAL_GRAPH)})
SELECT trial, n_clusters, max_size, signed_cost, complete_cost,
       row_number() OVER (ORDER BY signed_cost, trial) = 1 AS best_signed,
       row_number() OVER (ORDER BY complete_cost, trial) = 1 AS best_complete
FROM {sql.scores(sql.SOCIAL_GRAPH, "runs", "trial")}"""


def bucket_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and cluster count on the signed graph by number of buckets (one step each)."""
    return bucket.bucket_width_sweep(
        read_signed_graph(spark, data_dir), COMPARED_WIDTHS
    )


BUCKET_WIDTH_SWEEP_SQL = f"""
WITH widths AS (
    SELECT ceil(1 / width)::INT AS trial, 42 AS seed, width
    FROM (SELECT unnest([1, 1 / 2, 1 / 4, {sql.BUCKET_WIDTH}, 1 / 16]) AS width)),
runs AS MATERIALIZED (FROM {sql.bucket_sweeps(sql.SIGNED_GRAPH, trials="widths", n_buckets=16)})
SELECT trial AS n_buckets, coalesce(n_clusters, 0) AS n_clusters,
       coalesce(max_size, 0) AS max_size, coalesce(signed_cost, 0) AS cost
FROM widths LEFT JOIN {sql.scores(sql.SIGNED_GRAPH, "runs", "trial")} USING (trial)"""


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest clusters of parts that are repeatedly ordered together."""
    line_items = read_table(spark, data_dir, "lineitem")
    edges = cooccurrence_edges(line_items, basket="l_orderkey", item="l_partkey")
    return largest_clusters(bucket.bucket_clustering(edges))


COPURCHASE_GROUPS_SQL = f"""
WITH baskets AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem),
graph AS MATERIALIZED (
    SELECT a.l_partkey AS src, b.l_partkey AS dst, 1::DOUBLE AS weight, 1 AS sign
    FROM baskets a JOIN baskets b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
    GROUP BY src, dst HAVING count(*) >= 2)
SELECT place, cluster_id, size FROM {sql.top_ten_clusters(sql.lowest_cost_trial("graph", sql.bucket_sweeps("graph")))}"""


def pivot_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the signed graph around random pivots, including registered vertices."""
    vertices = read_table(spark, data_dir, "vertices")
    return pivot.pivot_clustering(read_signed_graph(spark, data_dir), vertices=vertices)


PIVOT_CLUSTERING_SQL = f"""
SELECT id, cluster_id FROM {sql.pivot_labels(sql.SIGNED_GRAPH, sql.random_order(sql.REGISTERED_OR_SIGNED))}"""


def priority_pivot_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the signed graph, selecting pivots in ascending ``priority`` order."""
    vertices = read_table(spark, data_dir, "vertices")
    ranks = vertices.withColumnRenamed("priority", "rank")
    return pivot.pivot_clustering(
        read_signed_graph(spark, data_dir), vertices=vertices, ranks=ranks
    )


_PRIORITY_ORDER = f"""(
    SELECT 0 AS trial, id, coalesce(priority::DOUBLE, 'infinity') AS rank
    FROM {sql.REGISTERED_OR_SIGNED} LEFT JOIN vertices USING (id))"""

PRIORITY_PIVOT_CLUSTERING_SQL = f"""
SELECT id, cluster_id FROM {sql.pivot_labels(sql.SIGNED_GRAPH, _PRIORITY_ORDER)}"""


def pivot_best_of_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best of five pivot clusterings of the social graph by complete cost."""
    return pivot.pivot_best_of_trials(read_social_graph(spark, data_dir))


_FIVE_ORDERS = sql.md5_ranked(
    f"(FROM {sql.vertices(sql.SOCIAL_GRAPH)}, {sql.FIVE_TRIALS})"
)

PIVOT_BEST_OF_TRIALS_SQL = f"""
SELECT id, cluster_id, trial
FROM {sql.lowest_cost_trial(sql.SOCIAL_GRAPH, sql.pivot_labels(sql.SOCIAL_GRAPH, _FIVE_ORDERS), "complete_cost")}"""


def local_search_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the social graph's current clustering until at most 1% of vertices would still move."""
    edges = read_social_graph(spark, data_dir)
    return refine_by_local_search(
        edges, read_current_labels(spark, data_dir)
    ).assignment


def guaranteed_ratio_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph and attach an approximation ratio certificate.

    Every row includes the complete ``cost``, a ``lower_bound`` on the optimum, and a ``certified``
    flag indicating whether the bound proves the cost is within a factor of 2 - 2/13 of the optimum.
    """
    result = certified_clustering(read_social_graph(spark, data_dir))
    return result.assignment.withColumns(
        {
            "cost": F.lit(result.cost).cast("bigint"),
            "lower_bound": F.lit(result.lower_bound).cast("bigint"),
            "certified": F.lit(result.certified),
        }
    )
