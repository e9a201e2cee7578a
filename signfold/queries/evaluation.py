"""Queries that evaluate clusterings and identify possible improvements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.operators import comparison, costs, local_search, sizes
from signfold.operators.bucket import bucket_clustering
from signfold.operators.labels import resolve_labels
from signfold.operators.pivot import pivot_clustering
from signfold.plans.concurrency import run_together
from signfold.queries import sql
from signfold.queries.inputs import (
    read_current_labels,
    read_signed_graph,
    read_social_graph,
)
from signfold.sources.tables import read_table

_SIGNED_LABELLED = sql.labelled_edges(sql.SIGNED_GRAPH, sql.CURRENT_LABELS)
_SOCIAL_MEMBERS = sql.members(sql.vertices(sql.SOCIAL_GRAPH), sql.CURRENT_LABELS)
_SOCIAL_SIZES = sql.sizes(_SOCIAL_MEMBERS)
_LABELLED_PAIRS = sql.labelled_edges(sql.SOCIAL_PAIRS, sql.CURRENT_LABELS)


def signed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signed edges that disagree with the current clustering."""
    return costs.signed_cost(
        read_signed_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


SIGNED_COST_SQL = f"""
SELECT count(*) FILTER (sign = -1 AND {sql.SAME_CLUSTER}) AS n_negative_inside,
       count(*) FILTER (sign = 1 AND NOT {sql.SAME_CLUSTER}) AS n_positive_across,
       count(*) FILTER ({sql.CONTRADICTED}) AS cost
FROM {_SIGNED_LABELLED}"""


def agreement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of signed edges that agree with the current clustering."""
    return costs.agreement_ratio(
        read_signed_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


AGREEMENT_RATIO_SQL = f"""
SELECT count(*) FILTER ({sql.AGREES}) AS n_agree, count(*) AS n_edges,
       n_agree / greatest(n_edges, 1) AS ratio
FROM {_SIGNED_LABELLED}"""


def complete_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current clustering's cost with social edges positive and all other pairs negative."""
    return costs.complete_cost(
        read_social_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


COMPLETE_COST_SQL = f"""
SELECT *, n_cluster_pairs + n_edges - 2 * n_inside AS cost FROM (
    SELECT count(*) AS n_edges, count(*) FILTER ({sql.SAME_CLUSTER}) AS n_inside,
           (SELECT coalesce(sum(size * (size - 1) // 2), 0)::BIGINT FROM {_SOCIAL_SIZES})
               AS n_cluster_pairs
    FROM {sql.labelled_edges(sql.SOCIAL_GRAPH, sql.CURRENT_LABELS)})"""


def vertex_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each social graph vertex's degrees and contribution to the current complete cost."""
    edges = read_social_graph(spark, data_dir)
    return costs.vertex_disagreements(edges, read_current_labels(spark, data_dir))


VERTEX_DISAGREEMENTS_SQL = f"""
SELECT id, cluster_id, size, count(*) AS degree, count(*) FILTER (inside) AS internal_degree,
       size - 1 + degree - 2 * internal_degree AS disagreements
FROM (SELECT unnest([src, dst]) AS id, {sql.SAME_CLUSTER} AS inside
      FROM {sql.labelled_edges(sql.SOCIAL_GRAPH, sql.CURRENT_LABELS)})
JOIN {_SOCIAL_MEMBERS} USING (id) JOIN {_SOCIAL_SIZES} USING (cluster_id)
GROUP BY id, cluster_id, size"""


def internal_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each social graph vertex's degree within its current cluster."""
    return costs.internal_degrees(
        read_social_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


INTERNAL_DEGREES_SQL = f"SELECT id, internal_degree FROM ({VERTEX_DISAGREEMENTS_SQL})"


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing internal edges and cut edges of each current social graph cluster."""
    return costs.cluster_quality(
        read_social_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


CLUSTER_QUALITY_SQL = f"""
SELECT cluster_id, size, count(*) FILTER (inside) // 2 AS n_inside,
       count(*) FILTER (NOT inside) AS n_boundary, size * (size - 1) // 2 - n_inside AS n_missing,
       n_inside / nullif(n_inside + n_missing, 0) AS density
FROM {_SOCIAL_SIZES} LEFT JOIN (
    SELECT unnest([src_cluster, dst_cluster]) AS cluster_id, {sql.SAME_CLUSTER} AS inside
    FROM {_LABELLED_PAIRS}) USING (cluster_id)
GROUP BY cluster_id, size"""


def profitable_cluster_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current clusters that would lower the social graph's complete cost if merged."""
    edges = read_social_graph(spark, data_dir)
    return local_search.profitable_cluster_merges(
        edges, read_current_labels(spark, data_dir)
    )


PROFITABLE_CLUSTER_MERGES_SQL = f"""
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n_between,
       2 * count(*) - a.size * b.size AS saving
FROM {_LABELLED_PAIRS}
JOIN {_SOCIAL_SIZES} a ON a.cluster_id = least(src_cluster, dst_cluster)
JOIN {_SOCIAL_SIZES} b ON b.cluster_id = greatest(src_cluster, dst_cluster)
WHERE NOT {sql.SAME_CLUSTER} GROUP BY a.cluster_id, b.cluster_id, a.size, b.size HAVING saving > 0"""


def best_vertex_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best cost-reducing move for each social graph vertex that has one."""
    edges = read_social_graph(spark, data_dir)
    return local_search.best_vertex_moves(edges, read_current_labels(spark, data_dir))


BEST_VERTEX_MOVES_SQL = f"""
WITH links AS (
    SELECT id, cluster_id, count(*) AS n FROM (
        SELECT unnest([src, dst]) AS id, unnest([dst_cluster, src_cluster]) AS cluster_id
        FROM {_LABELLED_PAIRS}) GROUP BY ALL),
home AS (
    SELECT id, cluster_id AS from_cluster, 2 * coalesce(n, 0) - (size - 1) AS present
    FROM {_SOCIAL_MEMBERS} JOIN {_SOCIAL_SIZES} USING (cluster_id)
    LEFT JOIN links USING (id, cluster_id)),
offers AS (
    SELECT id, cluster_id AS to_cluster, 2 * n - size AS score
    FROM links JOIN {_SOCIAL_SIZES} USING (cluster_id)
    UNION ALL SELECT id, NULL, 0 FROM home)
SELECT id, from_cluster, to_cluster, score - present AS saving FROM home JOIN offers USING (id)
WHERE to_cluster IS DISTINCT FROM from_cluster AND score > present
QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, to_cluster NULLS FIRST) = 1"""


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices in each current cluster."""
    return sizes.cluster_sizes(read_current_labels(spark, data_dir))


CLUSTER_SIZES_SQL = f"SELECT cluster_id, size FROM {sql.sizes(sql.CURRENT_LABELS)}"


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of current clusters."""
    return sizes.cluster_count(read_current_labels(spark, data_dir))


CLUSTER_COUNT_SQL = (
    f"SELECT count(DISTINCT cluster_id) AS n_clusters FROM {sql.CURRENT_LABELS}"
)


def largest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest clusters of each submitted clustering."""
    return sizes.largest_clusters(
        _read_submitted_clusterings(spark, data_dir), by=["solution"]
    )


_SUBMITTED_SIZES = f"""(
    SELECT solution, cluster_id, count(*) AS size FROM {sql.SUBMITTED_LABELS} GROUP BY ALL)"""

LARGEST_CLUSTERS_SQL = f"""
SELECT solution,
       (row_number() OVER (PARTITION BY solution ORDER BY size DESC, cluster_id))::INT AS place,
       cluster_id, size
FROM {_SUBMITTED_SIZES} QUALIFY place <= 10"""


def cluster_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cluster sizes per submission to detect oversized clusters and fragmentation."""
    return sizes.cluster_size_summary(
        _read_submitted_clusterings(spark, data_dir), by=["solution"]
    )


CLUSTER_SIZE_SUMMARY_SQL = f"""
SELECT solution, sum(size)::BIGINT AS n_vertices, count(*) AS n_clusters,
       count(*) FILTER (size = 1) AS n_singletons,
       list(size ORDER BY size)[(count(*) + 1) // 2] AS median_size, max(size) AS max_size
FROM {_SUBMITTED_SIZES} GROUP BY solution"""


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of submitted clusterings."""
    return comparison.compare_clusterings(read_table(spark, data_dir, "clusterings"))


COMPARE_CLUSTERINGS_SQL = f"""
WITH mates AS (
    SELECT a.solution AS solution_a, b.solution AS solution_b,
           count(*) OVER (PARTITION BY a.solution, b.solution, a.cluster_id) - 1 AS in_a,
           count(*) OVER (PARTITION BY a.solution, b.solution, b.cluster_id) - 1 AS in_b,
           count(*) OVER (PARTITION BY a.solution, b.solution, a.cluster_id, b.cluster_id) - 1
               AS in_both
    FROM {sql.SUBMITTED_LABELS} a JOIN {sql.SUBMITTED_LABELS} b ON a.id = b.id AND a.solution < b.solution),
counts AS (
    SELECT solution_a, solution_b, count(*) AS n_common, sum(in_a)::BIGINT // 2 AS pairs_a,
           sum(in_b)::BIGINT // 2 AS pairs_b, sum(in_both)::BIGINT // 2 AS pairs_both,
           pairs_a::DOUBLE * pairs_b / (n_common * (n_common - 1) // 2) AS expected
    FROM mates GROUP BY solution_a, solution_b HAVING count(*) >= 2)
SELECT * EXCLUDE (expected),
       coalesce((pairs_both - expected) / nullif((pairs_a + pairs_b) / 2 - expected, 0), 1)
           AS adjusted_rand
FROM counts"""


def cluster_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each submitted cluster to the current cluster it overlaps most, so labels can be reused."""
    clusterings = read_table(spark, data_dir, "clusterings")
    return comparison.cluster_lineage(clusterings, read_current_labels(spark, data_dir))


CLUSTER_LINEAGE_SQL = f"""
WITH best AS (
    SELECT solution, s.cluster_id, c.cluster_id AS previous_id, count(*) AS n
    FROM {sql.SUBMITTED_LABELS} s JOIN {sql.CURRENT_LABELS} c USING (id) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY solution, s.cluster_id ORDER BY count(*) DESC, c.cluster_id) = 1)
SELECT s.solution, s.cluster_id, s.size, previous_id, coalesce(n, 0) AS n_shared,
       coalesce(n = s.size AND n = p.size, false) AS unchanged
FROM {_SUBMITTED_SIZES} s LEFT JOIN best USING (solution, cluster_id)
LEFT JOIN {sql.sizes(sql.CURRENT_LABELS)} p ON p.cluster_id = previous_id"""


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bucket, pivot and current clusterings and two baselines on all metrics."""
    edges = read_signed_graph(spark, data_dir)
    methods = [lambda: bucket_clustering(edges), lambda: pivot_clustering(edges)]
    bucket_labels, pivot_labels = run_together(spark, methods)
    assignments = {
        "bucket": bucket_labels,
        "pivot": pivot_labels,
        "current": read_current_labels(spark, data_dir),
        "singletons": bucket_labels.withColumn("cluster_id", F.col("id")),
        "one_cluster": bucket_labels.withColumn("cluster_id", F.lit(0)),
    }
    return comparison.compare_methods(edges, assignments)


METHOD_COMPARISON_SQL = f"""
WITH graph AS MATERIALIZED (FROM {sql.SIGNED_GRAPH}), ids AS MATERIALIZED (FROM {sql.vertices("graph")}),
runs AS MATERIALIZED (
    SELECT 'bucket' AS method, id, cluster_id FROM {sql.lowest_cost_trial("graph", sql.bucket_sweeps("graph"))}
    UNION ALL SELECT 'pivot', id, cluster_id FROM {sql.pivot_labels("graph", sql.random_order("ids"))}
    UNION ALL SELECT 'current', id, cluster_id FROM {sql.members("ids", sql.CURRENT_LABELS)}
    UNION ALL SELECT 'singletons', id, id FROM ids
    UNION ALL SELECT 'one_cluster', id, 0 FROM ids)
SELECT method, coalesce(n_clusters, 0) AS n_clusters, coalesce(signed_cost, 0) AS signed_cost,
       coalesce(agreement, 0) AS agreement, coalesce(complete_cost, 0) AS complete_cost
FROM (SELECT unnest(['bucket', 'pivot', 'current', 'singletons', 'one_cluster']) AS method)
LEFT JOIN {sql.scores("graph", "runs", "method")} USING (method)"""


def _read_submitted_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_labels(read_table(spark, data_dir, "clusterings"), by=["solution"])
