"""Queries for connected components, triangles and matchings."""

from pyspark.sql import DataFrame, SparkSession

from signfold.jobs.export import export_maximal_matching
from signfold.operators import components, triangles
from signfold.plans.scratch import scratch_path
from signfold.queries import sql
from signfold.queries.inputs import (
    read_current_labels,
    read_signed_graph,
    read_social_graph,
)
from signfold.sources.tables import read_table

_SOCIAL_VERTICES = sql.vertices(sql.SOCIAL_GRAPH)


def positive_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the signed graph using only positive edges."""
    vertices = read_table(spark, data_dir, "vertices")
    return components.positive_components(read_signed_graph(spark, data_dir), vertices)


POSITIVE_COMPONENTS_SQL = f"""
WITH kept AS (FROM {sql.SIGNED_GRAPH} WHERE sign = 1)
SELECT id, cluster_id AS component FROM {sql.components("kept", sql.REGISTERED_OR_SIGNED)}"""


def split_disconnected_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current cluster of the social graph into its connected components."""
    edges = read_social_graph(spark, data_dir)
    return components.split_disconnected_clusters(
        edges, read_current_labels(spark, data_dir)
    )


SPLIT_DISCONNECTED_CLUSTERS_SQL = f"""
WITH kept AS (FROM {sql.labelled_edges(sql.SOCIAL_PAIRS, sql.CURRENT_LABELS)} WHERE {sql.SAME_CLUSTER})
SELECT id, cluster_id FROM {sql.components("kept", _SOCIAL_VERTICES)}"""


def consensus_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph using edges that are intra-cluster in a majority of submissions."""
    clusterings = read_table(spark, data_dir, "clusterings")
    return components.consensus_clustering(
        read_social_graph(spark, data_dir), clusterings
    )


CONSENSUS_CLUSTERING_SQL = f"""
WITH kept AS (
    SELECT src, dst FROM {sql.SOCIAL_PAIRS} JOIN {sql.SUBMITTED_LABELS} a ON a.id = src
    LEFT JOIN {sql.SUBMITTED_LABELS} b ON b.id = dst AND b.solution = a.solution GROUP BY src, dst
    HAVING 2 * count(*) FILTER (a.cluster_id = b.cluster_id)
        > (SELECT count(DISTINCT solution) FROM clusterings))
SELECT id, cluster_id FROM {sql.components("kept", _SOCIAL_VERTICES)}"""


def neighborhood_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of the endpoints' closed neighbourhoods per social pair."""
    return triangles.neighborhood_overlap(read_social_graph(spark, data_dir))


_NEIGHBORHOOD_COUNTS = f"""(
    WITH around AS MATERIALIZED (
        SELECT DISTINCT unnest([src, src, dst, dst]) AS id, unnest([src, dst, src, dst]) AS near
        FROM {sql.SOCIAL_PAIRS}),
    extent AS (SELECT id, count(*) AS n FROM around GROUP BY id)
    SELECT src, dst, n_both, a.n + b.n - n_both AS n_either FROM (
        SELECT src, dst, count(*) AS n_both FROM {sql.SOCIAL_PAIRS} JOIN around a ON a.id = src
        SEMI JOIN around b ON b.id = dst AND b.near = a.near GROUP BY src, dst)
    JOIN extent a ON a.id = src JOIN extent b ON b.id = dst)"""

NEIGHBORHOOD_OVERLAP_SQL = f"""
SELECT src, dst, n_both - 2 AS n_common, n_both / n_either AS overlap FROM {_NEIGHBORHOOD_COUNTS}"""


def overlap_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph using edges with a neighbourhood overlap of at least 2/5."""
    return triangles.overlap_clustering(read_social_graph(spark, data_dir))


OVERLAP_CLUSTERING_SQL = f"""
WITH kept AS (FROM {_NEIGHBORHOOD_COUNTS} WHERE 5 * n_both >= 2 * n_either)
SELECT id, cluster_id FROM {sql.components("kept", _SOCIAL_VERTICES)}"""


def signed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the signed graph, grouped by number of negative edges."""
    return triangles.signed_triangle_census(read_signed_graph(spark, data_dir))


SIGNED_TRIANGLE_CENSUS_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT src, dst, (sign < 0)::INT AS negative FROM {sql.NET_PAIRS} WHERE sign <> 0),
found AS (
    SELECT ab.negative + bc.negative + ac.negative AS n
    FROM sides ab JOIN sides bc ON bc.src = ab.dst
    LEFT JOIN sides ac ON ac.src = ab.src AND ac.dst = bc.dst)
SELECT k::INT AS n_negative, count(n) AS n_triangles
FROM range(4) AS r(k) LEFT JOIN found ON n = k GROUP BY k"""


def conflict_triangle_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edge-disjoint conflict triangles, a lower bound on any clustering's signed cost."""
    return triangles.conflict_triangle_packing(read_signed_graph(spark, data_dir))


def maximal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a maximal matching of the social graph, validate it and read it back."""
    return export_maximal_matching(
        read_social_graph(spark, data_dir), scratch_path(spark, "matching")
    )
