"""Queries that profile, transform and label the signed graph."""

from pyspark.sql import DataFrame, SparkSession

from signfold.operators import graph, labels
from signfold.queries import sql
from signfold.queries.inputs import read_current_labels, read_signed_graph
from signfold.sources.tables import read_table


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct endpoints of the signed edges."""
    return graph.graph_vertices(read_signed_graph(spark, data_dir))


GRAPH_VERTICES_SQL = f"SELECT id FROM {sql.vertices(sql.SIGNED_GRAPH)}"


def sign_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed edge with a ``sign`` of 1 or -1 derived from its weight."""
    return graph.sign_edges(read_signed_graph(spark, data_dir))


SIGN_EDGES_SQL = f"SELECT src, dst, weight, sign FROM {sql.SIGNED_GRAPH}"


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed edge as an undirected pair with ``src <= dst``."""
    return graph.canonical_edges(read_signed_graph(spark, data_dir))


CANONICAL_EDGES_SQL = (
    f"SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM {sql.SIGNED_GRAPH}"
)


def rank_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a pseudo-random rank and rank bucket to each registered vertex."""
    return graph.rank_vertices(read_table(spark, data_dir, "vertices"))


RANK_VERTICES_SQL = f"""
SELECT id, rank, floor(rank / {sql.BUCKET_WIDTH})::INT AS bucket
FROM {sql.random_order("vertices")}"""


def positive_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered positive neighbors of each vertex flagged as ``watched``."""
    vertices = read_table(spark, data_dir, "vertices")
    watched_vertices = vertices.filter("watched")
    return graph.positive_neighbors(
        read_signed_graph(spark, data_dir), watched_vertices, among=vertices
    )


POSITIVE_NEIGHBORS_SQL = f"""
SELECT DISTINCT id, neighbor
FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbor
      FROM {sql.SIGNED_GRAPH} WHERE src <> dst AND {sql.IS_POSITIVE})
WHERE id IN (SELECT id FROM vertices WHERE watched) AND neighbor IN (SELECT id FROM vertices)"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertex degrees in the signed graph, including isolated registered vertices."""
    vertices = read_table(spark, data_dir, "vertices")
    return graph.vertex_degrees(read_signed_graph(spark, data_dir), vertices)


VERTEX_DEGREES_SQL = f"""
SELECT v.id, count(e.id) AS degree
FROM {sql.REGISTERED_OR_SIGNED} v LEFT JOIN {sql.endpoints(sql.SIGNED_GRAPH)} e ON e.id = v.id GROUP BY v.id"""


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vertex and edge counts of the signed graph."""
    return graph.graph_size(read_signed_graph(spark, data_dir))


GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM {sql.vertices(sql.SIGNED_GRAPH)}) AS n_vertices, count(*) AS n_edges
FROM {sql.SIGNED_GRAPH}"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw signed graph: size, self-loops, duplicate pairs, and zero or NaN weights."""
    return graph.graph_profile(read_signed_graph(spark, data_dir))


GRAPH_PROFILE_SQL = f"""
WITH graph AS (FROM {sql.SIGNED_GRAPH})
SELECT (SELECT count(*) FROM signed_edges) - count(*) AS n_skipped, count(*) AS n_edges,
       (SELECT count(*) FROM {sql.vertices("graph")}) AS n_vertices,
       count(*) FILTER (src = dst) AS n_loops, count(*) FILTER ({sql.IS_POSITIVE}) AS n_positive,
       count(*) FILTER (weight = 0) AS n_zero, count(*) FILTER (weight < 0) AS n_negative,
       count(*) FILTER (isnan(weight)) AS n_nan,
       (SELECT count(*) FROM {sql.pairs("graph")}) AS n_pairs,
       (SELECT count(*) FROM (SELECT src, dst FROM graph WHERE src < dst
                              INTERSECT SELECT dst, src FROM graph)) AS n_mutual_pairs
FROM graph"""


def net_signed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one undirected signed edge per pair, with positive and negative edge counts."""
    return graph.net_signed_pairs(read_signed_graph(spark, data_dir))


NET_SIGNED_PAIRS_SQL = f"SELECT src, dst, n_pos, n_neg, sign FROM {sql.NET_PAIRS}"


def label_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join signed edges to their current labels, dropping edges with an unlabelled endpoint."""
    return labels.label_edges(
        read_signed_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


LABEL_EDGES_SQL = f"""
SELECT src, dst, weight, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster
FROM {sql.SIGNED_GRAPH} JOIN {sql.CURRENT_LABELS} a ON a.id = src JOIN {sql.CURRENT_LABELS} b ON b.id = dst"""


def label_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered vertex with its current label, defaulting to its own id."""
    vertices = read_table(spark, data_dir, "vertices")
    return labels.label_vertices(vertices, read_current_labels(spark, data_dir))


LABEL_VERTICES_SQL = (
    f"SELECT id, cluster_id FROM {sql.members('vertices', sql.CURRENT_LABELS)}"
)


def cluster_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the signed graph to one vertex per current cluster."""
    return labels.cluster_graph(
        read_signed_graph(spark, data_dir), read_current_labels(spark, data_dir)
    )


CLUSTER_GRAPH_SQL = f"""
SELECT least(src_cluster, dst_cluster) AS cluster_a,
       greatest(src_cluster, dst_cluster) AS cluster_b,
       count(*) FILTER (sign = 1) AS n_pos, count(*) FILTER (sign = -1) AS n_neg
FROM {sql.labelled_edges(sql.SIGNED_GRAPH, sql.CURRENT_LABELS)} GROUP BY ALL"""
