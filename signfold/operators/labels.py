"""Attach cluster labels to vertices and edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.operators.graph import ENDS, join_endpoints, sign_counts, clean_edges
from signfold.plans.skew import HotKeys, salted_join


def resolve_labels(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean raw ``(id, cluster_id)`` rows into one assignment per ``by`` group.

    Rows with a null id or label are dropped, and duplicate vertices keep their smallest label.
    """
    return (
        drop_null_labels(df)
        .groupBy(*by, "id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )


def drop_null_labels(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` or ``cluster_id``."""
    return df.filter(F.col("id").isNotNull() & F.col("cluster_id").isNotNull())


def label_vertices(vertices: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return labels for exactly these vertices, defaulting missing labels to the vertex id."""
    labelled = vertices.select("id").join(assignment, "id", "left")
    return labelled.select("id", F.coalesce("cluster_id", "id").alias("cluster_id"))


def label_edges(
    edges: DataFrame,
    assignment: DataFrame,
    *,
    keep_unlabelled: bool = False,
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Add the labels of both endpoints as ``src_cluster`` and ``dst_cluster``.

    Edges with an unlabelled endpoint are dropped unless ``keep_unlabelled`` is set, in which case
    the label defaults to the vertex id. See `graph.join_endpoints` for ``hubs``.
    """
    edges = clean_edges(edges)
    labels = assignment.select("id", F.col("cluster_id").alias("cluster"))
    joined = join_endpoints(edges, labels, "left" if keep_unlabelled else "inner", hubs)
    cluster_cols = [
        F.coalesce(f"{end}_cluster", end).alias(f"{end}_cluster") for end in ENDS
    ]
    return joined.select(*edges.columns, *cluster_cols)


def same_cluster() -> Column:
    """Return a predicate that is true when both endpoints of a labelled edge share a cluster."""
    return F.col("src_cluster") == F.col("dst_cluster")


def cluster_graph(
    edges: DataFrame, assignment: DataFrame, *, hubs: HotKeys | None = None
) -> DataFrame:
    """Contract each cluster to one vertex, returning ``(cluster_a, cluster_b, n_pos, n_neg)``.

    The smaller label comes first, and intra-cluster edges produce a row with equal labels.
    """
    labels = ("src_cluster", "dst_cluster")
    return (
        label_edges(edges, assignment, keep_unlabelled=True, hubs=hubs)
        .groupBy(
            F.least(*labels).alias("cluster_a"), F.greatest(*labels).alias("cluster_b")
        )
        .agg(*sign_counts())
    )


def canonicalize_labels(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Relabel each cluster with its smallest vertex id. Null-labelled vertices become singletons.

    The assignment is read more than once, so materialize it first. Other columns pass through.
    """
    join_keys = ["cluster_id", *by]
    min_ids = (
        drop_null_labels(assignment)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("smallest"))
    )
    return (
        salted_join(assignment, min_ids, join_keys, "left")
        .withColumn("cluster_id", F.coalesce("smallest", "id"))
        .select(*assignment.columns)
    )
