"""One step of greedy merging: score the neighbouring clusters, choose the best, relabel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.operators.graph import (
    edge_endpoints,
    find_hubs,
    sign_counts,
    sign_edges,
    clean_edges,
)
from signfold.operators.labels import label_vertices
from signfold.plans.skew import HotKeys, salted_join


def merge_gains(
    edges: DataFrame, assignment: DataFrame, active: DataFrame | None = None
) -> DataFrame:
    """Score the candidate clusters for each vertex whose label equals its own id.

    Only a vertex's own outgoing edges count. With ``active``, only those vertices are scored.

    Returns:
        ``(src_cluster, dst_cluster, n_pos, n_neg, gain)``, where the gain is ``n_pos - n_neg``.
        A vertex's own cluster is also a candidate if the vertex has an edge into it.
    """
    hubs = find_hubs(edges)
    non_roots = assignment.filter(F.col("cluster_id") != F.col("id")).select(
        "id", "cluster_id"
    )
    outgoing = clean_edges(edges)
    outgoing = salted_join(
        outgoing, non_roots.toDF("src", "label"), "src", "left_anti", hubs
    )
    if active is not None:
        outgoing = salted_join(
            outgoing, active.select("id").toDF("src"), "src", "left_semi", hubs
        )
    return (
        salted_join(outgoing, non_roots.toDF("dst", "label"), "dst", hot=hubs)
        .groupBy(
            F.col("src").alias("src_cluster"),
            F.coalesce("label", "dst").alias("dst_cluster"),
        )
        .agg(*sign_counts())
        .withColumn("gain", F.col("n_pos") - F.col("n_neg"))
    )


def best_merges(gains: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each source's highest-gain merge as ``(src_cluster, dst_cluster, gain)``.

    Only non-negative gains qualify. Ties go to the smallest label.
    """
    sort_key = F.struct((-F.col("gain")).alias("loss"), "dst_cluster")
    return (
        gains.filter(F.col("gain") >= 0)
        .groupBy("src_cluster", *by)
        .agg(F.min(sort_key).alias("best"))
        .select(
            *by, "src_cluster", "best.dst_cluster", (-F.col("best.loss")).alias("gain")
        )
    )


def apply_merges(
    assignment: DataFrame,
    merges: DataFrame,
    by: Sequence[str] = (),
    *,
    giants: HotKeys | None = None,
) -> DataFrame:
    """Relabel every vertex in ``src_cluster`` as ``dst_cluster``.

    Merges are simultaneous and not transitive: given a -> b and b -> c, the vertices labelled a
    are relabelled b. Two clusters that merge into each other swap labels. Pass the ``cluster_id``
    hot keys as ``giants`` if the assignment is expensive to recompute.
    """
    label_mapping = merges.select(
        *by, F.col("src_cluster").alias("cluster_id"), "dst_cluster"
    )
    return salted_join(
        assignment, label_mapping, "cluster_id", "left", giants, by=by
    ).select(*by, "id", F.coalesce("dst_cluster", "cluster_id").alias("cluster_id"))


def compose_levels(vertices: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Label vertices by composing assignments, each of which clusters the previous level's labels.

    A vertex or label missing from a level is left unchanged, and must not appear in any later
    level. Levels are folded from coarsest to finest, so the largest table is joined only once.
    """
    if not levels:
        return vertices.select("id", F.col("id").alias("cluster_id"))
    labels = levels[-1]
    for finer_level in reversed(levels[:-1]):
        merges = labels.select("id", "cluster_id").toDF("src_cluster", "dst_cluster")
        labels = apply_merges(finer_level, merges)
    return label_vertices(vertices, labels)


def place_new_vertices(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the best existing cluster for each unlabelled vertex as ``(id, cluster_id, gain)``.

    Edges between new vertices are not scored. A vertex with no candidate of non-negative gain
    becomes a singleton with a null gain.
    """
    hubs = find_hubs(edges)
    labelled_ids = assignment.select("id")
    outgoing = salted_join(
        sign_edges(edges), labelled_ids.toDF("src"), "src", "left_anti", hubs
    )
    dst_labels = assignment.select("id", "cluster_id").toDF("dst", "dst_cluster")
    gains = (
        salted_join(outgoing, dst_labels, "dst", "inner", hubs)
        .groupBy(F.col("src").alias("src_cluster"), "dst_cluster")
        .agg(F.sum("sign").alias("gain"))
    )
    return (
        salted_join(edge_endpoints(edges), labelled_ids, "id", "left_anti", hubs)
        .distinct()
        .join(best_merges(gains).withColumnRenamed("src_cluster", "id"), "id", "left")
        .select("id", F.coalesce("dst_cluster", "id").alias("cluster_id"), "gain")
    )
