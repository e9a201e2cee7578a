"""Cost metrics for a cluster assignment. Unlabelled vertices default to their own id as label.

There are two costs. The *signed* cost uses only the input edges and their signs. The *complete*
cost ignores weights and treats every adjacent pair as similar and every other pair as dissimilar.
Non-adjacent pairs are counted from cluster sizes and never enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.counts import half, pair_count, safe_ratio, total
from signfold.functions.signs import is_agreement, is_positive
from signfold.operators.graph import ENDS, find_hubs, simple_pairs
from signfold.operators.labels import label_edges, same_cluster
from signfold.operators.sizes import cluster_sizes
from signfold.plans.scratch import materialize
from signfold.plans.skew import HotKeys, salted_join


def signed_cost(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Count disagreeing edges, returning one row: ``(n_negative_inside, n_positive_across, cost)``."""
    positive = is_positive(F.col("weight"))
    return (
        label_edges(edges, assignment, keep_unlabelled=True)
        .agg(
            F.count_if(~positive & same_cluster()).alias("n_negative_inside"),
            F.count_if(positive & ~same_cluster()).alias("n_positive_across"),
        )
        .withColumn("cost", F.col("n_negative_inside") + F.col("n_positive_across"))
    )


def agreement_ratio(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the fraction of agreeing edges as one row: ``(n_agree, n_edges, ratio)``."""
    return (
        label_edges(edges, assignment, keep_unlabelled=True)
        .agg(
            F.count_if(is_agreement(F.col("weight"), same_cluster())).alias("n_agree"),
            F.count("*").alias("n_edges"),
        )
        .withColumn("ratio", safe_ratio(F.col("n_agree"), F.col("n_edges")))
    )


def complete_cost(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the complete cost as one row: ``(n_edges, n_inside, n_cluster_pairs, cost)``.

    Only vertices in the graph are included. Every duplicate edge and self-loop is counted, so the
    cost is a true pair count only on a simple graph.
    """
    return (
        _cluster_totals(edges, assignment)
        .agg(
            half(total("degree")).alias("n_edges"),
            half(total("internal_degree")).alias("n_inside"),
            total(pair_count(F.col("size"))).alias("n_cluster_pairs"),
        )
        .withColumn("cost", complete_disagreements())
    )


def complete_disagreements() -> Column:
    """Compute the complete cost from columns ``n_cluster_pairs``, ``n_edges`` and ``n_inside``."""
    n_missing = F.col("n_cluster_pairs") - F.col("n_inside")
    n_cut = F.col("n_edges") - F.col("n_inside")
    return n_missing + n_cut


def internal_degrees(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each vertex's intra-cluster degree as ``(id, internal_degree)``."""
    return _vertex_totals(edges, assignment).select("id", "internal_degree")


def vertex_disagreements(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Count disagreements per vertex. The complete cost is half the sum of ``disagreements``.

    A vertex disagrees with non-neighbours in its own cluster and with neighbours in other
    clusters. Returns ``(id, cluster_id, size, degree, internal_degree, disagreements)``.
    """
    vertices = materialize(_vertex_totals(edges, assignment))
    n_missing = F.col("size") - 1 - F.col("internal_degree")
    n_cut = F.col("degree") - F.col("internal_degree")
    return (
        salted_join(vertices, cluster_sizes(vertices), "cluster_id")
        .select("id", "cluster_id", "size", "degree", "internal_degree")
        .withColumn("disagreements", n_missing + n_cut)
    )


def cluster_quality(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Break down the complete cost of the simple graph by cluster.

    Returns:
        ``(cluster_id, size, n_inside, n_boundary, n_missing, density)``: the counts of
        intra-cluster edges, cut edges and missing intra-cluster edges, and the fraction of
        intra-cluster pairs that are adjacent (null for a singleton).
    """
    n_possible_pairs = pair_count(F.col("size"))
    n_inside = half(F.col("internal_degree"))
    # Self-loops are not counted as pairs, but keep them so their vertices count as members.
    deduped = simple_pairs(edges, keep_loops=True)
    return _cluster_totals(
        deduped, assignment, count_loops=False, hubs=find_hubs(edges)
    ).select(
        "cluster_id",
        "size",
        n_inside.alias("n_inside"),
        (F.col("degree") - F.col("internal_degree")).alias("n_boundary"),
        (n_possible_pairs - n_inside).alias("n_missing"),
        F.try_divide(n_inside, n_possible_pairs).alias("density"),
    )


def _vertex_totals(
    edges: DataFrame,
    assignment: DataFrame,
    count_loops: bool = True,
    hubs: HotKeys | None = None,
) -> DataFrame:
    counted = F.lit(count_loops) | (F.col("src") != F.col("dst"))
    endpoints = [
        F.struct(F.col(end).alias("id"), F.col(f"{end}_cluster").alias("cluster_id"))
        for end in ENDS
    ]
    return (
        label_edges(edges, assignment, keep_unlabelled=True, hubs=hubs)
        .select(
            F.inline(F.array(*endpoints)),
            counted.alias("counted"),
            same_cluster().alias("inside"),
        )
        .groupBy("id", "cluster_id")
        .agg(
            F.count_if("counted").alias("degree"),
            F.count_if(F.col("counted") & F.col("inside")).alias("internal_degree"),
        )
    )


def _cluster_totals(
    edges: DataFrame,
    assignment: DataFrame,
    count_loops: bool = True,
    hubs: HotKeys | None = None,
) -> DataFrame:
    return (
        _vertex_totals(edges, assignment, count_loops, hubs)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            F.sum("degree").alias("degree"),
            F.sum("internal_degree").alias("internal_degree"),
        )
    )
