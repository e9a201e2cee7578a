"""Connected components and the clusterings derived from them.

Uses randomized contraction: each vertex points to the minimum-hash vertex among itself and its
neighbours, and merges into the vertex two pointer hops away. This removes a constant fraction of
the vertices per step, even on a path graph (Boegeholz, Brand and Todor, ICDE 2020), so the number
of steps is logarithmic and each is cheaper than the last.
"""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.functions.signs import is_positive
from signfold.operators.graph import (
    ENDS,
    symmetrize_edges,
    find_hubs,
    graph_vertices,
    join_endpoints,
    simple_pairs,
    clean_edges,
    drop_self_loops,
)
from signfold.operators.labelings import (
    WideAssignments,
    compute_in_batches,
    labeling_names,
)
from signfold.operators.labels import canonicalize_labels, label_edges, same_cluster
from signfold.operators.merges import apply_merges, compose_levels
from signfold.plans.combine import sum_by_key
from signfold.plans.limits import compact_small_partitions
from signfold.plans.scratch import (
    materialize,
    materialize_compact,
    materialize_with_count,
    release,
)

logger = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, cluster_id)``, labelling each weakly connected component by its minimum id.

    Weights are ignored. ``vertices``, if given, must contain every edge endpoint exactly once and
    may include isolated vertices.
    """
    graph = materialize(clean_edges(edges).select(*ENDS))
    active_edges = drop_self_loops(graph)
    levels = []
    for step in itertools.count():
        hubs = find_hubs(active_edges)
        parents = _min_hash_neighbors(active_edges, step)
        merges = parents.toDF("src_cluster", "dst_cluster")
        levels.append(materialize_compact(apply_merges(parents, merges, giants=hubs)))
        labelled = label_edges(
            active_edges, levels[-1], keep_unlabelled=True, hubs=hubs
        )
        cluster_edges = labelled.select("src_cluster", "dst_cluster").toDF(*ENDS)
        contracted, n_pairs = materialize_with_count(
            compact_small_partitions(simple_pairs(cluster_edges))
        )
        logger.info("%d pairs are left after %d contraction(s)", n_pairs, step + 1)
        release(active_edges)
        active_edges = contracted
        if not n_pairs:
            break
    all_vertices = graph_vertices(graph) if vertices is None else vertices
    roots = materialize_compact(compose_levels(all_vertices, levels))
    release(graph, active_edges, *levels)
    return canonicalize_labels(roots)


def positive_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, component)`` for the positive-edge subgraph, labelled by minimum id.

    Merging two such components never reduces a cost, so they can be clustered independently.
    """
    positive = clean_edges(edges).filter(is_positive(F.col("weight")))
    return connected_components(positive, graph_vertices(edges, vertices)).toDF(
        "id", "component"
    )


def split_disconnected_clusters(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Split clusters into connected components, reducing missing pairs without cutting any edge."""
    intra_cluster_edges = label_edges(edges, assignment, keep_unlabelled=True).filter(
        same_cluster()
    )
    return connected_components(intra_cluster_edges, graph_vertices(edges))


def consensus_clustering(edges: DataFrame, clusterings: DataFrame) -> DataFrame:
    """Return the components of the edges that are intra-cluster in a strict majority of solutions.

    Args:
        clusterings: ``(solution, id, cluster_id)``. A solution votes on an edge only if it
            contains both endpoints.
    """
    names = labeling_names(clusterings, "solution")
    hubs = find_hubs(edges)
    votes = F.zip_with("src_labels", "dst_labels", lambda a, b: a == b)

    def count_support(solutions: WideAssignments) -> DataFrame:
        pairs = join_endpoints(simple_pairs(edges), solutions.table, hubs=hubs)
        return pairs.select(
            *ENDS, F.size(F.filter(votes, lambda vote: vote)).alias("support")
        )

    pairs = sum_by_key(
        [compute_in_batches(clusterings, "solution", count_support, names)], ENDS
    )
    majority_pairs = pairs.filter(2 * F.col("support") > len(names))
    return connected_components(majority_pairs, graph_vertices(edges))


def _min_hash_neighbors(edges: DataFrame, step: int) -> DataFrame:
    """Map each vertex to the minimum-hash vertex among itself and its neighbours.

    For a fixed step the hash is injective on ids, so there are no ties.
    """
    src, dst = F.col("src"), F.col("dst")
    src_hash = F.xxhash64(F.lit(step), src)
    dst_hash = F.xxhash64(F.lit(step), dst)
    min_hash_endpoint = F.when(dst_hash < src_hash, dst).otherwise(src)
    return (
        symmetrize_edges(edges)
        .groupBy(src.alias("id"))
        .agg(
            F.min_by(min_hash_endpoint, F.least(src_hash, dst_hash)).alias("cluster_id")
        )
    )
