"""Low-cost approximations for profiling a graph or screening clusterings before an exact run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signfold.functions.counts import half, pair_count, safe_ratio, total
from signfold.functions.ranks import DEFAULT_SEED, hash_uniform
from signfold.operators.graph import (
    ENDS,
    edge_endpoints,
    graph_vertices,
    clean_edges,
    vertex_degrees,
)
from signfold.operators.labelings import compute_in_batches, labeling_names
from signfold.operators.triangles import POSITIVE, ForwardLists
from signfold.operators.validation import SOLUTION
from signfold.plans.scratch import materialize
from signfold.plans.skew import salted_join

DEFAULT_PERMILLES = (250, 500, 900, 990, 999)

# 2^15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15
_SKETCH_MERGE_GROUPS = 1000
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 20_000
# Number of standard deviations covered by a sampled estimate's error bound.
_SIGMAS = 6


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row, ``(n_edges, n_vertices, n_pairs)``, in one scan that shuffles only sketches.

    ``n_edges`` is exact. The counts of distinct vertices and distinct pairs (excluding self-loops)
    are HyperLogLog estimates with a standard error under 1%.
    """
    src, dst = F.col("src"), F.col("dst")
    pair_hash = F.when(src != dst, F.xxhash64(F.least(src, dst), F.greatest(src, dst)))
    vertex_hll = F.hll_union(
        F.hll_sketch_agg(src, _SKETCH_BITS), F.hll_sketch_agg(dst, _SKETCH_BITS)
    )
    # Merge in two stages so that no single task has to fetch a sketch from every input split.
    return (
        clean_edges(edges)
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.count("*").alias("n_edges"),
            vertex_hll.alias("vertices"),
            F.hll_sketch_agg(pair_hash, _SKETCH_BITS).alias("pairs"),
        )
        .agg(
            total("n_edges").alias("n_edges"),
            F.hll_sketch_estimate(F.hll_union_agg("vertices")).alias("n_vertices"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("n_pairs"),
        )
    )


def approx_degree_quantiles(
    edges: DataFrame, permilles: Sequence[int] = DEFAULT_PERMILLES
) -> DataFrame:
    """Estimate degree quantiles as ``(permille, degree)``, using a sketch to avoid a global sort."""
    fractions = [permille / 1000 for permille in permilles]
    return (
        vertex_degrees(edges)
        .agg(
            F.percentile_approx("degree", fractions, _QUANTILE_ACCURACY).alias(
                "degrees"
            )
        )
        .select(F.posexplode("degrees").alias("index", "degree"))
        .select(F.get(F.lit(list(permilles)), "index").alias("permille"), "degree")
    )


def approx_hub_vertices(edges: DataFrame, divisor: int = 200) -> DataFrame:
    """Return ``(id, degree_estimate)`` for vertices with degree at least ``n_edges / divisor``.

    A fixed-size Misra-Gries sketch finds candidates with no false negatives. A second scan counts
    only their edges, so neither pass shuffles a row per vertex. ``divisor`` can be up to 2,500.
    """
    endpoints = edge_endpoints(edges)
    (candidates,) = endpoints.freqItems(["id"], support=1 / (4 * divisor)).first()
    candidate_id = F.when(F.col("id").isin(candidates), F.col("id"))
    counts = endpoints.groupBy(candidate_id.alias("id")).agg(
        F.count("*").alias("degree_estimate")
    )
    # The unpartitioned window holds only one row per candidate, plus one for all other vertices.
    n_edges = half(F.sum("degree_estimate").over(Window.partitionBy()))
    flagged = counts.withColumn("is_hub", F.col("degree_estimate") * divisor >= n_edges)
    return flagged.filter(F.col("is_hub") & F.col("id").isNotNull()).drop("is_hub")


def sampled_signed_costs(
    edges: DataFrame,
    clusterings: DataFrame,
    error: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate signed costs within ``error * n_edges`` as ``(solution, n_edges, cost_estimate)``.

    The sample size depends only on ``error``, so a small graph is used in full, and on a large
    graph only the labels of the sampled endpoints are shuffled.
    """
    if not 0 < error < 1:
        raise ValueError(f"the error must be a share between 0 and 1, got {error}")
    edges = clean_edges(edges).select(*ENDS, "weight")
    n_edges = edges.count()
    sample_size = (_SIGMAS / (2 * error)) ** 2
    sample = materialize(edges.sample(min(1.0, sample_size / max(n_edges, 1)), seed))

    labels = salted_join(
        clusterings, materialize(graph_vertices(sample)), "id", "left_semi"
    )
    names = labeling_names(clusterings, SOLUTION)
    scores = compute_in_batches(
        labels, SOLUTION, lambda batch: batch.edge_scores(sample), names
    )
    edge_count = F.lit(n_edges).cast("bigint")
    estimate = F.col("signed_cost") * safe_ratio(edge_count, F.col("n_edges"))
    return scores.select(
        SOLUTION,
        edge_count.alias("n_edges"),
        F.least(estimate, edge_count).alias("cost_estimate"),
    )


def approx_conflict_triangles(
    edges: DataFrame, error: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row, ``(n_wedges, n_triangles, n_conflicts)``, for the simple graph.

    A conflict is an open wedge: three vertices with exactly two edges between them, which no
    clustering can satisfy. Wedges (two-edge paths) are counted exactly, and triangles are
    estimated to within the relative ``error``.
    """
    if not 0 < error < 1:
        raise ValueError(f"the error must be a share between 0 and 1, got {error}")
    graph = ForwardLists.unsigned(edges)
    estimate = _estimate_triangles(graph, error, seed)
    n_triangles = F.least(F.lit(estimate), F.expr("n_wedges div 3"))
    return (
        graph.degrees()
        .agg(total(pair_count(F.col("degree"))).alias("n_wedges"))
        .withColumn("n_triangles", n_triangles)
        .withColumn("n_conflicts", F.col("n_wedges") - 3 * F.col("n_triangles"))
    )


def _estimate_triangles(graph: ForwardLists, error: float, seed: int) -> int:
    """Estimate the triangle count by sampling edges in proportion to their potential triangles.

    Each sampled edge contributes at most ``stride`` to the estimate, so the variance is at most
    ``stride`` times the true count. The initial stride is derived from an upper bound on that
    count and shrinks until the estimate meets the error bound. A stride of 1 gives an exact count.
    """
    required_samples = (_SIGMAS / error) ** 2
    (upper_bound,) = graph.degrees().agg(total(pair_count(F.col("n_forward")))).first()
    while True:
        stride = max(1.0, upper_bound / (4 * required_samples))
        sample_prob = F.least(F.lit(1.0), (graph.n_forward() - 1) / stride)
        sample = graph.some_sides(hash_uniform(seed, *ENDS) <= sample_prob)
        weighted_count = F.try_divide(
            F.size(graph.apexes(POSITIVE, POSITIVE)), sample_prob
        )
        (estimate,) = sample.agg(total(weighted_count)).first()
        if stride <= max(1.0, estimate / required_samples):
            return math.floor(estimate + 0.5)
        upper_bound = max(estimate, stride)
