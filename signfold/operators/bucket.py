"""Clustering by greedy merges in rank-bucket order.

A single sweep is a heuristic with no approximation guarantee. These functions try several seeds
and keep the lowest-cost result, compare bucket widths, or repeat the sweep on the contracted graph.
"""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signfold.functions.counts import total
from signfold.functions.ranks import (
    DEFAULT_SEED,
    DEFAULT_TRIALS,
    DEFAULT_WIDTH,
    RankFunction,
    bucket_count,
    rank_bucket,
    md5_rank,
    trial_seeds,
)
from signfold.operators.costs import complete_disagreements
from signfold.operators.graph import (
    ENDS,
    symmetrize_edges,
    find_hubs,
    graph_vertices,
    sign_counts,
    clean_edges,
    vertex_occurrences,
    drop_self_loops,
)
from signfold.operators.labels import label_edges, same_cluster
from signfold.operators.merges import compose_levels
from signfold.operators.sweep import BucketSweeper, edge_votes
from signfold.plans.scratch import materialize, materialize_with_metrics, release
from signfold.plans.skew import HotKeys

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BestTrial:
    """The zero-based index, cost and assignment of the lowest-cost trial."""

    trial: int
    cost: int
    assignment: DataFrame


def bucket_clustering(
    edges: DataFrame,
    trials: int = DEFAULT_TRIALS,
    width: float = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
    *,
    vertices: DataFrame | None = None,
    rank: RankFunction = md5_rank,
    directed: bool = True,
) -> DataFrame:
    """Return ``(id, cluster_id)`` from the sweep with the lowest signed cost (earliest on ties).

    Each cluster label is a vertex id, but that vertex is not necessarily in the cluster.

    Args:
        trials: Number of sweeps to run. Trial ``t`` ranks the vertices with ``seed + t``.
        width: Fraction of the rank range per bucket. Narrower buckets require more steps.
        vertices: Additional vertices. Isolated vertices become singleton clusters.
        rank: Hash function used to rank the vertices.
        directed: If false, an edge votes at both endpoints instead of only at its source.
    """
    sweeper = _trials(edges, trials, width, seed, vertices, rank, directed)
    if trials == 1:
        return sweeper.finish().pick(0)
    return _select_best_trial(sweeper, edges, directed).assignment


def best_bucket_trial(
    edges: DataFrame,
    trials: int = DEFAULT_TRIALS,
    width: float = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
    *,
    vertices: DataFrame | None = None,
    rank: RankFunction = md5_rank,
) -> BestTrial:
    """Like `bucket_clustering`, but also return the best trial's index and signed cost."""
    return _select_best_trial(
        _trials(edges, trials, width, seed, vertices, rank), edges
    )


def bucket_trials(
    edges: DataFrame,
    trials: int = DEFAULT_TRIALS,
    width: float = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
    *,
    vertices: DataFrame | None = None,
    rank: RankFunction = md5_rank,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Return ``(trial, id, cluster_id)`` for every sweep of `bucket_clustering`.

    ``ranks``, a table of ``(id, bucket)`` with zero-based buckets, overrides the seeded buckets and
    produces a single trial. A vertex missing from it can be a merge target but never starts a merge.
    """
    if ranks is None:
        return _trials(edges, trials, width, seed, vertices, rank).finish().stacked()
    buckets = materialize(ranks.groupBy("id").agg(F.min("bucket").alias("bucket")))
    (max_bucket,) = buckets.agg(F.greatest(F.max("bucket"), F.lit(0))).first()
    votes = edge_votes(edges)
    all_vertices = vertex_occurrences(edges, vertices)
    results = BucketSweeper(
        votes,
        all_vertices,
        [F.col("bucket")],
        max_bucket + 1,
        find_hubs(edges),
        buckets,
    ).finish()
    release(buckets)
    return results.stacked()


def bucket_trial_scores(
    edges: DataFrame,
    trials: int = DEFAULT_TRIALS,
    width: float = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every trial by signed and complete cost, which may favour different trials.

    Returns:
        ``(trial, n_clusters, max_size, signed_cost, complete_cost, best_signed, best_complete)``.
        Each flag marks the earliest trial that minimizes the corresponding cost.
    """

    def is_best(cost_col: str) -> Column:
        # The unpartitioned window holds only one row per trial.
        return F.row_number().over(Window.orderBy(cost_col, "trial")) == 1

    return (
        _score_trials(_trials(edges, trials, width, seed), edges)
        .select("trial", "n_clusters", "max_size", "signed_cost", "complete_cost")
        .withColumn("best_signed", is_best("signed_cost"))
        .withColumn("best_complete", is_best("complete_cost"))
    )


def bucket_width_sweep(
    edges: DataFrame, widths: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sweep once per width on the same ranks; return ``(n_buckets, n_clusters, max_size, cost)``."""
    if not widths:
        raise ValueError("at least one bucket width is needed")
    counts = [bucket_count(width) for width in widths]
    rank = md5_rank(F.col("id"), seed)
    # Start shorter sweeps later to avoid carrying their labels through the longer sweeps' steps.
    buckets = [
        rank_bucket(rank, width) + max(counts) - bucket_count(width) for width in widths
    ]
    votes, hubs = edge_votes(edges), find_hubs(edges)
    sweeper = BucketSweeper(
        votes, vertex_occurrences(edges), buckets, max(counts), hubs
    )
    return _score_trials(sweeper, edges).select(
        F.get(F.lit(counts), "trial").alias("n_buckets"),
        "n_clusters",
        "max_size",
        F.col("signed_cost").alias("cost"),
    )


def multilevel_bucket_clustering(
    edges: DataFrame,
    width: float = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
    min_saving_percent: float = 1,
) -> DataFrame:
    """Return ``(id, cluster_id)`` by repeatedly sweeping the graph and contracting its clusters.

    Level ``k`` uses ``seed + k``. Iteration stops at the first level that does not reduce the
    signed cost by more than ``min_saving_percent``, and that level is discarded. Each level
    processes only the contracted graph; final labels are propagated to vertices once, at the end.
    """
    if min_saving_percent < 0:
        raise ValueError(
            f"the required saving cannot be negative, got {min_saving_percent}"
        )
    n_buckets = bucket_count(width)

    # The signed cost is the number of negative edges plus the net sign of the cut edges.
    net_cut = total(F.when(F.col("src") != F.col("dst"), F.col("net")))
    edge_counts = clean_edges(edges).groupBy(*ENDS).agg(*sign_counts())
    graph, metrics = materialize_with_metrics(
        edge_counts.select(
            *ENDS, "n_neg", (F.col("n_pos") - F.col("n_neg")).alias("net")
        ),
        n_negative=total("n_neg"),
        net_cut=net_cut,
    )
    n_negative = metrics["n_negative"]
    cost = n_negative + metrics["net_cut"]

    levels = []
    for level in itertools.count():
        votes = drop_self_loops(graph).select(*ENDS, "net")
        hubs = find_hubs(graph)
        bucket = rank_bucket(md5_rank(F.col("id"), seed + level), width)
        labels = (
            BucketSweeper(votes, vertex_occurrences(votes), [bucket], n_buckets, hubs)
            .finish()
            .pick(0)
        )
        contracted, metrics = materialize_with_metrics(
            _inter_cluster_votes(votes, labels, hubs), net_cut=net_cut
        )
        release(graph)
        graph = contracted
        new_cost = n_negative + metrics["net_cut"]
        logger.info(
            "level %d takes the signed cost from %d to %d", level, cost, new_cost
        )
        if 100 * (cost - new_cost) <= min_saving_percent * cost:
            break
        levels.append(labels)
        cost = new_cost
    release(graph)
    return compose_levels(graph_vertices(edges), levels)


def _trials(
    edges: DataFrame,
    trials: int,
    width: float,
    seed: int,
    vertices: DataFrame | None = None,
    rank: RankFunction = md5_rank,
    directed: bool = True,
) -> BucketSweeper:
    buckets = [
        rank_bucket(rank(F.col("id"), s), width) for s in trial_seeds(seed, trials)
    ]
    votes = edge_votes(edges if directed else symmetrize_edges(clean_edges(edges)))
    all_vertices = vertex_occurrences(edges, vertices)
    return BucketSweeper(
        votes, all_vertices, buckets, bucket_count(width), find_hubs(edges)
    )


def _select_best_trial(
    sweeper: BucketSweeper, edges: DataFrame, directed: bool = True
) -> BestTrial:
    """Return the trial with the lowest signed cost (negative edge count + net sign of cut edges)."""
    src, dst = F.col("src"), F.col("dst")
    results = sweeper.run()
    # An undirected edge votes at both endpoints but must be counted only once.
    net_cuts, _ = sweeper.cuts(
        (src != dst if directed else src < dst) & (F.col("net") != 0)
    )
    sweeper.release()
    trial = net_cuts.index(min(net_cuts))
    cost = net_cuts[trial] + edge_votes(edges).filter("net < 0").count()
    logger.info("trial %d wins with signed cost %d", trial, cost)
    return BestTrial(trial, cost, results.pick(trial))


def _score_trials(sweeper: BucketSweeper, edges: DataFrame) -> DataFrame:
    """Return `WideAssignments.shapes` and both costs per trial, reusing the sweeper's votes."""
    results = sweeper.run()
    net_cuts, n_cut = sweeper.cuts(F.col("src") != F.col("dst"))
    sweeper.release()
    n_positive, n_negative = clean_edges(edges).agg(*sign_counts()).first()
    n_edges = n_positive + n_negative

    def get_trial_value(values: list[int]) -> Column:
        return F.get(F.lit(values), "trial").cast("bigint")

    counts = {
        "n_edges": F.lit(n_edges).cast("bigint"),
        "n_inside": n_edges - get_trial_value(n_cut),
        "signed_cost": n_negative + get_trial_value(net_cuts),
    }
    return (
        results.shapes()
        .withColumns(counts)
        .withColumn("complete_cost", complete_disagreements())
    )


def _inter_cluster_votes(
    votes: DataFrame, labels: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Sum the net votes for each ordered pair of distinct clusters."""
    return (
        label_edges(votes, labels, keep_unlabelled=True, hubs=hubs)
        .filter(~same_cluster())
        .groupBy(F.col("src_cluster").alias("src"), F.col("dst_cluster").alias("dst"))
        .agg(F.sum("net").alias("net"))
    )
