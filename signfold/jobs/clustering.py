"""Jobs that cluster a graph and write the results."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from signfold.functions.ranks import (
    DEFAULT_SEED,
    DEFAULT_TRIALS,
    DEFAULT_WIDTH,
    murmur_rank,
)
from signfold.learning.same_group import learn_signs
from signfold.operators.bucket import best_bucket_trial, bucket_clustering
from signfold.operators.costs import agreement_ratio
from signfold.operators.graph import ENDS, graph_vertices
from signfold.operators.pivot import pivot_clustering
from signfold.operators.sizes import cluster_count, cluster_sizes, largest_clusters
from signfold.plans.scratch import materialize
from signfold.sources.filesystem import HadoopPath
from signfold.sources.sinks import (
    check_replaceable,
    write_assignment,
    write_assignment_single,
    write_table,
)
from signfold.sources.text import read_unweighted_edges, read_weighted_edges

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BucketRun:
    """Summary metrics for a bucket clustering run."""

    n_clusters: int
    best_trial: int
    signed_cost: int


def run_bucket_job(
    spark: SparkSession,
    edge_path: str,
    output: str,
    *,
    trials: int = DEFAULT_TRIALS,
    width: float = DEFAULT_WIDTH,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    quarantine: str | None = None,
) -> BucketRun:
    """Cluster weighted edge files by rank buckets and write ``id,cluster_id`` part files."""
    check_replaceable(HadoopPath(spark, output))
    edges = read_weighted_edges(spark, edge_path, strict=strict, quarantine=quarantine)
    best = best_bucket_trial(edges, trials, width, seed, rank=murmur_rank)
    write_assignment(best.assignment, output)
    n_clusters = cluster_count(best.assignment).first().n_clusters
    logger.info("wrote %d clusters to %s", n_clusters, output)
    return BucketRun(n_clusters, best.trial, best.cost)


def run_pivot_job(
    spark: SparkSession,
    edge_path: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    single_file: bool = True,
    strict: bool = False,
    quarantine: str | None = None,
) -> list[Row]:
    """Run pivot clustering on unweighted edge files, write the labels and return `pivot_report`.

    Set ``single_file=False`` to write large results in parallel.
    """
    check_replaceable(HadoopPath(spark, output))
    edges = read_unweighted_edges(
        spark, edge_path, strict=strict, quarantine=quarantine
    )
    assignment = materialize(pivot_clustering(edges, seed))
    write = write_assignment_single if single_file else write_assignment
    write(assignment, output)
    report = pivot_report(edges, assignment).collect()
    for row in report:
        logger.info("%s", row.asDict())
    return report


def pivot_report(edges: DataFrame, assignment: DataFrame, k: int = 10) -> DataFrame:
    """Report the ``k`` largest clusters of a materialized assignment, with run-level metrics.

    Returns:
        ``(place, cluster_id, size, n_vertices, n_edges, n_clusters, quality)``, where ``quality``
        is the fraction of edges that agree with the assignment.
    """
    cluster_stats = cluster_sizes(assignment).agg(
        F.struct(F.sum("size").alias("n_vertices"), F.count("*").alias("n_clusters"))
    )
    agreement = agreement_ratio(edges, assignment).select(F.struct("n_edges", "ratio"))
    top_k = largest_clusters(assignment, k)
    return top_k.withColumns(
        {"shape": cluster_stats.scalar(), "fit": agreement.scalar()}
    ).select(
        "place",
        "cluster_id",
        "size",
        "shape.n_vertices",
        "fit.n_edges",
        "shape.n_clusters",
        F.col("fit.ratio").alias("quality"),
    )


def cluster_by_learned_signs(
    edges: DataFrame, annotations: DataFrame, signs_path: str, trials: int = 1
) -> DataFrame:
    """Cluster an unweighted graph using edge signs learned from annotated pairs.

    The signs are saved as a Parquet table at ``signs_path``. Returns ``(id, cluster_id)`` from the
    best of ``trials`` undirected bucket sweeps.
    """
    signs = write_table(learn_signs(edges, annotations), signs_path)
    signed_edges = signs.select(*ENDS, F.col("sign").alias("weight"))
    return bucket_clustering(
        signed_edges, trials, vertices=graph_vertices(edges), directed=False
    )
