"""Correlation clustering of signed graphs on Apache Spark.

The most used functions are exported here. The rest live in `signfold.operators`, `signfold.jobs`,
`signfold.streaming` and `signfold.learning`.
"""

from signfold.operators.bucket import bucket_clustering, multilevel_bucket_clustering
from signfold.operators.costs import agreement_ratio, complete_cost, signed_cost
from signfold.operators.sizes import cluster_count, cluster_sizes, largest_clusters
from signfold.operators.validation import verify_clustering, verify_matching
from signfold.session import build_session
from signfold.sources.parts import compact_parts, merge_parts
from signfold.sources.sinks import write_assignment, write_assignment_single
from signfold.sources.text import (
    MalformedLineError,
    read_assignment,
    read_pairs,
    read_unweighted_edges,
    read_weighted_edges,
)

__all__ = [
    "MalformedLineError",
    "agreement_ratio",
    "bucket_clustering",
    "build_session",
    "cluster_count",
    "cluster_sizes",
    "complete_cost",
    "largest_clusters",
    "merge_parts",
    "multilevel_bucket_clustering",
    "signed_cost",
    "verify_clustering",
    "verify_matching",
]
