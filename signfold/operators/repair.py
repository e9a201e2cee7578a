"""Repair results that fail validation, with minimal changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.operators.graph import ENDS, graph_vertices, simple_pairs
from signfold.operators.labelings import compute_in_batches
from signfold.operators.labels import canonicalize_labels
from signfold.operators.packing import maximal_packing
from signfold.operators.validation import (
    SOLUTION,
    duplicate_assignments,
    mark_graph_pairs,
)
from signfold.plans.scratch import materialize


def repair_clusterings(edges: DataFrame, clusterings: DataFrame) -> DataFrame:
    """Repair each solution so that it assigns every graph vertex exactly once.

    Unknown ids are dropped, duplicate vertices keep their smallest label (``deduplicated``), and
    missing vertices are ``added`` as singletons; the rest are ``kept``. Each cluster is then
    relabelled with its smallest vertex id. Returns ``(solution, id, cluster_id, action)``.
    """
    duplicates = duplicate_assignments(clusterings, [SOLUTION]).select(
        SOLUTION, "id", "n"
    )
    action = (
        F.when(F.col("cluster_id").isNull(), "added")
        .when(F.col("n").isNotNull(), "deduplicated")
        .otherwise("kept")
    )
    assignments = (
        compute_in_batches(
            clusterings, SOLUTION, lambda batch: batch.against(graph_vertices(edges))
        )
        .filter("known")
        .join(duplicates, ["id", SOLUTION], "left")
        .select(SOLUTION, "id", "cluster_id", action.alias("action"))
    )
    return canonicalize_labels(materialize(assignments), [SOLUTION])


def repair_matchings(edges: DataFrame, matchings: DataFrame) -> DataFrame:
    """Reduce each solution to a valid matching, returning ``(solution, src, dst)``.

    Duplicates, self-loops and pairs not in the graph are removed first. Any other pair is dropped
    only if it shares a vertex with a retained pair, so a valid matching keeps all its pairs.
    """
    flagged_pairs = mark_graph_pairs(edges, simple_pairs(matchings, [SOLUTION]))
    candidates = flagged_pairs.filter("in_graph").select(SOLUTION, *ENDS)
    return maximal_packing(candidates, [[end, SOLUTION] for end in ENDS])
