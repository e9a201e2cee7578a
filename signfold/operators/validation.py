"""Validation of clusterings and matchings against a graph.

Each check returns the offending rows, so an empty result means it passed. The verifiers run the
checks in a fixed order and report the name of the first that fails. Rows with a null are skipped.
`verify_clusterings` and `verify_matchings` validate multiple results at once, identified by a
``solution`` column, and read the graph once for all of them.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signfold.operators.graph import (
    ENDS,
    canonical_edges,
    edge_endpoints,
    find_hubs,
    graph_vertices,
    simple_pairs,
)
from signfold.operators.labelings import (
    WideAssignments,
    compute_in_batches,
    labeling_names,
    build_names_df,
)
from signfold.operators.labels import drop_null_labels
from signfold.plans.combine import sum_by_key
from signfold.plans.scratch import materialize_with_metrics

SOLUTION = "solution"

_DEFAULT_SOLUTION = ""


def duplicate_assignments(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, n, n_labels)`` for vertices listed more than once, even with the same label."""
    return (
        drop_null_labels(assignment)
        .groupBy(*by, "id")
        .agg(F.count("*").alias("n"), F.count_distinct("cluster_id").alias("n_labels"))
        .filter(F.col("n") > 1)
    )


def coverage_gaps(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(id, problem)`` for ``missing`` graph vertices and ``unknown`` assigned ids.

    The result includes the ``solution`` column if the assignment has one.
    """
    if SOLUTION not in assignment.columns:
        solutions = WideAssignments.of(
            _with_default_solution(assignment), SOLUTION, [_DEFAULT_SOLUTION]
        )
        return _find_coverage_gaps(edges, solutions).drop(SOLUTION)
    return compute_in_batches(assignment, SOLUTION, partial(_find_coverage_gaps, edges))


def verify_clustering(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return one ``(valid, failed_check, cost)`` row for a clustering. See `verify_clusterings`."""
    return verify_clusterings(
        edges, _with_default_solution(assignment), [_DEFAULT_SOLUTION]
    ).drop(SOLUTION)


def verify_clusterings(
    edges: DataFrame, clusterings: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Check that each clustering assigns every vertex exactly once.

    Runs `duplicate_assignments`, then `coverage_gaps`, and returns
    ``(solution, valid, failed_check, cost)``. ``cost`` is the complete cost, or null for an invalid
    solution, whose labels are never joined to the edges. Pass ``names`` if a solution may be empty.
    """
    return compute_in_batches(
        clusterings, SOLUTION, partial(_verify_batch, edges, clusterings), names
    )


def clustering_leaderboard(edges: DataFrame, clusterings: DataFrame) -> DataFrame:
    """Run `verify_clusterings` and rank valid solutions by cost. Ties share a ``place``."""
    results = verify_clusterings(edges, clusterings)
    return results.withColumn("place", _leaderboard_rank(F.asc_nulls_last("cost")))


def duplicate_matches(matching: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(src, dst, n)`` for pairs listed more than once, in either direction."""
    return _count_pairs(matching, by).filter(F.col("n") > 1)


def foreign_matches(
    edges: DataFrame, matching: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct matched ``(src, dst)`` pairs with no graph edge in either direction."""
    flagged_pairs = mark_graph_pairs(edges, simple_pairs(matching, by, keep_loops=True))
    return flagged_pairs.filter(~F.col("in_graph")).select(*by, *ENDS)


def overmatched_vertices(matching: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree)`` for vertices matched more than once. A self-loop counts twice."""
    degrees = (
        edge_endpoints(matching, by)
        .groupBy(*by, "id")
        .agg(F.count("*").alias("degree"))
    )
    return degrees.filter(F.col("degree") > 1)


def verify_matching(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Return one ``(valid, failed_check, size)`` row for a matching. See `verify_matchings`."""
    return verify_matchings(
        edges, _with_default_solution(matching), [_DEFAULT_SOLUTION]
    ).drop(SOLUTION)


def verify_matchings(
    edges: DataFrame, matchings: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Check that each solution is a valid matching of the graph.

    Returns ``(solution, valid, failed_check, size)``. The checks are `duplicate_matches`,
    `foreign_matches`, then `overmatched_vertices`. Empty and non-maximal matchings are
    valid. ``size`` is null for an invalid matching. Pass ``names`` if a solution may be empty.
    """
    if names is None:
        names_df = matchings.select(SOLUTION)
    else:
        names_df = build_names_df(
            matchings.sparkSession, matchings.schema[SOLUTION], names
        )
    pair_counts = (
        mark_graph_pairs(edges, _count_pairs(matchings, [SOLUTION]))
        .groupBy(SOLUTION)
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("n") > 1).alias("n_repeated"),
            F.count_if(~F.col("in_graph")).alias("n_foreign"),
        )
    )
    overmatched = overmatched_vertices(matchings, [SOLUTION]).select(
        SOLUTION, F.lit(1).alias("n_overmatched")
    )
    failure_conditions = {
        "duplicate_matches": F.col("n_repeated") > 0,
        "foreign_matches": F.col("n_foreign") > 0,
        "overmatched_vertices": F.col("n_overmatched") > 0,
    }
    return _build_validation_results(
        sum_by_key([names_df, pair_counts, overmatched], [SOLUTION]),
        failure_conditions,
        "size",
    )


def matching_leaderboard(edges: DataFrame, matchings: DataFrame) -> DataFrame:
    """Run `verify_matchings` and add ``n_addable`` and ``place`` for each valid solution.

    ``n_addable`` counts the simple graph's edges with both endpoints unmatched, so 0 means maximal.
    Matchings are ranked by descending size, and ties share a rank.
    """
    names = labeling_names(matchings, SOLUTION)
    matched_vertices = edge_endpoints(matchings, [SOLUTION]).withColumn(
        "cluster_id", F.col("id")
    )
    both_unmatched = F.col("src_cluster").isNull() & F.col("dst_cluster").isNull()
    hubs = find_hubs(edges)

    def count_addable(solutions: WideAssignments) -> DataFrame:
        pairs = solutions.on_edges(simple_pairs(edges), hubs)
        return pairs.groupBy(SOLUTION).agg(
            F.count_if(both_unmatched).alias("n_addable")
        )

    addable_counts = compute_in_batches(
        matched_vertices, SOLUTION, count_addable, names
    )
    return (
        verify_matchings(edges, matchings, names)
        .join(addable_counts, SOLUTION, "left")
        .withColumn(
            "n_addable", F.when(F.col("valid"), F.coalesce("n_addable", F.lit(0)))
        )
        .withColumn("place", _leaderboard_rank(F.desc_nulls_last("size")))
    )


def mark_graph_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an ``in_graph`` flag to deduplicated pairs, true if an edge connects their endpoints.

    Uses an outer join because Spark would push a semi or anti join below the deduplication,
    sending every duplicate of a pair to one task.
    """
    graph_pairs = simple_pairs(edges, keep_loops=True).withColumn(
        "in_graph", F.lit(True)
    )
    joined = pairs.join(graph_pairs, list(ENDS), "left")
    return joined.withColumn("in_graph", F.col("in_graph").isNotNull())


def _find_coverage_gaps(edges: DataFrame, solutions: WideAssignments) -> DataFrame:
    problem = F.when(F.col("known"), "missing").otherwise("unknown")
    gaps = solutions.against(graph_vertices(edges)).filter(_is_coverage_gap())
    return gaps.select(SOLUTION, "id", problem.alias("problem"))


def _verify_batch(
    edges: DataFrame, clusterings: DataFrame, solutions: WideAssignments
) -> DataFrame:
    solutions = solutions.materialized()
    names_df = build_names_df(edges.sparkSession, solutions.by, solutions.names)
    assignments = drop_null_labels(clusterings).filter(
        F.col(SOLUTION).isin(list(solutions.names))
    )
    row_counts = assignments.groupBy(SOLUTION).agg(F.count("*").alias("n_rows"))
    coverage = (
        solutions.against(graph_vertices(edges))
        .groupBy(SOLUTION)
        .agg(
            F.count("cluster_id").alias("n_ids"),
            F.count_if(_is_coverage_gap()).alias("n_gaps"),
        )
    )
    has_duplicates = F.col("n_rows") > F.col("n_ids")
    has_gaps = F.col("n_gaps") > 0
    check_counts, metrics = materialize_with_metrics(
        sum_by_key([names_df, row_counts, coverage], [SOLUTION]),
        valid=F.collect_set(F.when(~has_duplicates & ~has_gaps, F.col(SOLUTION))),
    )
    totals = [check_counts.withColumn("cost", F.lit(0).cast("bigint"))]
    if valid_names := sorted(metrics["valid"]):
        scores = solutions.only(valid_names).scores(edges)
        totals.append(scores.select(SOLUTION, F.col("complete_cost").alias("cost")))
    failure_conditions = {
        "duplicate_assignments": has_duplicates,
        "coverage_gaps": has_gaps,
    }
    return _build_validation_results(
        sum_by_key(totals, [SOLUTION]), failure_conditions, "cost"
    )


def _is_coverage_gap() -> Column:
    return F.col("known") != F.col("cluster_id").isNotNull()


def _count_pairs(matching: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        canonical_edges(matching, by).groupBy(*by, *ENDS).agg(F.count("*").alias("n"))
    )


def _with_default_solution(df: DataFrame) -> DataFrame:
    return df.withColumn(SOLUTION, F.lit(_DEFAULT_SOLUTION))


def _build_validation_results(
    totals: DataFrame, failure_conditions: Mapping[str, Column], metric_col: str
) -> DataFrame:
    first_failure = F.coalesce(
        *[F.when(failed, name) for name, failed in failure_conditions.items()]
    )
    is_valid = first_failure.isNull()
    return totals.select(
        SOLUTION,
        is_valid.alias("valid"),
        first_failure.alias("failed_check"),
        F.when(is_valid, F.col(metric_col)).alias(metric_col),
    )


def _leaderboard_rank(order: Column) -> Column:
    """Rank valid solutions. The unpartitioned window holds only one row per solution."""
    return F.when(F.col("valid"), F.rank().over(Window.orderBy(order)))
