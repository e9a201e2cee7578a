"""Queries that validate, rank and repair submitted clusterings and matchings of the social graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.operators import repair, validation
from signfold.operators.validation import SOLUTION
from signfold.plans.combine import union_all
from signfold.queries import sql
from signfold.queries.inputs import read_social_graph
from signfold.sources.tables import read_table

_CLUSTERING_NAMES = "(SELECT DISTINCT solution FROM clusterings)"
_MATCHING_NAMES = "(SELECT DISTINCT solution FROM matchings)"
_MATCHED = """(
    SELECT solution, least(src, dst) AS src, greatest(src, dst) AS dst FROM matchings
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""


def duplicate_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices assigned more than once within a submitted clustering."""
    return validation.duplicate_assignments(
        read_table(spark, data_dir, "clusterings"), [SOLUTION]
    )


DUPLICATE_ASSIGNMENTS_SQL = f"""
SELECT solution, id, count(*) AS n, count(DISTINCT cluster_id) AS n_labels
FROM {sql.NON_NULL_LABELS} GROUP BY ALL HAVING n > 1"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and unknown vertices in each submitted clustering."""
    clusterings = read_table(spark, data_dir, "clusterings")
    return validation.coverage_gaps(read_social_graph(spark, data_dir), clusterings)


COVERAGE_GAPS_SQL = f"""
WITH wanted AS (SELECT solution, id FROM {_CLUSTERING_NAMES}, {sql.vertices(sql.SOCIAL_GRAPH)}),
given AS (SELECT solution, id FROM {sql.NON_NULL_LABELS})
SELECT *, 'missing' AS problem FROM (FROM wanted EXCEPT FROM given)
UNION ALL SELECT *, 'unknown' FROM (FROM given EXCEPT FROM wanted)"""


def verify_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current and candidate clusterings as stored, without deduplicating labels."""
    table_names = ["cluster_labels", "candidate_labels"]
    raw_labels = union_all(
        read_table(spark, data_dir, name).withColumn("solution", F.lit(name))
        for name in table_names
    )
    return validation.verify_clusterings(
        read_social_graph(spark, data_dir), raw_labels, table_names
    )


_STORED = """(
    FROM (SELECT 'cluster_labels' AS solution, * FROM cluster_labels
          UNION ALL SELECT 'candidate_labels', * FROM candidate_labels)
    WHERE id IS NOT NULL AND cluster_id IS NOT NULL)"""
_STORED_NAMES = "(SELECT unnest(['cluster_labels', 'candidate_labels']) AS solution)"

VERIFY_CLUSTERING_SQL = f"""
SELECT solution, valid, failed_check, cost
FROM {sql.clustering_validation(sql.SOCIAL_GRAPH, _STORED, _STORED_NAMES)}"""


def clustering_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted clustering and rank the valid ones by complete cost."""
    clusterings = read_table(spark, data_dir, "clusterings")
    return validation.clustering_leaderboard(
        read_social_graph(spark, data_dir), clusterings
    )


CLUSTERING_LEADERBOARD_SQL = f"""
SELECT *, if(valid, rank() OVER (PARTITION BY valid ORDER BY cost), NULL)::INT AS place
FROM {sql.clustering_validation(sql.SOCIAL_GRAPH, sql.NON_NULL_LABELS, _CLUSTERING_NAMES)}"""


def repair_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each submitted clustering and relabel its clusters by their minimum vertex id."""
    clusterings = read_table(spark, data_dir, "clusterings")
    return repair.repair_clusterings(read_social_graph(spark, data_dir), clusterings)


REPAIR_CLUSTERINGS_SQL = f"""
WITH chosen AS (
    SELECT solution, id, min(cluster_id) AS label, count(cluster_id) AS n
    FROM (FROM {_CLUSTERING_NAMES}, {sql.vertices(sql.SOCIAL_GRAPH)})
    LEFT JOIN {sql.NON_NULL_LABELS} USING (solution, id) GROUP BY ALL)
SELECT solution, id, if(n = 0, id, min(id) OVER (PARTITION BY solution, label)) AS cluster_id,
       CASE n WHEN 0 THEN 'added' WHEN 1 THEN 'kept' ELSE 'deduplicated' END AS action
FROM chosen"""


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pairs in each submitted matching."""
    return validation.duplicate_matches(
        read_table(spark, data_dir, "matchings"), [SOLUTION]
    )


DUPLICATE_MATCHES_SQL = f"""
SELECT solution, src, dst, count(*) AS n FROM {_MATCHED} GROUP BY ALL HAVING n > 1"""


def foreign_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched pairs that are not edges of the graph."""
    matchings = read_table(spark, data_dir, "matchings")
    return validation.foreign_matches(
        read_social_graph(spark, data_dir), matchings, [SOLUTION]
    )


FOREIGN_MATCHES_SQL = f"""
SELECT DISTINCT solution, m.src, m.dst FROM {_MATCHED} m
ANTI JOIN {sql.SOCIAL_GRAPH} e ON least(e.src, e.dst) = m.src AND greatest(e.src, e.dst) = m.dst"""


def overmatched_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices that appear more than once within a submitted matching."""
    return validation.overmatched_vertices(
        read_table(spark, data_dir, "matchings"), [SOLUTION]
    )


_MATCHED_ENDS = f"(SELECT solution, unnest([src, dst]) AS id FROM {_MATCHED})"

OVERMATCHED_VERTICES_SQL = f"""
SELECT solution, id, count(*) AS degree FROM {_MATCHED_ENDS} GROUP BY ALL HAVING degree > 1"""


def verify_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted matching and report its size if it is valid."""
    matchings = read_table(spark, data_dir, "matchings")
    return validation.verify_matchings(read_social_graph(spark, data_dir), matchings)


VERIFY_MATCHING_SQL = f"""
SELECT solution, valid, failed_check, size
FROM {sql.matching_validation(sql.SOCIAL_GRAPH, _MATCHED, _MATCHING_NAMES)}"""


def matching_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted matchings, rank the valid ones by size and count their addable edges."""
    matchings = read_table(spark, data_dir, "matchings")
    return validation.matching_leaderboard(
        read_social_graph(spark, data_dir), matchings
    )


MATCHING_LEADERBOARD_SQL = f"""
WITH free AS (
    SELECT p.solution, count(*) AS n FROM (FROM {_MATCHING_NAMES}, {sql.SOCIAL_PAIRS}) p
    ANTI JOIN {_MATCHED_ENDS} a ON a.solution = p.solution AND a.id = src
    ANTI JOIN {_MATCHED_ENDS} b ON b.solution = p.solution AND b.id = dst GROUP BY ALL)
SELECT solution, valid, failed_check, size, if(valid, coalesce(n, 0), NULL) AS n_addable,
       if(valid, rank() OVER (PARTITION BY valid ORDER BY size DESC), NULL)::INT AS place
FROM ({VERIFY_MATCHING_SQL}) LEFT JOIN free USING (solution)"""


def repair_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each submitted matching to a maximal valid subset of its pairs."""
    matchings = read_table(spark, data_dir, "matchings")
    return repair.repair_matchings(read_social_graph(spark, data_dir), matchings)
