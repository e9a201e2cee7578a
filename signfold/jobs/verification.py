"""Jobs that validate solution files against a graph's edge files.

Solutions are passed as ``{name: path}``, where each path is a file or an output directory. The
graph is read once for all solutions. ``strict`` and ``quarantine`` apply only to the edge files.
A solution with a malformed line is always invalid, with ``failed_check`` set to ``malformed``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.operators.validation import SOLUTION, verify_clusterings, verify_matchings
from signfold.plans.scratch import materialize_with_metrics
from signfold.sources.text import BAD_IDS, parse_lines, read_pairs, read_solution_lines

MALFORMED = "malformed"


def verify_clustering_files(
    spark: SparkSession,
    graph_path: str,
    solution_paths: Mapping[str, str],
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Validate ``vertex,cluster`` files and return ``(solution, valid, failed_check, cost)``."""
    graph = read_pairs(spark, graph_path, strict=strict, quarantine=quarantine)
    entries, malformed_names = _read_entries(spark, solution_paths)
    clusterings = entries.toDF(SOLUTION, "id", "cluster_id")
    return _mark_malformed_invalid(
        verify_clusterings(graph, clusterings, list(solution_paths)),
        malformed_names,
        "cost",
    )


def verify_matching_files(
    spark: SparkSession,
    graph_path: str,
    solution_paths: Mapping[str, str],
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Validate ``a,b`` matching files and return ``(solution, valid, failed_check, size)``."""
    graph = read_pairs(spark, graph_path, strict=strict, quarantine=quarantine)
    entries, malformed_names = _read_entries(spark, solution_paths)
    return _mark_malformed_invalid(
        verify_matchings(graph, entries, list(solution_paths)), malformed_names, "size"
    )


def _read_entries(
    spark: SparkSession, solution_paths: Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    """Return valid ``(solution, src, dst)`` rows and the names of malformed solutions."""
    parsed = parse_lines(read_solution_lines(spark, solution_paths), weighted=False)
    entries, metrics = materialize_with_metrics(
        parsed.select(SOLUTION, "src", "dst", "problem"),
        malformed=F.collect_set(F.when(F.col("problem") == BAD_IDS, F.col(SOLUTION))),
    )
    return entries.filter(F.col("problem").isNull()).drop("problem"), list(
        metrics["malformed"]
    )


def _mark_malformed_invalid(
    report: DataFrame, malformed_names: list[str], metric_col: str
) -> DataFrame:
    is_well_formed = ~F.col(SOLUTION).isin(malformed_names)
    return report.withColumns(
        {
            "valid": is_well_formed & F.col("valid"),
            "failed_check": F.when(is_well_formed, F.col("failed_check")).otherwise(
                MALFORMED
            ),
            metric_col: F.when(is_well_formed, F.col(metric_col)),
        }
    )
