"""Read headerless, comma-separated edge, matching and assignment files into typed DataFrames.

All readers skip blank lines, accept padded fields and CRLF endings, ignore extra fields, and keep
duplicates and self-loops. Parsed rows are materialized to a scratch table to avoid reparsing.

Two shared options control how malformed lines are handled. With ``strict``, any malformed line
fails the run. Otherwise their count is logged. If ``quarantine`` is set, they are written to that
directory as a Parquet table of ``file_name``, ``line`` and ``problem``.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.functions.fields import is_blank, parse_id, parse_weight, split_fields
from signfold.functions.signs import DEFAULT_WEIGHT
from signfold.operators.graph import canonical_edges
from signfold.plans.combine import union_all
from signfold.plans.scratch import materialize_with_metrics
from signfold.sources.filesystem import HadoopPath
from signfold.sources.lines import read_lines, read_part_lines
from signfold.sources.sinks import write_table

logger = logging.getLogger(__name__)

BLANK = "blank"
BAD_IDS = "bad_ids"
BAD_WEIGHT = "bad_weight"


class MalformedLineError(ValueError):
    """Raised when a reader encounters a malformed line in strict mode."""


def read_weighted_edges(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read ``src,dst[,weight]`` lines as ``(src, dst, weight)``. The weight defaults to 1."""
    parsed = parse_lines(read_lines(spark, path), weighted=True)
    return _filter_valid_rows(parsed, ["src", "dst", "weight"], strict, quarantine)


def read_unweighted_edges(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read ``src,dst`` lines as ``(src, dst, weight)`` with weight 1, ignoring extra fields."""
    parsed = parse_lines(read_lines(spark, path), weighted=False)
    edges = _filter_valid_rows(parsed, ["src", "dst"], strict, quarantine)
    return edges.withColumn("weight", F.lit(DEFAULT_WEIGHT))


def read_pairs(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a graph or a matching as undirected ``(src, dst)`` pairs with ``src <= dst``."""
    return canonical_edges(
        read_unweighted_edges(spark, path, strict=strict, quarantine=quarantine)
    )


def read_assignment(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read ``vertex,cluster`` lines from a file or output directory as ``(id, cluster_id)``."""
    assignments = read_assignments(
        spark, {path: path}, strict=strict, quarantine=quarantine
    )
    return assignments.drop("solution")


def read_assignments(
    spark: SparkSession,
    paths: Mapping[str, str],
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read assignments from a ``{name: path}`` mapping as ``(solution, id, cluster_id)``."""
    parsed = parse_lines(read_solution_lines(spark, paths), weighted=False)
    valid_rows = _filter_valid_rows(
        parsed, ["solution", "src", "dst"], strict, quarantine
    )
    return valid_rows.toDF("solution", "id", "cluster_id")


def read_solution_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read result files from a ``{name: path}`` mapping as ``(solution, file_name, line)``.

    For directories, only part files are read. Any other path is treated as a file or glob pattern.
    """
    folders = {
        name: path
        for name, path in paths.items()
        if HadoopPath(spark, path).is_folder()
    }
    line_dfs = [
        read_lines(spark, path).withColumn("solution", F.lit(name))
        for name, path in paths.items()
        if name not in folders
    ]
    if folders or not line_dfs:
        line_dfs.append(
            read_part_lines(spark, folders).withColumnRenamed("folder", "solution")
        )
    return union_all(line_dfs).select("solution", "file_name", "line")


def parse_lines(lines: DataFrame, *, weighted: bool) -> DataFrame:
    """Parse ``line`` in a batch or stream, adding ``src``, ``dst``, ``weight`` and ``problem``.

    ``problem`` is the first of `BLANK`, `BAD_IDS` and `BAD_WEIGHT` that applies, or null for a
    valid line. The third field is ignored unless ``weighted`` is set.
    """
    fields = F.col("fields")
    parse_error = (
        F.when(is_blank(F.col("line")), BLANK)
        .when(F.col("src").isNull() | F.col("dst").isNull(), BAD_IDS)
        .when(F.col("weight").isNull(), BAD_WEIGHT)
    )
    parsed_columns = {
        "src": parse_id(F.get(fields, 0)),
        "dst": parse_id(F.get(fields, 1)),
        "weight": parse_weight(F.get(fields, 2)) if weighted else F.lit(DEFAULT_WEIGHT),
    }
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumns(parsed_columns)
        .withColumn("problem", parse_error)
        .drop("fields")
    )


def is_malformed() -> Column:
    """Return a predicate matching non-blank lines that `parse_lines` failed to parse."""
    return F.col("problem").isin(BAD_IDS, BAD_WEIGHT)


def _filter_valid_rows(
    parsed: DataFrame, columns: list[str], strict: bool, quarantine: str | None
) -> DataFrame:
    error_context = [
        F.when(is_malformed(), F.col(name)).alias(name)
        for name in ("file_name", "line")
    ]
    materialized, metrics = materialize_with_metrics(
        parsed.select(*columns, *error_context, "problem"),
        n_malformed=F.count_if(is_malformed()),
    )
    malformed = materialized.filter(is_malformed()).drop("src", "dst", "weight")
    if quarantine is not None:
        write_table(malformed, quarantine)
    if n_malformed := metrics["n_malformed"]:
        if strict:
            example = malformed.first()
            raise MalformedLineError(
                f"{n_malformed} malformed line(s), such as {example.line!r} in {example.file_name}"
            )
        logger.warning("set aside %d malformed line(s)", n_malformed)
    return materialized.filter(F.col("problem").isNull()).select(*columns)
