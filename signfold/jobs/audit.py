"""Audit edge files for malformed lines before starting a long-running job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.plans.scratch import materialize
from signfold.sources.lines import add_line_numbers, read_lines
from signfold.sources.sinks import write_table
from signfold.sources.text import BAD_IDS, BAD_WEIGHT, BLANK, is_malformed, parse_lines


def audit_edge_files(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Run `audit_edge_lines` on the text files at ``path``."""
    return audit_edge_lines(add_line_numbers(read_lines(spark, path)), quarantine_path)


def audit_edge_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate ``(file_name, line_no, line)`` rows using the weighted edge reader's rules.

    Malformed lines are written to ``quarantine_path`` with their file, line number and ``problem``.

    Returns:
        One row per ``file_name`` with ``n_lines``, its breakdown into ``n_blank``, ``n_bad_ids``,
        ``n_bad_weight`` and ``n_edges``, and ``first_bad_line`` (null if no line is malformed).
    """
    problem = F.col("problem")
    malformed_line = F.when(is_malformed(), F.col("line")).alias("line")
    parsed = parse_lines(lines, weighted=True)
    audited_lines = materialize(
        parsed.select("file_name", "line_no", malformed_line, problem)
    )
    write_table(audited_lines.filter(is_malformed()), quarantine_path)
    return audited_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(problem == BLANK).alias("n_blank"),
        F.count_if(problem == BAD_IDS).alias("n_bad_ids"),
        F.count_if(problem == BAD_WEIGHT).alias("n_bad_weight"),
        F.count_if(problem.isNull()).alias("n_edges"),
        F.min(F.when(is_malformed(), F.col("line_no"))).alias("first_bad_line"),
    )
