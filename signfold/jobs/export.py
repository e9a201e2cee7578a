"""Jobs that export an edge table as vertex pair files for other tools."""

import logging

from pyspark.sql import DataFrame

from signfold.operators.graph import simple_pairs
from signfold.operators.packing import maximal_matching
from signfold.operators.validation import verify_matching
from signfold.sources.filesystem import HadoopPath
from signfold.sources.sinks import write_pairs
from signfold.sources.text import read_pairs

logger = logging.getLogger(__name__)


def export_simple_graph(edges: DataFrame, output: str) -> None:
    """Write deduplicated edges without self-loops, so that the complete cost is an exact count."""
    write_pairs(simple_pairs(edges), output)


def export_maximal_matching(edges: DataFrame, output: str) -> DataFrame:
    """Write a maximal matching as ``a,b`` lines, then read it back, verify it and return it."""
    spark = edges.sparkSession
    write_pairs(maximal_matching(edges), output)
    written_pairs = read_pairs(spark, HadoopPath(spark, output).literal, strict=True)
    report = verify_matching(edges, written_pairs).first()
    if not report.valid:
        raise RuntimeError(
            f"the matching in {output} fails the check {report.failed_check}"
        )
    logger.info("wrote a matching of %d pairs to %s", report.size, output)
    return written_pairs
