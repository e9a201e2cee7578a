"""Ingest edge files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.operators.graph import ENDS, sign_counts
from signfold.plans.combine import sum_by_key
from signfold.sources.lines import decode_path
from signfold.sources.tables import EDGE_SCHEMA, PAIR_SCHEMA
from signfold.sources.text import is_malformed, parse_lines
from signfold.streaming.job import StreamJob


class EdgeFileIngest(StreamJob):
    """Parses a stream of ``src,dst[,weight]`` text files.

    Attributes:
        edges: Parsed edges, one row per valid line.
        quarantine: Malformed lines, with their file name and parse error.
        counts: The job's result, ``(src, dst, n_pos, n_neg)`` per directed pair.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = self._table("edges", EDGE_SCHEMA)
        self.quarantine = self._table(
            "quarantine", "file_name string, line string, problem string"
        )
        self.counts = self._table(
            "counts", f"{PAIR_SCHEMA}, n_pos bigint, n_neg bigint", key=ENDS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            decode_path(F.col("_metadata.file_path")).alias("file_name"), "line"
        )
        error_context = {
            name: F.when(is_malformed(), F.col(name)) for name in lines.columns
        }
        return parse_lines(lines, weighted=True).withColumns(error_context)

    def commit(self, batch: DataFrame, version: int) -> None:
        edges = batch.filter(F.col("problem").isNull())
        self.edges.append(edges, version=version)
        self.quarantine.append(batch.filter(is_malformed()), version=version)

        batch_counts = edges.groupBy(*ENDS).agg(*sign_counts())
        previous_counts = self.counts.read(
            before=version, matching=batch_counts.select(*ENDS)
        )
        self.counts.upsert(
            sum_by_key([previous_counts, batch_counts], ENDS), version=version
        )

    def result(self) -> DataFrame:
        return self.counts.read()
