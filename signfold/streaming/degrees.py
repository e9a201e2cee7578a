"""Compute signed vertex degrees over a stream of edges."""

from pyspark.sql import DataFrame, SparkSession

from signfold.operators.graph import edge_endpoints, sign_counts, clean_edges
from signfold.streaming.job import StreamJob


class VertexDegreeStream(StreamJob):
    """Maintains ``(id, positive_degree, negative_degree)``. Duplicates count; a self-loop adds 2.

    Running counts are kept in Spark's state store, and each batch upserts only the changed rows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.degrees = self._table(
            "degrees",
            "id bigint, positive_degree bigint, negative_degree bigint",
            key=["id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        counts = (
            edge_endpoints(clean_edges(stream), ["weight"])
            .groupBy("id")
            .agg(*sign_counts())
        )
        return counts.toDF("id", "positive_degree", "negative_degree")

    def commit(self, batch: DataFrame, version: int) -> None:
        self.degrees.upsert(batch, version=version)

    def result(self) -> DataFrame:
        return self.degrees.read()
