"""Approximate queries that trade accuracy for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from signfold.operators import sketches
from signfold.queries.inputs import read_signed_graph, read_social_graph
from signfold.sources.tables import read_table


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the signed graph's distinct vertex and pair counts for job sizing."""
    return sketches.approx_graph_size(read_signed_graph(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of the signed graph's degree distribution to measure skew."""
    return sketches.approx_degree_quantiles(read_signed_graph(spark, data_dir))


def approx_hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub vertices that cause data skew (incident to at least 0.5% of signed edges)."""
    return sketches.approx_hub_vertices(read_signed_graph(spark, data_dir))


def approx_conflict_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the social graph's conflict triangle count (triples no clustering can satisfy)."""
    return sketches.approx_conflict_triangles(read_social_graph(spark, data_dir))


def sampled_signed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each submitted clustering's signed cost to within 1% of the signed edge count."""
    clusterings = read_table(spark, data_dir, "clusterings")
    return sketches.sampled_signed_costs(
        read_signed_graph(spark, data_dir), clusterings
    )
