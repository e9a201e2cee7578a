"""Queries that train a model and log its ROC AUC on the held-out set."""

from pyspark.sql import DataFrame, SparkSession

from signfold.jobs.clustering import cluster_by_learned_signs
from signfold.learning.edge_signs import predict_edge_signs
from signfold.learning.same_group import predict_same_group
from signfold.plans.scratch import scratch_path
from signfold.queries.inputs import read_signed_graph, read_social_graph
from signfold.sources.tables import read_table


def edge_sign_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive sign for each held-out pair in the signed graph."""
    return predict_edge_signs(read_signed_graph(spark, data_dir)).scores


def same_group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the vertices of each held-out labelled pair share a group."""
    labelled_pairs = read_table(spark, data_dir, "judged_pairs")
    return predict_same_group(read_social_graph(spark, data_dir), labelled_pairs).scores


def learned_sign_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph using edge signs learned from the labelled pairs."""
    edges = read_social_graph(spark, data_dir)
    labelled_pairs = read_table(spark, data_dir, "judged_pairs")
    return cluster_by_learned_signs(
        edges, labelled_pairs, scratch_path(spark, "learned-signs")
    )
