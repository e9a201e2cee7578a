"""Learn from annotated pairs which vertices of an unweighted graph belong to the same group.

Annotations are ``(src, dst, same_group)`` rows. Each pair is labeled by majority vote. Rows with
nulls, self-loops and tied pairs are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.learning.classifier import Prediction, fit, is_held_out, predict_held_out
from signfold.operators.graph import (
    ENDS,
    majority_signed_pairs,
    graph_vertices,
    join_endpoints,
    simple_pairs,
    clean_edges,
)
from signfold.operators.triangles import POSITIVE, UNSIGNED, ForwardLists
from signfold.plans.scratch import materialize


def predict_same_group(edges: DataFrame, annotations: DataFrame) -> Prediction:
    """Score the held-out labeled pairs as ``(src, dst, p_same)`` with a model trained on the rest.

    A pair is scored even if it or an endpoint is missing from the graph. Features depend only on
    edges incident to the endpoints, so all other edges are filtered out before counting triangles.
    """
    labels = materialize(_majority_labels(annotations))
    labeled_vertices = materialize(
        graph_vertices(labels).withColumn("judged", F.lit(True))
    )
    incident_edges = join_endpoints(
        clean_edges(edges).select(*ENDS), labeled_vertices
    ).filter("src_judged OR dst_judged")
    examples = materialize(
        _build_examples(incident_edges, labels).filter(F.col("label").isNotNull())
    )
    return predict_held_out(examples, list(_features()), "p_same")


def learn_signs(edges: DataFrame, annotations: DataFrame) -> DataFrame:
    """Predict ``(src, dst, p_same, sign)`` for each edge of the simple graph.

    The sign is 1 if ``p_same >= 0.5`` and -1 otherwise. Held-out labels are dropped before feature
    extraction and training.
    """
    examples = materialize(
        _build_examples(edges, _majority_labels(annotations).filter(~is_held_out()))
    )
    model = fit(examples, list(_features()))
    sign = F.when(F.col("p_same") >= 0.5, 1).otherwise(-1).cast("tinyint")
    return (
        examples.filter(F.col("is_edge") == 1)
        .select(*ENDS, model.probability().alias("p_same"))
        .withColumn("sign", sign)
    )


def _majority_labels(annotations: DataFrame) -> DataFrame:
    votes = annotations.filter(F.col("same_group").isNotNull()).select(
        *ENDS, F.when(F.col("same_group"), 1).otherwise(-1).alias("weight")
    )
    return majority_signed_pairs(votes).select(
        *ENDS, (F.col("sign") == POSITIVE).alias("label")
    )


def _build_examples(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute features for every edge and labeled pair. Unlabeled edges have a null ``label``."""
    edge_pairs = simple_pairs(edges).withColumn("sign", F.lit(POSITIVE))
    pairs = materialize(
        edge_pairs.join(labels, list(ENDS), "full").fillna({"sign": UNSIGNED})
    )
    graph = ForwardLists(pairs, (POSITIVE, UNSIGNED))
    neighbor_stats = graph.common_neighbors().join(pairs.drop("sign"), list(ENDS))
    features = _features()
    return neighbor_stats.withColumns(features).select(*ENDS, "label", *features)


def _features() -> dict[str, Column]:
    min_degree = F.least("low_pos", "high_pos")
    max_degree = F.greatest("low_pos", "high_pos")
    n_common_neighbors = F.col("n_friends")
    return {
        "is_edge": (F.col("sign") == POSITIVE).cast("double"),
        "common_neighbors": F.log1p(n_common_neighbors),
        "has_common_neighbor": F.signum(n_common_neighbors),
        "share_of_smaller": n_common_neighbors / (min_degree + 1),
        "share_of_larger": n_common_neighbors / (max_degree + 1),
        "least_degree": F.log1p(min_degree),
        "most_degree": F.log1p(max_degree),
    }
