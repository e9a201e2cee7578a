"""Edge sign prediction for signed graphs.

The features follow Leskovec, Huttenlocher and Kleinberg (WWW 2010): the pair's signed triangle
counts and the signed degrees of its endpoints, excluding the pair itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.learning.classifier import Prediction, is_held_out, predict_held_out
from signfold.operators.graph import ENDS, majority_signed_pairs
from signfold.operators.triangles import NEGATIVE, POSITIVE, UNSIGNED, ForwardLists
from signfold.plans.scratch import materialize


def predict_edge_signs(edges: DataFrame) -> Prediction:
    """Score the held-out pairs as ``(src, dst, p_positive)`` with a model trained on the rest.

    Each pair is labeled with the majority sign of its edges. To prevent label leakage, features
    exclude all held-out pairs and the pair's own sign.
    """
    pairs = materialize(majority_signed_pairs(edges))
    masked_pairs = pairs.withColumn(
        "sign", F.when(is_held_out(), UNSIGNED).otherwise(F.col("sign"))
    )
    graph = ForwardLists(masked_pairs, (POSITIVE, NEGATIVE, UNSIGNED))
    labels = pairs.select(*ENDS, (F.col("sign") == POSITIVE).alias("label"))
    neighbor_stats = graph.common_neighbors().join(labels, list(ENDS))
    features = _features()
    examples = materialize(
        neighbor_stats.withColumns(features).select(*ENDS, "label", *features)
    )
    return predict_held_out(examples, list(features), "p_positive")


def _features() -> dict[str, Column]:
    positive_log_odds, log_degrees = [], []
    for endpoint in ("low", "high"):
        n_pos = F.col(f"{endpoint}_pos") - (F.col("sign") == POSITIVE).cast("int")
        n_neg = F.col(f"{endpoint}_neg") - (F.col("sign") == NEGATIVE).cast("int")
        positive_log_odds.append(F.log1p(n_pos) - F.log1p(n_neg))
        log_degrees.append(F.log1p(n_pos + n_neg))
    return {
        "common_friends": F.log1p("n_friends"),
        "divided_neighbors": F.log1p("n_mixed"),
        "common_foes": F.log1p("n_foes"),
        "has_common_friend": F.signum("n_friends"),
        "least_optimism": F.least(*positive_log_odds),
        "most_optimism": F.greatest(*positive_log_odds),
        "least_activity": F.least(*log_degrees),
        "most_activity": F.greatest(*log_degrees),
    }
