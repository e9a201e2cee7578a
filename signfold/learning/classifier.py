"""Logistic regression on vertex pairs, evaluated on a deterministic holdout set."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

_L2_PENALTY = 1e-4
_TOLERANCE = 1e-2


@dataclass(frozen=True)
class PairModel:
    """Logistic regression model for vertex pairs, with weights keyed by feature column name."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class Prediction:
    """A fitted model with its holdout scores and ROC AUC.

    ``auc`` is None unless the holdout set contains both classes.
    """

    model: PairModel
    scores: DataFrame
    auc: float | None


def is_held_out() -> Column:
    """Return whether a ``(src, dst)`` pair is in the holdout set, based only on its ids."""
    return F.col("src").bitwiseXOR(F.col("dst")) % HOLDOUT_MODULUS == 0


def fit(examples: DataFrame, feature_cols: Sequence[str]) -> PairModel:
    """Train on the rows of a materialized table that have a boolean ``label`` and are not held out.

    Iteratively reweighted least squares (IRLS) needs only a few passes over the data. If either
    class is missing, return an intercept-only model that predicts the smoothed base rate.
    """
    train_df = examples.filter(F.col("label").isNotNull() & ~is_held_out())
    n_true, n_false = _label_counts(train_df)
    if not (n_true and n_false):
        return PairModel(math.log((n_true + 1) / (n_false + 1)), {})
    inputs = train_df.select(*feature_cols, F.col("label").cast("double"))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(inputs)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=_TOLERANCE
    )
    model = regression.fit(vectors)
    return PairModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )


def predict_held_out(
    examples: DataFrame, feature_cols: Sequence[str], score_col: str
) -> Prediction:
    """Train a model with `fit` and score the held-out pairs as ``(src, dst, <score_col>)``."""
    model = fit(examples, feature_cols)
    scored = examples.filter(F.col("label").isNotNull() & is_held_out()).withColumn(
        score_col, model.probability()
    )
    auc = None
    if all(_label_counts(scored)):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        auc = evaluator.evaluate(
            scored.select(score_col, F.col("label").cast("double"))
        )
    logger.info("held-out area under the ROC curve of %s: %s", score_col, auc)
    return Prediction(model, scored.select("src", "dst", score_col), auc)


def _label_counts(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(F.count_if("label"), F.count_if(~F.col("label"))).first())
