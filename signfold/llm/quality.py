"""Document quality scoring with attention over passages.

Labels are document-level, so the model learns which passages determine them (multiple-instance
learning). It is trained on a bounded sample. Inference covers every passage without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signfold.functions.ranks import DEFAULT_SEED, hash_uniform
from signfold.llm.arrays import binary_array, list_array, lengths_to_offsets
from signfold.llm.attention import AttentionModel, train
from signfold.llm.batches import Columns, with_arrow_udf_columns
from signfold.llm.columns import sanitize_text
from signfold.llm.passages import PASSAGE_BYTES, passage_features, split_passages
from signfold.llm.sampling import bounded_sample
from signfold.plans.scratch import materialize_compact, release

DEFAULT_MAX_DOCUMENTS = 6_000
DEFAULT_MAX_PASSAGES = 40_000
DEFAULT_THRESHOLD = 0.7

# Maximum fraction of the training passage budget that a single document may use.
_MAX_PASSAGE_FRACTION = 0.05
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. ``network`` is None if there was no training data."""

    network: AttentionModel | None


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = DEFAULT_MAX_DOCUMENTS,
    max_passages: int = DEFAULT_MAX_PASSAGES,
    seed: int = DEFAULT_SEED,
) -> QualityClassifier:
    """Fit a classifier on document ``text`` and the 0/1 ``quality`` column of ``labels``.

    Labels with nulls or no matching document are skipped. For a duplicated ``doc_id``, labels are
    averaged and the lexicographically greatest text is used. Other columns are ignored.

    Args:
        max_documents: Maximum number of labelled documents to train on, sampled by hash.
        max_passages: Maximum total number of training passages; documents are never truncated.
            Training uses about 2 KB of driver memory per passage.
    """
    labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isNotNull()
    )
    labels_df = materialize_compact(
        labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    )
    sample_df = materialize_compact(
        documents.select("doc_id", "text")
        .join(F.broadcast(bounded_sample(labels_df, max_documents, seed)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
    features_df = with_arrow_udf_columns(
        sample_df.join(
            F.broadcast(_limit_to_passage_budget(sample_df, max_passages, seed)),
            "doc_id",
        ),
        _packed_features,
        [F.col("text")],
        "n_passages int, features binary",
    )
    examples = features_df.drop("text").toArrow()
    release(labels_df, sample_df)
    if not len(examples):
        return QualityClassifier(None)

    order = np.argsort(examples["doc_id"].to_numpy())
    offsets = lengths_to_offsets(examples["n_passages"].to_numpy()[order])
    packed = [
        np.frombuffer(value.as_buffer(), np.float16) for value in examples["features"]
    ]
    features = np.concatenate([packed[index] for index in order]).reshape(
        offsets[-1], -1
    )
    targets = examples["label"].to_numpy()[order].astype(np.float32)
    return QualityClassifier(train(features, offsets, targets, seed))


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each document's quality from its full ``text`` alone.

    Adds ``score``, from 0 to 1 (higher is better); ``predicted``, 1 if the score is at least the
    threshold and 0 otherwise; and ``attention``, the weight of each passage in order.

    Null, empty and whitespace-only texts score 0. If the classifier had no training labels, all
    other texts score 1, as there is no basis to reject them. Duplicate rows get identical results.
    """

    def score_texts(texts: pa.Array) -> Columns:
        passages, offsets = split_passages(texts)
        if classifier.network is None:
            scores = np.ones(len(texts))
            weights = np.repeat(1 / np.diff(offsets), np.diff(offsets))
        else:
            # Use double precision and round so that scores do not depend on batch composition.
            output = classifier.network.forward(
                passage_features(passages).astype(float), offsets
            )
            scores = output.scores.round(_SCORE_DIGITS)
            weights = output.weights
        is_blank = pc.or_(pc.equal(texts, ""), pc.utf8_is_space(texts))
        return [
            pc.if_else(is_blank, 0.0, scores),
            list_array(weights.astype(np.float32), offsets),
        ]

    schema = "score double, attention array<float>"
    scored_df = with_arrow_udf_columns(
        documents, score_texts, [sanitize_text()], schema
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_quality_documents(
    documents: DataFrame,
    classifier: QualityClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that `score_quality` accepts, with exactly the input columns."""
    wrapped_df = documents.select("text", F.struct(documents["*"]).alias("document"))
    accepted_df = score_quality(wrapped_df, classifier, threshold).filter(
        F.col("predicted") == 1
    )
    return accepted_df.select("document.*")


def _limit_to_passage_budget(
    sample_df: DataFrame, max_passages: int, seed: int
) -> DataFrame:
    """Return the ids within the passage budget. The unpartitioned window spans only sampled ids."""
    n_passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    window = Window.orderBy(hash_uniform(seed, "doc_id"), "doc_id")
    return (
        sample_df.select("doc_id", n_passages.alias("size"))
        .filter(F.col("size") <= max(_MAX_PASSAGE_FRACTION * max_passages, 1))
        .select("doc_id", F.sum("size").over(window).alias("spent"))
        .filter(F.col("spent") <= max_passages)
        .select("doc_id")
    )


def _packed_features(texts: pa.Array) -> Columns:
    passages, offsets = split_passages(texts)
    features = passage_features(passages).astype(np.float16, order="C")
    return [
        np.diff(offsets),
        binary_array(features.ravel(), offsets * features[0].nbytes),
    ]
