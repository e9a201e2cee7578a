"""A naive Bayes domain classifier for documents, using only built-in Spark operators.

Text is split on ASCII whitespace, and the words are hashed into `N_FEATURES` buckets.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.counts import total
from signfold.llm.columns import row_key
from signfold.plans.scratch import materialize_compact, release

N_FEATURES = 1 << 16
# The words of a text are far from independent. All are scored, but their total weight is capped at
# this many words, so that a text spanning two domains gets a posterior split between them.
EVIDENCE_WORDS = 8

_SMOOTHING = 0.1
_MAX_BROADCAST_WEIGHTS = 1 << 23


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model fitted to a labelled table.

    Attributes:
        domains: The labels, in sorted order.
        log_priors: The logarithm of each domain's share of the labelled words.
        weights: ``feature``, and its log-likelihood in each domain as ``w0``, ``w1`` and so on.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


def fit_domain_classifier(
    labelled: DataFrame, label_col: str = "domain"
) -> DomainClassifier:
    """Fit a classifier from the word counts of ``text``, grouped by ``label_col``.

    Rows with a null label or no words are skipped, duplicate rows are counted each time, and other
    columns are ignored. An empty table gives a classifier with no domains.
    """
    counts = materialize_compact(
        labelled.select(F.col(label_col).cast("string"), F.explode(_words()))
        .toDF("domain", "word")
        .filter(F.col("domain").isNotNull() & (F.col("word") != ""))
        .groupBy("domain", _hashed_feature())
        .count()
    )
    n_words = dict(sorted(counts.groupBy("domain").agg(F.sum("count")).collect()))
    total_words = sum(n_words.values())

    def log_likelihood(domain: str) -> Column:
        # Smooth towards the word's overall frequency, so no domain is favoured for its size.
        domain_freq = (
            total(F.when(F.col("domain") == domain, F.col("count"))) / n_words[domain]
        )
        return F.log(
            (1 - _SMOOTHING) * domain_freq + _SMOOTHING * F.sum("count") / total_words
        )

    weight_cols = [
        log_likelihood(domain).alias(f"w{i}") for i, domain in enumerate(n_words)
    ]
    weights = materialize_compact(
        counts.groupBy("feature").agg(F.sum("count").alias("n"), *weight_cols)
    )
    release(counts)
    log_priors = tuple(math.log(n / total_words) for n in n_words.values())
    return DomainClassifier(tuple(n_words), log_priors, weights.drop("n"))


def domain_posteriors(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``(row_key, doc_id, n_rows, n_tokens, posterior)`` per distinct ``(doc_id, text)``.

    ``n_rows`` is the pair's row count, ``n_tokens`` is its word count, and ``posterior`` has one
    probability per domain. A text with no known words, such as a null text, gets the prior.
    Words are aggregated map-side, so only one narrow row per document is shuffled.
    """
    weights = classifier.weights
    if N_FEATURES * len(classifier.domains) <= _MAX_BROADCAST_WEIGHTS:
        weights = F.broadcast(weights)
    weight_cols = [f"w{i}" for i in range(len(classifier.domains))]
    doc_totals = (
        documents.select(row_key(documents).alias("row_key"), "doc_id", "text")
        .select("row_key", "doc_id", F.posexplode(_words()).alias("place", "word"))
        .select("row_key", "doc_id", "place", _hashed_feature())
        .join(weights, "feature", "left")
        .groupBy("row_key", "doc_id")
        .agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count("feature").alias("n_words"),
            *[total(name).alias(name) for name in weight_cols],
        )
        .withColumn("n_tokens", F.expr("n_words div n_rows"))
    )
    scale = F.least("n_tokens", F.lit(EVIDENCE_WORDS)) / F.greatest("n_words", F.lit(1))
    logits = [
        prior + scale * F.col(name)
        for prior, name in zip(classifier.log_priors, weight_cols)
    ]
    scored = doc_totals.withColumn("logits", F.array(*logits).cast("array<double>"))
    return scored.select(
        "row_key",
        "doc_id",
        "n_rows",
        "n_tokens",
        _softmax(F.col("logits")).alias("posterior"),
    )


def _words() -> Column:
    """Split ``text`` into at least one entry. Leading or trailing whitespace gives an empty one."""
    return F.split(F.coalesce("text", F.lit("")), r"\s+")


def _hashed_feature() -> Column:
    word = F.col("word")
    return F.when(word != "", F.hash(word).bitwiseAND(N_FEATURES - 1)).alias("feature")


def _softmax(logits: Column) -> Column:
    exp_logits = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, value: acc + value,
        lambda exp_sum: F.transform(exp_logits, lambda value: value / exp_sum),
    )
