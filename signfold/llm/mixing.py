"""Corpus resampling to match target token proportions per domain.

Domain membership is soft, given by a classifier's posterior, so sampling rates cannot be computed
independently per domain. Instead, a sampling rate is fitted per document by least squares:

    minimise the sum over domains of (expected tokens - target)**2 / size,  0 <= rate <= max_rate

Each accelerated projected gradient step (Beck and Teboulle, 2009) is one shuffle-free pass over a
narrow table, and only one aggregate per domain is sent to the driver. Everything runs in native
Spark operators.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.functions.counts import total
from signfold.functions.ranks import DEFAULT_SEED, hash_uniform
from signfold.llm.columns import hint_shuffle_hash, row_key
from signfold.llm.domains import DomainClassifier, domain_posteriors
from signfold.plans.limits import compact_small_partitions
from signfold.plans.scratch import materialize_with_metrics, release
from signfold.plans.skew import hot_keys_from_counts, salted_join

DEFAULT_MAX_RATE = 4.0
DEFAULT_TOLERANCE = 1e-3
DEFAULT_MAX_STEPS = 200
# Default weights raise each domain's proportion to this power, which upweights small domains.
SMOOTHING_EXPONENT = 0.7

# Soft membership couples the domains, so a mixture right at the rate limit is infeasible.
_HEADROOM = 0.95
_STALL_THRESHOLD = 0.01


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and convergence diagnostics.

    Attributes:
        rates: Output of `domains.domain_posteriors` plus ``domain``, the most likely domain (first
            on ties); ``rate``, the expected number of copies; and ``copies``, the sampled number.
        targets: Target token count per domain.
        expected: Expected token count per domain under the fitted rates.
        is_matched: Whether the expected counts are within tolerance of the targets. If the targets
            are infeasible, the rates are the closest fit.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    is_matched: bool


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    *,
    n_tokens: float | None = None,
    max_rate: float = DEFAULT_MAX_RATE,
    tolerance: float = DEFAULT_TOLERANCE,
    max_steps: int = DEFAULT_MAX_STEPS,
    seed: int = DEFAULT_SEED,
) -> Mixture:
    """Fit a sampling rate for each (``doc_id``, ``text``) pair. Tokens are whitespace-delimited.

    A null or empty text has no tokens and gets the rate of a text with no evidence for any domain.
    Duplicate rows each count and share a rate, ids may be null, and other columns are ignored.
    If there are no domains or no tokens, every rate is ``min(1, max_rate)``.

    Args:
        weights: Relative target weight of each domain; omitted domains get 0. Defaults to the
            corpus proportions, smoothed by `SMOOTHING_EXPONENT`.
        n_tokens: Total token count of the mixture. Defaults to the corpus size, reduced as needed
            to make the weights feasible.
        max_rate: Maximum expected number of copies of a document.
        tolerance: Maximum error per domain, as a fraction of the mixture's total token count.
    """
    if not max_rate > 0 or (n_tokens is not None and n_tokens < 0):
        raise ValueError(
            "the greatest rate has to be positive, and the size cannot be negative"
        )
    domains = classifier.domains
    initial_df = domain_posteriors(documents, classifier).withColumn("rate", F.lit(1.0))
    materialized_df, available = _materialize_rates(
        compact_small_partitions(initial_df), len(domains)
    )
    targets = _target_token_counts(domains, available, weights, n_tokens, max_rate)
    abs_tolerance = tolerance * sum(targets)
    # Normalizing by these sizes bounds the curvature by 1, so a step size of 1 is always safe.
    sizes = [max(count, target, 1.0) for count, target in zip(available, targets)]

    uniform_rate = min(
        sum(targets) / sum(available) if any(available) else 1.0, max_rate
    )
    state_df = materialized_df.withColumns(
        {"rate": F.lit(uniform_rate), "previous": F.lit(uniform_rate)}
    )
    expected = prev_expected = [uniform_rate * count for count in available]
    for step in range(max_steps):
        if _max_abs_difference(expected, targets) <= abs_tolerance:
            break
        momentum = max(step - 1, 0) / (step + 2)
        gradient = [
            (current + momentum * (current - previous) - target) / size
            for current, previous, target, size in zip(
                expected, prev_expected, targets, sizes
            )
        ]
        state_df, totals = _materialize_rates(
            _gradient_step(state_df, gradient, momentum, max_rate), len(domains)
        )
        release(materialized_df)
        materialized_df, prev_expected, expected = state_df, expected, totals
        if (
            _max_abs_difference(expected, prev_expected)
            <= _STALL_THRESHOLD * abs_tolerance
        ):
            break

    best_index = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    uniform_draw = F.least(hash_uniform(seed, "row_key"), F.lit(1 - 1e-12))
    rates_df = state_df.drop("previous").withColumns(
        {
            "domain": F.get(F.lit(list(domains)).cast("array<string>"), best_index),
            "copies": F.floor(F.col("rate") + uniform_draw).cast("int"),
        }
    )
    is_matched = _max_abs_difference(expected, targets) <= abs_tolerance
    return Mixture(
        rates_df, dict(zip(domains, targets)), dict(zip(domains, expected)), is_matched
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the fitted documents, emitting each row ``copies`` times with its input columns."""
    keyed_df = documents.select(
        row_key(documents).alias("row_key"), F.struct(documents["*"]).alias("document")
    )
    copies_df = mixture.rates.filter(F.col("copies") > 0).select("row_key", "copies")
    hot_keys = hot_keys_from_counts(mixture.rates, "row_key", "n_rows")
    return (
        salted_join(
            keyed_df, hint_shuffle_hash(copies_df), "row_key", "inner", hot_keys
        )
        .select("document", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.*")
    )


def _target_token_counts(
    domains: Sequence[str],
    available: Sequence[float],
    weights: Mapping[str, float] | None,
    n_tokens: float | None,
    max_rate: float,
) -> list[float]:
    if weights is None:
        weights = {
            domain: count**SMOOTHING_EXPONENT
            for domain, count in zip(domains, available)
        }
    elif domains and (unknown := set(weights) - set(domains)):
        raise ValueError(f"the classifier does not know the domains {sorted(unknown)}")
    elif not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "weights cannot be negative, and at least one has to be positive"
        )
    if not any(available):
        return [0.0] * len(domains)
    shares = [weights.get(domain, 0) / sum(weights.values()) for domain in domains]
    if n_tokens is None:
        max_tokens = min(
            max_rate * count / share for count, share in zip(available, shares) if share
        )
        baseline_tokens = min(max_rate, 1.0) * sum(available)
        shares_match = (
            _max_abs_difference([count / sum(available) for count in available], shares)
            < 1e-9
        )
        n_tokens = (
            baseline_tokens
            if shares_match
            else min(baseline_tokens, _HEADROOM * max_tokens)
        )
    return [share * n_tokens for share in shares]


def _gradient_step(
    state_df: DataFrame, gradient: Sequence[float], momentum: float, max_rate: float
) -> DataFrame:
    """Apply one projected gradient step, normalized so updates do not depend on document length."""
    rate = F.col("rate")
    terms = F.zip_with(
        "posterior", F.lit(list(gradient)), lambda prob, grad: prob * grad
    )
    rate_gradient = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    updated_rate = rate + momentum * (rate - F.col("previous")) - rate_gradient
    projected_rate = F.least(
        F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
    )
    return state_df.withColumns({"rate": projected_rate, "previous": rate})


def _materialize_rates(
    rates_df: DataFrame, n_domains: int
) -> tuple[DataFrame, list[float]]:
    """Materialize the rates and sum the expected tokens per domain in the same pass."""
    tokens = F.col("rate") * F.col("n_rows") * F.col("n_tokens")
    totals = {
        f"d{index}": total(tokens * F.col("posterior")[index])
        for index in range(n_domains)
    }
    materialized_df, metrics = materialize_with_metrics(
        rates_df, n_documents=F.count("*"), **totals
    )
    return materialized_df, [metrics[name] for name in totals]


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max((abs(a - b) for a, b in zip(left, right)), default=0.0)
