"""Language identification by lowest cross-entropy under per-language character n-gram models."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.llm.arrays import list_array
from signfold.llm.batches import Columns, arrow_udf_column
from signfold.llm.columns import temp_column_name, sanitize_text
from signfold.llm.kneser_ney import CharacterModel, cross_entropies, fit_models
from signfold.plans.scratch import materialize, release

UNDETERMINED = "und"
DEFAULT_ORDER = 4
DEFAULT_MAX_NGRAMS = 2_000_000
DEFAULT_FALSE_REJECTION_RATE = 0.01

_CALIBRATION_FOLDS = 10
_MIN_TRAINING_TEXTS = 10
_INVERSE_TEMPERATURES = tuple(2.0**power for power in range(-3, 3))
# Cross-entropy variance shrinks with text length, but beyond this length it is dominated by topic.
_STABLE_ENTROPY_LENGTH = 500


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    Attributes:
        usual_entropies: Median held-out cross-entropy of each language, or None if unavailable.
        max_excess: Rejection threshold on the length-normalized excess over that median.
        sharpness: Inverse temperature of the softmax that maps cross-entropies to probabilities.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    usual_entropies: tuple[float | None, ...] = ()
    max_excess: float | None = None
    sharpness: float = 1.0


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = DEFAULT_ORDER,
    max_ngrams: int = DEFAULT_MAX_NGRAMS,
    false_rejection_rate: float = DEFAULT_FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a non-null ``lang`` and a ``text`` containing a letter.

    About 10% of the texts are held out to calibrate the scores and the rejection threshold. The
    split is by hash, so duplicates land in the same fold. A language with too few texts is trained
    on all of them and never rejected. Rows are not deduplicated, and other columns are ignored.

    Args:
        order: N-gram order, at least 2.
        max_ngrams: Maximum number of n-grams stored across all models.
        false_rejection_rate: Fraction of texts in a known language that may be rejected.
    """
    if order < 2 or not 0 <= false_rejection_rate < 1:
        raise ValueError(
            "the order is at least 2, and false rejections are a share below 1"
        )
    texts = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    in_calibration_fold = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    train_counts = dict(
        texts.groupBy("lang").agg(F.count_if(~in_calibration_fold)).collect()
    )
    languages = tuple(sorted(train_counts))
    if not languages:
        return LanguageIdentifier((), (), order)

    eligible_languages = [
        lang for lang in languages if train_counts[lang] >= _MIN_TRAINING_TEXTS
    ]
    is_held_out = in_calibration_fold & F.col("lang").isin(eligible_languages)
    models = fit_models(texts.filter(~is_held_out), languages, order, max_ngrams)
    identifier = LanguageIdentifier(languages, tuple(models), order)
    return _calibrate(identifier, texts.filter(is_held_out), false_rejection_rate)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Predict each document's language from its full ``text`` alone, without a shuffle.

    Adds ``lang_pred``, the language with the lowest ``cross_entropy`` in bits per character (ties
    are broken alphabetically); ``score``, the probability that it is the best known language; and
    ``rejected``, true if the cross-entropy is too high even for that language.

    Null texts and texts without letters are rejected as `und`, with score 0 and null cross-entropy,
    as are all texts if the identifier has no languages. Duplicate rows get identical results.
    """
    temp_name = temp_column_name(documents)
    scored_df = documents.withColumn(
        temp_name, _score_languages(documents.sparkSession, identifier)
    )
    scores = F.col(temp_name)
    is_scored = scores["best"].isNotNull()
    language = F.get(
        F.lit(list(identifier.languages)).cast("array<string>"), scores["best"]
    )
    is_outlier = _normalized_excess_entropy(scores, identifier) > F.lit(
        identifier.max_excess
    ).cast("double")
    return scored_df.withColumns(
        {
            "lang_pred": F.coalesce(language, F.lit(UNDETERMINED)),
            "score": F.when(
                is_scored, _confidence(scores, identifier.sharpness)
            ).otherwise(0.0),
            "cross_entropy": _lowest_entropy(scores),
            "rejected": F.coalesce(is_outlier, ~is_scored),
        }
    ).drop(temp_name)


def _score_languages(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    """Return a struct of per-language cross-entropies, text length, and best language index."""
    broadcast_models = spark.sparkContext.broadcast(identifier.models)
    order = identifier.order

    def score_batch(texts: pa.Array) -> Columns:
        entropies, n_symbols = cross_entropies(broadcast_models.value, texts, order)
        best_indices = pa.nulls(len(texts))
        if entropies.size:
            best_indices = pa.array(entropies.argmin(axis=1), mask=n_symbols == 0)
        offsets = np.arange(len(texts) + 1) * entropies.shape[1]
        return [list_array(entropies.ravel(), offsets), n_symbols, best_indices]

    schema = "entropies array<double>, n_symbols bigint, best int"
    return arrow_udf_column(spark, score_batch, [sanitize_text()], schema)


def _calibrate(
    identifier: LanguageIdentifier, held_out_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    label = F.array_position(F.lit(list(identifier.languages)), F.col("lang")) - 1
    scores = F.col("fit")
    materialized_df = materialize(
        held_out_df.select(
            label.alias("truth"),
            _score_languages(held_out_df.sparkSession, identifier).alias("fit"),
        )
    )
    scored_df = materialized_df.filter(scores["best"].isNotNull())
    is_correct = scores["best"] == F.col("truth")
    correct_df = scored_df.filter(is_correct)

    medians = (
        correct_df.groupBy("truth")
        .agg(F.percentile_approx(_lowest_entropy(scores), 0.5))
        .collect()
    )
    if medians:
        median_entropies = tuple(
            map(dict(medians).get, range(len(identifier.languages)))
        )
        identifier = replace(identifier, usual_entropies=median_entropies)
        excess = F.when(is_correct, _normalized_excess_entropy(scores, identifier))
        errors = [
            _confidence(scores, beta) - is_correct.cast("int")
            for beta in _INVERSE_TEMPERATURES
        ]
        max_excess, *brier_scores = scored_df.agg(
            F.percentile_approx(excess, 1 - false_rejection_rate),
            *[F.avg(F.pow(error, 2)) for error in errors],
        ).first()
        inverse_temperature = _INVERSE_TEMPERATURES[
            int(np.argmin(np.round(brier_scores, 6)))
        ]
        identifier = replace(
            identifier, max_excess=max_excess, sharpness=inverse_temperature
        )
    release(materialized_df)
    return identifier


def _lowest_entropy(scores: Column) -> Column:
    return F.get(scores["entropies"], scores["best"])


def _confidence(scores: Column, inverse_temperature: float) -> Column:
    """Return the top softmax probability. Characters are correlated, so scale by sqrt(length)."""
    scale = inverse_temperature * F.sqrt(scores["n_symbols"])
    odds = F.transform(
        scores["entropies"],
        lambda entropy: F.exp(scale * (_lowest_entropy(scores) - entropy)),
    )
    return F.try_divide(
        F.lit(1.0), F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    )


def _normalized_excess_entropy(
    scores: Column, identifier: LanguageIdentifier
) -> Column:
    median = F.get(
        F.lit(list(identifier.usual_entropies)).cast("array<double>"), scores["best"]
    )
    scale = F.sqrt(
        F.try_divide(F.lit(1.0), scores["n_symbols"]) + 1 / _STABLE_ENTROPY_LENGTH
    )
    return (_lowest_entropy(scores) - median) / scale
