"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of all training texts and computes the discounted probabilities. Each
language's model is stored as two pairs of sorted arrays, keyed by the hash of an n-gram or context:

    P(c | context) = discounted_prob(context + c) + backoff(context) * P(c | shorter context)

Texts are normalized to lowercase letters and marks; each run of other characters becomes one space.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signfold.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, row_sums
from signfold.llm.batches import Columns, map_slices
from signfold.plans.scratch import materialize, release

_SPACE = ord(" ")
# The shortest context backs off to a uniform distribution over roughly all Unicode letters.
_ALPHABET_SIZE = 150_000
# Clamp discounts estimated from very few rare n-grams: 0 would leave no probability mass for backoff.
_DISCOUNT_RANGE = (0.1, 0.9)
_DEFAULT_DISCOUNT = 0.75


@dataclass(frozen=True)
class HashTable:
    """A lookup table stored as parallel arrays of sorted 64-bit keys and their values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key by binary search, returning ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(len(query_keys), default)
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """The discounted probability of each n-gram and the backoff weight of each context."""

    shares: HashTable
    backoffs: HashTable

    @classmethod
    def of(cls, ngrams: Sequence[str], probs: np.ndarray, order: int) -> CharacterModel:
        """Build a model by hashing and sorting the n-grams of all lengths up to ``order``."""
        # Leading zeros do not change the hash.
        padded = "".join(ngram.rjust(order, "\0") for ngram in ngrams)
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(
            -1, order
        )
        keys, indices = np.unique(_hash_rows(code_points), return_index=True)
        contexts, context_ids = np.unique(
            _hash_rows(code_points[:, :-1]), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_ids, probs), np.finfo(float).eps
        )
        return cls(
            HashTable(keys, probs[indices]), HashTable(contexts, backoff_weights)
        )


def fit_models(
    texts: DataFrame, languages: Sequence[str], order: int, max_ngrams: int
) -> list[CharacterModel]:
    """Fit one model for each of the ``languages`` from all ``(lang, text)`` rows.

    All n-grams are counted. If there are more than ``max_ngrams``, only the most frequent for each
    language and length are kept, and the pruned probability mass goes to the shorter contexts. This
    bounds the data collected and broadcast to 32 bytes per retained n-gram.
    """
    raw_counts = (
        map_slices(
            texts, partial(_count_ngrams, order), "lang string, gram string, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    raw_counts = materialize(raw_counts)
    counts = materialize(
        raw_counts.unionByName(_continuation_counts(raw_counts, order))
    )
    ngram_probs = _discounted_probabilities(
        counts, max_ngrams // (len(languages) * order)
    ).toArrow()
    release(raw_counts, counts)

    ngram_probs = ngram_probs.sort_by("gram")
    tables = [
        ngram_probs.filter(pc.equal(ngram_probs["lang"], language))
        for language in languages
    ]
    return [
        CharacterModel.of(table["gram"].to_pylist(), table["share"].to_numpy(), order)
        for table in tables
    ]


def probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last code point given its context."""
    levels = [
        [
            np.unique(_hash_rows(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in (ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1))
    ]
    for model in models:
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for (keys, key_ids), (contexts, context_ids) in levels:
            probs *= model.backoffs.get(contexts, 1.0)[context_ids]
            probs += model.shares.get(keys, 0.0)[key_ids]
        yield probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol by text and model, and each text's symbol count (0 if no letters)."""
    ngrams, ngram_ids, offsets = _distinct_ngrams(texts, order)
    n_symbols = np.diff(offsets)
    bits = np.zeros((len(texts), len(models)))
    for model_index, probs in enumerate(probabilities(models, ngrams)):
        bits[:, model_index] = row_sums((-np.log2(probs))[ngram_ids], offsets, float)
    return bits / np.maximum(n_symbols, 1)[:, None], n_symbols


def _count_ngrams(order: int, slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slices:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, ngram_ids, _ = _distinct_ngrams(texts, order)
            strings = np.ascontiguousarray(ngrams).view(f"<U{order}").ravel()
            yield [pa.repeat(language, len(ngrams)), strings, np.bincount(ngram_ids)]


def _continuation_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct characters that precede each lower-order n-gram."""
    suffixes = F.array(
        *[F.substring("gram", start, order) for start in range(1, order)]
    )
    return (
        raw_counts.select("lang", F.explode(suffixes).alias("extended"))
        .distinct()
        .groupBy("lang", F.substring("extended", 2, order).alias("gram"))
        .agg(F.count("*").alias("n"))
    )


def _discounted_probabilities(counts: DataFrame, max_per_group: int) -> DataFrame:
    n, n_grams = F.col("n"), F.col("n_grams")
    counts = counts.withColumn("length", F.length("gram"))
    group_cols = ["lang", "length"]

    n1, n2 = (F.sum(F.when(n == frequency, n_grams)) for frequency in (1, 2))
    raw_discount = F.coalesce(n1 / (n1 + 2 * n2), F.lit(_DEFAULT_DISCOUNT))
    min_discount, max_discount = map(F.lit, _DISCOUNT_RANGE)
    group_params = (
        counts.groupBy(*group_cols, "n")
        .agg(F.count("*").alias("n_grams"))
        .withColumn(
            "n_kept",
            F.sum(n_grams).over(Window.partitionBy(*group_cols).orderBy(n.desc())),
        )
        .groupBy(*group_cols)
        .agg(
            F.greatest(min_discount, F.least(max_discount, raw_discount)).alias(
                "discount"
            ),
            F.min(F.when(F.col("n_kept") <= max_per_group, n)).alias("min_count"),
        )
    )
    # A context partition has at most one row per letter, and `group_params` one per language and length.
    context_window = Window.partitionBy("lang", F.left("gram", F.col("length") - 1))
    return (
        counts.withColumn("total", F.sum(n).over(context_window))
        .join(F.broadcast(group_params), group_cols)
        .filter(n >= F.col("min_count"))
        .select(
            "lang", "gram", ((n - F.col("discount")) / F.col("total")).alias("share")
        )
    )


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as rows, the index of the one ending at each symbol, and text offsets."""
    symbols, offsets = _encode_symbols(texts)
    # Left-pad each text with spaces as its initial context. The padding itself is not predicted.
    pad_positions = np.repeat(offsets[:-1], order - 1)
    padded = np.append(np.insert(symbols, pad_positions, _SPACE), np.uint32(_SPACE))
    is_symbol = np.insert(np.ones(len(symbols), bool), pad_positions, False)
    windows = sliding_window_view(padded, order)
    positions = np.flatnonzero(is_symbol[order - 1 :])

    encoded = pa.array(_hash_rows(windows)[positions]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    ngram_positions = np.empty(len(encoded.dictionary), np.intp)
    ngram_positions[ngram_ids] = positions
    return windows[ngram_positions], ngram_ids, offsets


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.to_pylist()
    # A text without letters has no symbols, even if it has combining marks.
    strings = [f"{text} " if any(map(str.isalpha, text)) else "" for text in strings]
    symbols = _symbol_table().take(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    lengths = row_sums(
        keep_mask, lengths_to_offsets([len(text) for text in strings]), np.int64
    )
    return symbols[keep_mask], lengths_to_offsets(lengths)


@cache
def _symbol_table() -> np.ndarray:
    """Build the lookup table from code point to normalized symbol."""
    symbols = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(character)[0] in "LM":
            symbols[ord(character)] = ord(character.lower()[0])
    return symbols


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes
