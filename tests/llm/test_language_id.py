"""Tests for Kneser-Ney character models and language identification on synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from signfold.llm.kneser_ney import cross_entropies, fit_models, probabilities
from signfold.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.support import make_df

LABELLED_SCHEMA = "lang string, text string"
NGRAM_ORDER = 3
ALPHABET_SIZE = 150_000


def extract_ngrams(text):
    padded = (
        " " * (NGRAM_ORDER - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    )
    return [padded[k : k + NGRAM_ORDER] for k in range(len(padded) - NGRAM_ORDER + 1)]


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2), 0.1), 0.9) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    records = [
        (lang, generate_text(k, 20 + k, lang))
        for lang in ("north", "south")
        for k in range(200)
    ]
    edge_cases = [
        (None, generate_text(1, 50, "east")),
        ("digits", "12 34"),
        ("nothing", None),
        records[0],
    ]
    return fit_language_identifier(
        with_clashes(make_df(spark, records + edge_cases, LABELLED_SCHEMA))
    )


def test_cross_entropy_matches_reference(spark):
    training_texts = [generate_text(seed, 25) for seed in range(4)]
    texts = [generate_text(9, 12), "Unseen; letters!", generate_text(9, 5, "north")]
    labelled_df = make_df(
        spark, [("south", text) for text in training_texts], LABELLED_SCHEMA
    )

    models = fit_models(labelled_df, ["south"], NGRAM_ORDER, 9999)
    entropies, _ = cross_entropies(models, pa.array(texts), NGRAM_ORDER)

    counts = Counter(ngram for text in training_texts for ngram in extract_ngrams(text))
    for text, (entropy,) in zip(texts, entropies):
        bits = [
            -math.log2(reference_probability(counts, ngram))
            for ngram in extract_ngrams(text)
        ]
        assert entropy == pytest.approx(np.mean(bits))


def test_pruned_model_respects_size_limit_and_sums_to_one(spark):
    text = generate_text(1, 300)
    (model,) = fit_models(
        make_df(spark, [("south", text)], LABELLED_SCHEMA), ["south"], NGRAM_ORDER, 30
    )
    assert 0 < len(model.shares.keys) <= 30

    known_chars = sorted(set("".join(extract_ngrams(text))))
    for context in ("la", "a ", "zz"):
        ngrams = np.array(
            [[*map(ord, context + char)] for char in [*known_chars, "ж"]], np.uint32
        )
        (probs,) = probabilities([model], ngrams)
        assert probs[:-1].sum() + probs[-1] * (
            ALPHABET_SIZE - len(known_chars)
        ) == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    records = [
        (lang, generate_text(-k, 4 * k, lang))
        for lang in SYLLABLES
        for k in range(1, 41)
    ]
    result = identify_languages(
        make_df(spark, records, LABELLED_SCHEMA), identifier
    ).collect()
    known_lang_rows = [row for row in result if row.lang != "east"]

    assert identifier.languages == ("north", "south")
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in known_lang_rows)
    assert sum(row.rejected for row in known_lang_rows) <= 0.15 * len(known_lang_rows)
    assert all(row.rejected for row in result if row.lang == "east")


def test_handles_edge_case_rows(spark, identifier):
    documents_df = with_clashes(
        make_documents_df(spark, [*edge_case_documents(), (8, "́!")])
    )
    result = identify_languages(documents_df, identifier).collect()

    assert len(result) == len(edge_case_documents()) + 1
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy) == ("und", 0, None)
            assert row.rejected


def test_ties_are_broken_alphabetically(spark):
    tied_identifier = fit_language_identifier(
        make_df(spark, [("b", "lami"), ("a", "lami")], LABELLED_SCHEMA)
    )
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "mila")]), tied_identifier
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_empty_input(spark, identifier):
    empty_identifier = fit_language_identifier(make_df(spark, [], LABELLED_SCHEMA))
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "word")]), empty_identifier
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), identifier).collect() == []
