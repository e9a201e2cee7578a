"""Tests that fitted sampling rates give each domain its target share of tokens."""

from collections import Counter

import numpy as np
import pytest

from signfold.llm.domains import domain_posteriors, fit_domain_classifier
from signfold.llm.mixing import apply_mixture, fit_mixture
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.support import make_df, get_physical_plan

LABELLED_SCHEMA = "domain string, text string"
DOMAINS = ("east", "north", "south")


def corpus():
    """Build a corpus skewed towards "south", with some texts split between "north" and "east"."""
    domains = ["south"] * 280 + ["north"] * 80 + ["east"] * 40
    texts = [
        generate_text(seed, 20 + seed % 30, domain)
        for seed, domain in enumerate(domains)
    ]
    texts += [
        f"{generate_text(seed, 20, 'north')} {generate_text(seed, 20, 'east')}"
        for seed in range(40)
    ]
    return list(enumerate(texts, start=100))


def tokens_per_domain(rates, column):
    return sum(
        row[column] * row.n_rows * row.n_tokens * np.array(row.posterior)
        for row in rates
    )


@pytest.fixture(scope="module")
def classifier(spark):
    records = [
        (domain, generate_text(-seed, 200, domain))
        for domain in DOMAINS
        for seed in range(1, 20)
    ]
    edge_cases = [(None, "unlabelled"), ("silent", None), ("silent", " ")]
    return fit_domain_classifier(make_df(spark, records + edge_cases, LABELLED_SCHEMA))


def test_posteriors_are_peaked_for_single_domain_texts_and_soft_for_mixed(
    spark, classifier
):
    posteriors_df = domain_posteriors(
        make_documents_df(spark, [*corpus(), (1, None)]), classifier
    )
    result = {row.doc_id: row.posterior for row in posteriors_df.collect()}

    assert classifier.domains == DOMAINS
    assert all(result[doc_id][2] > 0.99 for doc_id in range(100, 380))
    assert np.mean([min(result[doc_id][:2]) for doc_id in range(500, 540)]) > 0.1
    assert result[1] == pytest.approx([1 / 3] * 3)
    assert "Python" not in get_physical_plan(posteriors_df)


def test_expected_and_sampled_token_counts_match_weights(spark, classifier):
    documents_df = make_documents_df(spark, corpus())
    mixture = fit_mixture(documents_df, classifier, {"east": 3, "north": 5, "south": 2})
    rates = mixture.rates.collect()
    target_tokens = np.array([0.3, 0.5, 0.2]) * sum(
        len(text.split()) for _, text in corpus()
    )

    assert mixture.is_matched
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)
    assert tokens_per_domain(rates, "rate") == pytest.approx(target_tokens, rel=0.006)
    assert tokens_per_domain(rates, "copies") == pytest.approx(target_tokens, rel=0.2)
    sampled_counts = Counter(
        row.doc_id for row in apply_mixture(documents_df, mixture).collect()
    )
    assert sampled_counts == Counter({row.doc_id: row.copies for row in rates})


def test_reports_infeasible_target(spark, classifier):
    documents_df = make_documents_df(spark, corpus()[:400])
    mixture = fit_mixture(
        documents_df, classifier, {"east": 1}, n_tokens=1e4, max_rate=2
    )
    assert not mixture.is_matched
    for row in mixture.rates.collect():
        assert row.rate == pytest.approx(2 if row.domain == "east" else 0, abs=0.01)


def test_handles_edge_case_rows(spark, classifier, tiny_tasks):
    records = (
        edge_case_documents()
        + [(8, generate_text(1, 900, "north"))] * 50
        + [(9, generate_text(1, 30_000, "east"))]
    )
    documents_df = with_clashes(make_documents_df(spark, records))
    mixture = fit_mixture(documents_df, classifier)
    rates = mixture.rates.collect()
    mixed_df = apply_mixture(documents_df, mixture)

    assert mixture.is_matched
    expected = [
        (doc_id, n, len((text or "").split()))
        for (doc_id, text), n in Counter(records).items()
    ]
    assert Counter((row.doc_id, row.n_rows, row.n_tokens) for row in rates) == Counter(
        expected
    )
    assert mixed_df.dtypes == documents_df.dtypes
    assert mixed_df.count() == sum(row.n_rows * row.copies for row in rates)


def test_empty_input(spark, classifier):
    empty_df = make_documents_df(spark, [])
    documents_df = make_documents_df(spark, [(1, "a b"), (2, None)])
    empty_classifier = fit_domain_classifier(make_df(spark, [], LABELLED_SCHEMA))
    assert apply_mixture(empty_df, fit_mixture(empty_df, classifier)).collect() == []
    assert (
        apply_mixture(documents_df, fit_mixture(documents_df, empty_classifier)).count()
        == 2
    )


@pytest.mark.parametrize(
    "weights", [{"west": 1}, {"east": -1, "north": 2}, {"east": 0}]
)
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(ValueError):
        fit_mixture(make_documents_df(spark, [(1, "a")]), classifier, weights)
