"""Tests that fingerprints behave like the paragraph multisets they represent."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signfold.llm.fingerprints import (
    EXACT_LANES,
    compare_fingerprints,
    compare_versions,
    fingerprint_texts,
    update_fingerprints,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.support import make_df

PARAGRAPHS = [generate_text(seed, 30).replace("\n", " ") for seed in range(40)]


def line_counts(text):
    return Counter(filter(None, (text or "").split("\n")))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a b",
        "A\nb",
        "a\n" * 2**16,
        "a\n" * (2**16 + 1),
        "a",
    ]
    documents_df = make_documents_df(
        spark, edge_case_documents() + list(enumerate(texts))
    )
    result = fingerprint_texts(with_clashes(documents_df)).collect()

    assert len(result) == len(edge_case_documents()) + len(texts)
    entries = [(row.fingerprint, line_counts(row.text)) for row in result]
    for fingerprint, counts in entries:
        assert all(
            (fingerprint == other) == (counts == other_counts)
            for other, other_counts in entries
        )
        assert any(fingerprint) == bool(counts)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    (row,) = fingerprint_texts(
        make_documents_df(spark, [(1, "\n".join(PARAGRAPHS))])
    ).collect()
    digests = [
        hashlib.shake_128(line.encode()).digest(2 * EXACT_LANES) for line in PARAGRAPHS
    ]
    expected = (
        sum(np.frombuffer(digest, "<u2").astype(int) for digest in digests) % 2**16
    )
    assert (np.frombuffer(row.fingerprint, "<u2", EXACT_LANES) == expected).all()


def test_incremental_update_does_not_require_original_text(spark):
    cases = [
        ("a\nb\nb", "c\nd", "b", "d\nc\nb\na"),
        ("a", None, "a", None),
        (None, "a", None, "a"),
        ("a", "b", "b", "a"),
    ]
    cases_df = make_df(
        spark, cases, "text string, inserted string, deleted string, outcome string"
    )
    fingerprinted_df = fingerprint_texts(cases_df).withColumn(
        "fingerprint", F.when(F.col("text").isNotNull(), F.col("fingerprint"))
    )
    updated_df = update_fingerprints(fingerprinted_df.drop("text"))
    comparison_df = fingerprint_texts(
        updated_df.selectExpr("fingerprint AS updated", "outcome AS text")
    )
    for row in compare_fingerprints(comparison_df, "updated", "fingerprint").collect():
        assert (row.updated, row.likeness) == (row.fingerprint, 1.0)


def test_similarity_approximates_paragraph_jaccard(spark):
    text = "\n".join(PARAGRAPHS[:20])
    cases = [
        (text, "\n".join(PARAGRAPHS[k : k + 20]), (20 - k) / (20 + k))
        for k in (0, 1, 7, 20)
    ]
    cases += [(None, "", 1.0), (text, None, 0.0), ("a\n" * 2**16, "", 0.0)]
    versions_df = make_df(spark, cases, "text string, draft string, expected double")
    comparison_df = compare_versions(versions_df, ["draft"]).withColumn(
        "text", F.col("draft")
    )

    for row in fingerprint_texts(comparison_df).collect():
        assert row.draft_fingerprint == row.fingerprint
        assert row.near_draft == pytest.approx(row.expected, abs=0.12)
        assert (row.near_draft == 1) == (row.expected == 1)


def test_empty_input(spark):
    assert fingerprint_texts(make_documents_df(spark, [])).collect() == []
