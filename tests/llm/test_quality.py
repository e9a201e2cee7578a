"""Tests that the attention model learns passage importance from document-level labels."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signfold.llm.attention import AttentionModel
from signfold.llm.passages import PASSAGE_BYTES, passage_features, split_passages
from signfold.llm.quality import (
    fit_quality_classifier,
    filter_quality_documents,
    score_quality,
)
from signfold.llm.sampling import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXT,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.support import make_df, rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_example(seed):
    """Generate a long, clean text, appending one synthetic spam passage for odd seeds."""
    text = generate_text(seed, 200 + 7 * (seed % 50))
    return f"{text} {'BUY!! NOW $$$ ' * 30}" if seed % 2 else text


@pytest.fixture(scope="module")
def classifier(spark):
    documents = [
        (seed, make_example(seed)) for seed in range(100, 260)
    ] + edge_case_documents()
    labels = [(seed, 1 - seed % 2) for seed in range(100, 260)]
    labels += [
        (None, 1),
        (100, None),
        (100, 1),
        (999, 0),
        (1, 0),
        (6, 1),
        (7, 1),
        (2**63 - 1, 1),
    ]
    training_dfs = make_documents_df(spark, documents), make_df(
        spark, labels, LABEL_SCHEMA
    )
    return fit_quality_classifier(
        *map(with_clashes, training_dfs), max_documents=150, max_passages=900
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, st.integers(1, 90)), min_size=1, max_size=3))
def test_passages_cover_each_text_and_are_independent_of_batch(text_repeats):
    texts = [text * n_repeats for text, n_repeats in text_repeats]
    passages, bag_offsets = split_passages(pa.array(texts))
    passage_texts = passages.to_pylist()
    assert [
        "".join(passage_texts[start:stop])
        for start, stop in zip(bag_offsets, bag_offsets[1:])
    ] == texts
    assert all(len(passage.encode()) <= PASSAGE_BYTES + 3 for passage in passage_texts)
    last_text_passages, _ = split_passages(pa.array(texts[-1:]))
    assert (
        passage_features(passages)[bag_offsets[-2] :]
        == passage_features(last_text_passages)
    ).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    bag_offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])
    model = AttentionModel(
        *[weights.astype(float) for weights in AttentionModel.random(5, rng)]
    )

    def compute_loss(**overrides):
        scores = model._replace(**overrides).forward(features, bag_offsets).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in (
        model.gradient(features, bag_offsets, labels)._asdict().items()
    ):
        weights, delta = getattr(model, name), 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_loss(**{name: weights + delta})
            - compute_loss(**{name: weights - delta})
        ) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_detects_single_spam_passage_in_unseen_documents(spark, classifier):
    documents_df = make_documents_df(
        spark, [(seed, make_example(seed)) for seed in range(40)]
    )
    for row in score_quality(documents_df, classifier).collect():
        assert row.predicted == 1 - row.doc_id % 2
        assert sum(row.attention) == pytest.approx(1, abs=1e-4)
        if not row.predicted:
            assert np.argmax(row.attention) == len(row.attention) - 1


def test_handles_edge_case_rows(spark, classifier):
    documents_df = with_clashes(make_documents_df(spark, edge_case_documents()))
    result = score_quality(documents_df, classifier).collect()
    filtered_df = filter_quality_documents(documents_df, classifier)

    assert len(result) == len(edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    assert all(row.score == 0 for row in result if not (row.text or "").strip())
    assert len({row.score for row in result if row.doc_id == 6}) == 1
    assert filtered_df.dtypes == documents_df.dtypes
    assert rows(filtered_df.select("text")) == sorted(
        (row.text,) for row in result if row.predicted
    )


def test_empty_input(spark, classifier):
    empty_df = make_documents_df(spark, [])
    empty_classifier = fit_quality_classifier(
        empty_df, make_df(spark, [], LABEL_SCHEMA)
    )
    scored_df = score_quality(
        make_documents_df(spark, [(1, "word"), (2, "")]), empty_classifier
    )
    assert rows(scored_df.select("doc_id", "score")) == [(1, 1.0), (2, 0.0)]
    assert score_quality(empty_df, classifier).collect() == []


def test_bounded_sample_respects_limit_regardless_of_partitioning(spark):
    ids_df = spark.range(2_000).toDF("doc_id")
    sample = rows(bounded_sample(ids_df, 100))
    assert len(sample) == 100
    assert rows(bounded_sample(ids_df.repartition(3), 100)) == sample
    assert (
        bounded_sample(ids_df.selectExpr("doc_id % 3 AS doc_id"), 1_000).count()
        <= 1_000
    )
