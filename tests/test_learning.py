"""Tests for model accuracy on held-out pairs and for label leakage from those pairs."""

import statistics

import pytest

from signfold.jobs.clustering import cluster_by_learned_signs
from signfold.learning.edge_signs import predict_edge_signs
from signfold.learning.same_group import predict_same_group
from signfold.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import (
    collect_as_dict,
    make_edges_df,
    make_df,
    edge_case_graph,
    rows,
    read_parquet_rows,
)


def is_held_out(a, b):
    return (a ^ b) % 5 == 0


def held_out_signs(edges):
    return {
        pair: sign
        for pair, sign in brute_force.majority_signs(edges).items()
        if is_held_out(*pair)
    }


def held_out_labels(judged_pairs):
    signed_edges = [
        (a, b, 1 if same_group else -1)
        for a, b, same_group in judged_pairs
        if same_group is not None
    ]
    return held_out_signs(signed_edges)


def collect_scores(prediction):
    return {(a, b): score for a, b, score in rows(prediction.scores)}


def check_accuracy(prediction, true_labels, min_auc):
    scores = collect_scores(prediction)
    auc = brute_force.area_under_curve(scores, true_labels)
    assert scores.keys() == true_labels.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert auc >= min_auc
    assert prediction.auc == pytest.approx(auc, abs=0.005)


def test_edge_sign_model_meets_auc_threshold(spark, medium_tables):
    prediction = predict_edge_signs(read_table(spark, medium_tables, "signed_edges"))
    check_accuracy(
        prediction,
        held_out_signs(read_parquet_rows(medium_tables, "signed_edges")),
        0.8,
    )


def test_same_group_model_meets_auc_threshold(spark, medium_tables):
    edges_df = read_table(spark, medium_tables, "friend_edges")
    prediction = predict_same_group(
        edges_df, read_table(spark, medium_tables, "judged_pairs")
    )
    check_accuracy(
        prediction,
        held_out_labels(read_parquet_rows(medium_tables, "judged_pairs")),
        0.85,
    )


def test_clustering_by_learned_signs_recovers_groups(spark, medium_tables, tmp_path):
    edges_df = read_table(spark, medium_tables, "friend_edges")
    judged_pairs_df = read_table(spark, medium_tables, "judged_pairs")
    labels = collect_as_dict(
        cluster_by_learned_signs(edges_df, judged_pairs_df, f"{tmp_path}/signs")
    )

    friend_edges = read_parquet_rows(medium_tables, "friend_edges")
    signs = rows(spark.read.parquet(f"{tmp_path}/signs"))
    assert labels.keys() == brute_force.vertices(friend_edges)
    assert [row[:2] for row in signs] == sorted(brute_force.simple_pairs(friend_edges))

    correct_by_class = {True: [], False: []}
    for (a, b), same_group in held_out_labels(
        read_parquet_rows(medium_tables, "judged_pairs")
    ).items():
        correct_by_class[same_group].append(
            (a in labels and labels[a] == labels.get(b)) == same_group
        )
    assert statistics.mean(map(statistics.mean, correct_by_class.values())) >= 0.78


def test_held_out_weights_do_not_leak_into_scores(spark):
    edges = brute_force.clean_edges(edge_case_graph(1, 90, 900))
    held_out = held_out_signs(edges)
    training_edges = [edge for edge in edges if not is_held_out(*edge[:2])]
    flipped_edges = [
        (*pair, -1.0 if is_positive else 1.0) for pair, is_positive in held_out.items()
    ]
    tie_edges = [(a, b, -weight) for a, b, weight in flipped_edges[:20]]

    baseline_scores = collect_scores(predict_edge_signs(make_edges_df(spark, edges)))
    flipped_scores = collect_scores(
        predict_edge_signs(
            make_edges_df(spark, training_edges + flipped_edges + tie_edges)
        )
    )

    assert len(flipped_scores) == len(baseline_scores) - len(tie_edges)
    assert flipped_scores == pytest.approx(
        {pair: baseline_scores[pair] for pair in flipped_scores}, abs=1e-9
    )


def test_held_out_labels_do_not_leak_into_scores(spark):
    edges = edge_case_graph(2, 90, 900)
    judged_pairs = [
        (a, b, weight > 0)
        for a, b, weight in brute_force.clean_edges(edge_case_graph(3, 100, 400))
    ]
    flipped_pairs = [
        (a, b, same_group != is_held_out(a, b)) for a, b, same_group in judged_pairs
    ]

    def predict(pairs):
        judged_pairs_df = make_df(spark, pairs, SCHEMAS["judged_pairs"])
        return collect_scores(
            predict_same_group(make_edges_df(spark, edges), judged_pairs_df)
        )

    baseline_scores = predict(judged_pairs)
    assert baseline_scores.keys() == held_out_labels(judged_pairs).keys()
    assert predict(flipped_pairs) == pytest.approx(baseline_scores, abs=1e-9)


@pytest.mark.parametrize(
    "training", [[], [(1, 2, True)], [(1, 2, True), (5, 6, False)]], ids=len
)
def test_insufficient_training_data_still_returns_probability(spark, training):
    judged_pairs_df = make_df(spark, training + [(1, 4, True)], SCHEMAS["judged_pairs"])
    prediction = predict_same_group(make_edges_df(spark, []), judged_pairs_df)
    assert 0 < collect_scores(prediction)[1, 4] < 1
    assert prediction.auc is None
