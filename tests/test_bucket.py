"""Tests for clustering by greedy merges in rank-bucket order."""

import pytest

from signfold.functions.ranks import murmur_rank
from signfold.operators.bucket import (
    best_bucket_trial,
    bucket_clustering,
    bucket_trial_scores,
    bucket_trials,
    multilevel_bucket_clustering,
)
from signfold.operators.merges import merge_gains
from signfold.queries import clustering
from tests import brute_force
from tests.support import (
    BRIDGED_TRIANGLES,
    NAN,
    collect_as_dict,
    make_edges_df,
    make_df,
    make_ids_df,
    make_labels_df,
    enumerate_labels,
    edge_case_graph,
    rows,
    read_parquet_rows,
)

# Each case is (edges, buckets, expected labels), with buckets and labels listed for vertices 1, 2, 3.
SWEEP_CASES = {
    "mutual choices swap": ([(1, 2), (2, 1)], [0, 0], [2, 1]),
    "one hop per bucket": ([(1, 2), (2, 3)], [0, 0, 1], [2, 3, 3]),
    "followers move along": ([(1, 2), (2, 3)], [0, 1, 2], [3, 3, 3]),
    "smallest label wins": ([(1, 3), (1, 2)], [0, 1, 1], [2, 2, 3]),
    "zero gain merges": ([(1, 2), (1, 2, -9.0)], [0, 1], [2, 2]),
    "zero weight is positive": ([(1, 2, 0.0)], [0, 1], [2, 2]),
    "negative gain repels": ([(1, 2, -1.0)], [0, 1], [1, 2]),
    "nan repels": ([(1, 2, NAN)], [0, 1], [1, 2]),
    "only the source chooses": ([(2, 1)], [0, 1], [1, 1]),
    "own label is a candidate": ([(1, 2), (2, 1), (2, 3)], [0, 1, 2], [2, 2, 3]),
    "a triangle can split": ([(1, 2), (1, 3), (2, 3)], [0, 0, 1], [2, 3, 3]),
    "no bucket means no choice": ([(1, 2), (2, 3)], [0], [2, 2, 3]),
}


@pytest.fixture(scope="module")
def swept_cases(spark):
    """Run all cases in one sweep using disjoint id ranges, and return the labels for each case."""
    offsets = {name: 10 * index for index, name in enumerate(SWEEP_CASES)}
    edges, buckets = [], []
    for name, offset in offsets.items():
        case_edges, case_buckets, _ = SWEEP_CASES[name]
        edges += [(a + offset, b + offset, *weight) for a, b, *weight in case_edges]
        buckets += [
            (v + offset, bucket) for v, bucket in enumerate_labels(case_buckets).items()
        ]
    ranks_df = make_df(spark, buckets, "id bigint, bucket int")
    labels = collect_as_dict(
        bucket_trials(make_edges_df(spark, edges), ranks=ranks_df).drop("trial")
    )
    return {
        name: [labels[v] - offset for v in sorted(labels) if offset < v < offset + 10]
        for name, offset in offsets.items()
    }


@pytest.mark.parametrize("name", SWEEP_CASES)
def test_sweep_assigns_expected_labels(swept_cases, name):
    assert swept_cases[name] == SWEEP_CASES[name][2]


def test_signed_and_complete_costs_can_select_different_trials(spark):
    scores = (
        bucket_trial_scores(make_edges_df(spark, BRIDGED_TRIANGLES))
        .orderBy("trial")
        .collect()
    )
    assert [row.signed_cost for row in scores] == [0, 2, 0, 2, 2]
    assert [row.complete_cost for row in scores[:2]] == [8, 4]
    assert [row.trial for row in scores if row.best_signed] == [0]
    assert not scores[0].best_complete


def test_selects_first_lowest_cost_trial_and_keeps_isolated_vertices_as_singletons(
    spark,
):
    best = best_bucket_trial(
        make_edges_df(spark, BRIDGED_TRIANGLES),
        vertices=make_ids_df(spark, [1, 9, None]),
    )
    assert (best.trial, best.cost) == (0, 0)
    assert collect_as_dict(best.assignment) == {**enumerate_labels([6] * 6), 9: 9}


def test_custom_parameters_match_brute_force_on_skewed_graph(spark, tiny_tasks):
    edges = (
        edge_case_graph(7)
        + [(0, v) for v in range(40)]
        + [(v, 0) for v in range(100, 160)]
    )
    labels_df = bucket_clustering(
        make_edges_df(spark, edges), 2, 0.4, 7, rank=murmur_rank
    )
    assert collect_as_dict(labels_df) == brute_force.best_sweep(
        edges, 2, 7, 0.4, brute_force.murmur_rank
    )


@pytest.mark.parametrize(
    "edges", [edge_case_graph(8), [(1, 1), (2, 3, -1.0)], []], ids=len
)
def test_multilevel_matches_brute_force(spark, edges):
    labels_df = multilevel_bucket_clustering(make_edges_df(spark, edges), width=0.5)
    assert collect_as_dict(labels_df) == brute_force.multilevel(edges, width=0.5)


def test_multilevel_query_matches_brute_force_on_sample_tables(spark, small_tables):
    labels = collect_as_dict(
        clustering.multilevel_bucket_clustering(spark, small_tables)
    )
    assert labels == brute_force.multilevel(
        read_parquet_rows(small_tables, "signed_edges")
    )


@pytest.mark.parametrize(
    "options", [{"trials": 0}, {"width": 0}, {"width": -1}, {"width": NAN}]
)
def test_invalid_parameters_are_rejected(spark, options):
    with pytest.raises(ValueError):
        bucket_clustering(make_edges_df(spark, BRIDGED_TRIANGLES), **options)


def test_gains_can_be_limited_to_active_vertices(spark):
    edges_df = make_edges_df(spark, [(1, 2), (1, 3, -1.0), (2, 1), (3, 1)])
    gains_df = merge_gains(
        edges_df, make_labels_df(spark, {3: 2}), active=make_ids_df(spark, [1, 3])
    )
    assert rows(gains_df) == [(1, 2, 1, 1, 0)]
