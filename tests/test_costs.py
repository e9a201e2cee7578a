"""Tests for clustering costs and cluster sizes, using hand-computed cases and invariants."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signfold.operators.costs import (
    agreement_ratio,
    complete_cost,
    signed_cost,
    vertex_disagreements,
)
from signfold.operators.sizes import cluster_size_summary, largest_clusters
from tests import brute_force
from tests.support import (
    BRIDGED_TRIANGLES,
    NAN,
    make_edges_df,
    make_labels_df,
    enumerate_labels,
    collect_single_row,
    rows,
)

MIXED_SIGN_EDGES = [
    (1, 2, 2.5),
    (2, 3, 0.0),
    (1, 3, -1.0),
    (3, 4, -0.5),
    (4, 5),
    (2, 5),
]


@pytest.mark.parametrize(
    ("edges", "labels", "signed", "n_agree", "complete"),
    [
        pytest.param(BRIDGED_TRIANGLES, [1, 1, 1, 4, 4, 4], 1, 6, 1, id="two groups"),
        pytest.param(BRIDGED_TRIANGLES, [1] * 6, 0, 7, 8, id="one group"),
        pytest.param(BRIDGED_TRIANGLES, [], 7, 0, 7, id="no labels"),
        pytest.param(MIXED_SIGN_EDGES, [1, 1, 1, 4, 4], 2, 3, 2, id="signs"),
        pytest.param([(1, 2, NAN), (2, 3, NAN)], [1, 1, 3], 1, 0, 1, id="nan"),
        pytest.param([(1, 2), (2, 1)], [1, 1], 0, 2, -1, id="both ways"),
        pytest.param([(1, 1)], [1], 0, 1, -1, id="loop"),
    ],
)
def test_costs(spark, edges, labels, signed, n_agree, complete):
    edges_df = make_edges_df(spark, edges)
    labels_df = make_labels_df(spark, enumerate_labels(labels))
    assert signed_cost(edges_df, labels_df).first().cost == signed
    assert agreement_ratio(edges_df, labels_df).first().n_agree == n_agree
    assert complete_cost(edges_df, labels_df).first().cost == complete


@settings(max_examples=6, deadline=None, database=None)
@given(
    edges=st.lists(
        st.tuples(st.integers(1, 8), st.integers(1, 8)), min_size=5, max_size=25
    ),
    labels=st.lists(st.integers(1, 3), min_size=8, max_size=8),
)
def test_complete_cost_counts_disagreeing_pairs_on_simple_graph(spark, edges, labels):
    pairs = sorted(brute_force.simple_pairs(edges))
    edges_df = make_edges_df(spark, pairs)
    labels_df = make_labels_df(spark, enumerate_labels(labels))
    labels_by_vertex = {v: labels[v - 1] for v in brute_force.vertices(pairs)}
    expected = brute_force.complete_cost(pairs, labels_by_vertex)

    assert complete_cost(edges_df, labels_df).first().cost == expected
    disagreement_rows = vertex_disagreements(edges_df, labels_df).collect()
    assert sum(row.disagreements for row in disagreement_rows) == 2 * expected


def test_complete_cost_can_exceed_32_bits(spark):
    n = 100_000
    path_edges_df = spark.range(1, n).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
    )
    single_cluster_df = spark.range(1, n + 1).withColumn(
        "cluster_id", F.lit(0).cast("bigint")
    )
    assert complete_cost(path_edges_df, single_cluster_df).first().cost == n * (
        n - 1
    ) // 2 - (n - 1)


def test_cluster_sizes_for_single_assignment(spark):
    labels_df = make_labels_df(spark, enumerate_labels([9, 9, 9, 5, 5, 4, 4, 7]))
    assert rows(largest_clusters(labels_df, k=2)) == [(1, 9, 3), (2, 4, 2)]
    assert collect_single_row(cluster_size_summary(labels_df)) == (8, 4, 1, 2, 3)
