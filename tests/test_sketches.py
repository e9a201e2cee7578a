"""Check that approximate results are within their documented error bounds."""

import random
from collections import Counter

import pytest

from signfold.operators import sketches
from signfold.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    collect_as_dict,
    make_edges_df,
    make_df,
    edge_case_graph,
    collect_single_row,
    rows,
)

GRAPHS = {
    "large": edge_case_graph(1, 30_000, 120_000),
    "small": edge_case_graph(2),
    "empty": [(None, 1)],
}


@pytest.fixture(scope="module", params=GRAPHS)
def graph(request, spark):
    """Return a test graph as a DataFrame and as cleaned edge tuples."""
    edges = GRAPHS[request.param]
    return make_edges_df(spark, edges), brute_force.clean_edges(edges)


def count_degrees(edges):
    return Counter(vertex for edge in edges for vertex in edge[:2])


def test_graph_size(graph):
    edges_df, edges = graph
    n_edges, n_vertices, n_pairs = collect_single_row(
        sketches.approx_graph_size(edges_df)
    )
    assert n_edges == len(edges)
    assert n_vertices == pytest.approx(len(brute_force.vertices(edges)), rel=0.05)
    assert n_pairs == pytest.approx(len(brute_force.simple_pairs(edges)), rel=0.05)


def test_degree_quantiles(graph):
    edges_df, edges = graph
    degrees = sorted(count_degrees(edges).values())
    quantiles = collect_as_dict(sketches.approx_degree_quantiles(edges_df))

    assert sorted(quantiles) == ([250, 500, 900, 990, 999] if edges else [])
    for permille, degree in quantiles.items():
        target_rank, tolerance = len(degrees) * permille / 1000, len(degrees) / 2000 + 1
        assert degree in {
            d
            for rank, d in enumerate(degrees, 1)
            if abs(rank - target_rank) <= tolerance
        }


def test_hub_vertices(graph):
    edges_df, edges = graph
    hubs = {
        v: degree
        for v, degree in count_degrees(edges).items()
        if 200 * degree >= len(edges)
    }
    assert collect_as_dict(sketches.approx_hub_vertices(edges_df)) == hubs


@pytest.mark.parametrize("error", [0.05, 0.3])
def test_conflict_triangles(graph, error):
    edges_df, edges = graph
    pairs = brute_force.simple_pairs(edges)
    n_wedges, n_triangles, n_conflicts = collect_single_row(
        sketches.approx_conflict_triangles(edges_df, error)
    )

    assert n_wedges == sum(d * (d - 1) // 2 for d in count_degrees(pairs).values())
    assert n_triangles == pytest.approx(len(brute_force.triangles(pairs)), rel=error)
    assert n_conflicts == n_wedges - 3 * n_triangles >= 0


def test_sampled_costs(spark, graph):
    edges_df, edges = graph
    rng = random.Random(3)
    vertex_ids = sorted(brute_force.vertices(edges))
    solutions = {
        "blocks": {v: v // 6 for v in vertex_ids},
        "half listed": {v: 0 for v in vertex_ids if rng.random() < 0.5},
        "void": {},
    }
    entries = [
        (name, *row) for name, labels in solutions.items() for row in labels.items()
    ]
    entries += [(name, 1, None) for name in solutions]
    clusterings_df = make_df(spark, entries, SCHEMAS["clusterings"])

    estimates = rows(sketches.sampled_signed_costs(edges_df, clusterings_df))

    assert [row[:2] for row in estimates] == [(name, len(edges)) for name in solutions]
    for name, _, estimate in estimates:
        exact_cost = brute_force.signed_cost(
            edges, {v: v for v in vertex_ids} | solutions[name]
        )
        assert estimate == pytest.approx(exact_cost, abs=0.01 * len(edges))
