"""Compare connected components, triangles, packings and co-occurrence with brute-force results."""

import itertools
import math
import random
from collections import Counter

import pytest

from signfold.operators import cooccurrence
from signfold.operators.components import connected_components
from signfold.operators.cooccurrence import cooccurrence_edges
from signfold.operators.repair import repair_matchings
from signfold.queries import checks, structure
from signfold.sources.tables import SCHEMAS
from tests import brute_force
from tests.odd_tables import edge_case_tables
from tests.support import (
    collect_as_dict,
    make_edges_df,
    make_df,
    edge_case_graph,
    rows,
    settings,
    read_parquet_rows,
)


def expected_conflicts(edges):
    signs = brute_force.majority_signs(edges)
    triangles = brute_force.triangles(signs)
    return sorted(
        t for t in triangles if sum(signs[edge] for edge in brute_force.sides(t)) == 2
    )


def is_valid_repair(repaired, edges, matchings):
    graph_pairs = brute_force.simple_pairs(edges)
    candidates = {
        (solution, *pair)
        for solution, *endpoints in matchings
        for pair in brute_force.simple_pairs([endpoints]) & graph_pairs
    }
    return brute_force.is_maximal_packing(
        repaired, candidates, lambda row: [(row[0], vertex) for vertex in row[1:]]
    )


def test_connected_components_converges_quickly_on_long_path(spark, tiny_tasks, caplog):
    edges = edge_case_graph(1, n_edges=50) + [(v, v + 1) for v in range(1000, 1500)]
    with caplog.at_level("INFO", "signfold.operators.components"):
        labels = collect_as_dict(connected_components(make_edges_df(spark, edges)))
    assert labels == brute_force.components(edges)
    assert 1 < len(caplog.records) < 10


def test_repair_matchings_keeps_maximal_valid_subset(spark):
    tables = edge_case_tables()
    edges = tables["friend_edges"]
    matchings = tables["matchings"]
    matchings_df = make_df(spark, matchings, SCHEMAS["matchings"])
    repaired = rows(repair_matchings(make_edges_df(spark, edges), matchings_df))
    assert is_valid_repair(repaired, edges, matchings)


def test_matching_and_packing_queries_are_maximal_on_sample_tables(spark, small_tables):
    friend_edges = read_parquet_rows(small_tables, "friend_edges")
    conflicts = expected_conflicts(read_parquet_rows(small_tables, "signed_edges"))

    matching = rows(structure.maximal_matching(spark, small_tables))
    packing = rows(structure.conflict_triangle_packing(spark, small_tables))
    repaired = rows(checks.repair_matchings(spark, small_tables))

    assert brute_force.is_maximal_packing(
        matching, brute_force.simple_pairs(friend_edges), list
    )
    assert brute_force.is_maximal_packing(packing, conflicts, brute_force.sides)
    assert is_valid_repair(
        repaired, friend_edges, read_parquet_rows(small_tables, "matchings")
    )


def test_cooccurrence_handles_skewed_baskets_and_items(spark, tiny_tasks):
    rng = random.Random(5)
    baskets = {
        basket: {0, *rng.sample(range(80), rng.randrange(5))} for basket in range(60)
    }
    baskets |= {100: set(range(200)), 101: set(range(150, 180))}
    entries = [(basket, item) for basket, items in baskets.items() for item in items]
    dirty_df = make_df(
        spark, entries + entries[:30] + [(1, None), (None, 1)], "b bigint, i bigint"
    )

    pair_counts = Counter(
        pair
        for items in baskets.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    expected = sorted(pair for pair, n_baskets in pair_counts.items() if n_baskets > 1)
    assert rows(cooccurrence_edges(dirty_df, "b", "i")) == expected


def test_cooccurrence_bounds_candidate_pairs_for_similar_baskets(spark, monkeypatch):
    baskets = {
        basket: set(range(60)) - {basket} | {100 + basket // 2} for basket in range(20)
    }
    baskets |= {50: {0, 1, 200, 201, *range(300, 400)}, 51: {0, 200, 201}}
    entries = [(basket, item) for basket, items in baskets.items() for item in items]
    candidate_counts = []
    original_shortest_lists = cooccurrence._shortest_lists

    def record_candidate_counts(shared_df):
        lists_df = original_shortest_lists(shared_df)
        sizes = lists_df.groupBy("corner", "opposite").count().collect()
        candidate_counts.extend(math.comb(row["count"], 2) for row in sizes)
        return lists_df

    monkeypatch.setattr(cooccurrence, "_shortest_lists", record_candidate_counts)
    actual = rows(
        cooccurrence_edges(make_df(spark, entries, "b bigint, i bigint"), "b", "i")
    )

    pair_counts = Counter(
        pair
        for items in baskets.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    assert actual == sorted(
        pair for pair, n_baskets in pair_counts.items() if n_baskets > 1
    )
    assert 0 < sum(candidate_counts) <= pair_counts.total()
