"""Tests for the clustering and matching validators, which report the first failed check."""

from signfold.operators.validation import (
    coverage_gaps,
    duplicate_assignments,
    duplicate_matches,
    foreign_matches,
    overmatched_vertices,
    verify_clustering,
    verify_clusterings,
    verify_matching,
    verify_matchings,
)
from signfold.sources.tables import SCHEMAS
from tests.support import (
    BRIDGED_TRIANGLES,
    make_edges_df,
    make_df,
    make_labels_df,
    collect_single_row,
    rows,
)

TWO_GROUPS = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4)]


def assert_validation_results(spark, validator, table_name, edges, cases):
    entries = [
        (name, *row) for name, (input_rows, _) in cases.items() for row in input_rows
    ]
    results_df = validator(
        make_edges_df(spark, edges),
        make_df(spark, entries, SCHEMAS[table_name]),
        list(cases),
    )
    expected = {name: result for name, (_, result) in cases.items()}
    assert {row[0]: row[1:] for row in rows(results_df)} == expected


def test_clustering_validation_results(spark):
    duplicate_error = (False, "duplicate_assignments", None)
    coverage_error = (False, "coverage_gaps", None)
    cases = {
        "valid": (TWO_GROUPS, (True, None, 1)),
        "nulls are skipped": (TWO_GROUPS + [(None, 1), (1, None)], (True, None, 1)),
        "same label twice": (TWO_GROUPS + [(1, 1)], duplicate_error),
        "missing": (TWO_GROUPS[:-1], coverage_error),
        "unknown": (TWO_GROUPS + [(7, 7)], coverage_error),
        "missing and unknown": (TWO_GROUPS[:-1] + [(7, 7)], coverage_error),
        "twice and missing": (TWO_GROUPS[:-1] + [(1, 1)], duplicate_error),
        "empty": ([], coverage_error),
    }
    assert_validation_results(
        spark, verify_clusterings, "clusterings", BRIDGED_TRIANGLES, cases
    )


def test_matching_validation_results(spark):
    cases = {
        "perfect": ([(2, 1), (3, 4), (5, 6)], (True, None, 3)),
        "not maximal": ([(1, 2)], (True, None, 1)),
        "empty": ([], (True, None, 0)),
        "reversed repeat": ([(1, 2), (2, 1)], (False, "duplicate_matches", None)),
        "foreign and overmatched": ([(1, 6), (1, 2)], (False, "foreign_matches", None)),
        "overmatched": ([(1, 2), (2, 3)], (False, "overmatched_vertices", None)),
        "loop of the graph": ([(1, 1)], (False, "overmatched_vertices", None)),
        "foreign loop": ([(2, 2)], (False, "foreign_matches", None)),
    }
    assert_validation_results(
        spark, verify_matchings, "matchings", BRIDGED_TRIANGLES + [(1, 1)], cases
    )


def test_single_clustering_checks(spark):
    edges_df = make_edges_df(spark, BRIDGED_TRIANGLES)
    invalid_df = make_labels_df(spark, TWO_GROUPS[:-1] + [(7, 7), (1, 2), (1, 2)])
    assert collect_single_row(
        verify_clustering(edges_df, make_labels_df(spark, TWO_GROUPS))
    ) == (True, None, 1)
    assert rows(duplicate_assignments(invalid_df)) == [(1, 3, 2)]
    assert rows(coverage_gaps(edges_df, invalid_df)) == [(6, "missing"), (7, "unknown")]


def test_single_matching_checks(spark):
    edges_df = make_edges_df(spark, BRIDGED_TRIANGLES)
    invalid_df = make_edges_df(spark, [(1, 2), (2, 1), (6, 3)])
    assert collect_single_row(verify_matching(edges_df, make_edges_df(spark, []))) == (
        True,
        None,
        0,
    )
    assert rows(duplicate_matches(invalid_df)) == [(1, 2, 2)]
    assert rows(foreign_matches(edges_df, invalid_df)) == [(3, 6)]
    assert rows(overmatched_vertices(invalid_df)) == [(1, 2), (2, 2)]
