"""Check that operators avoid unnecessary scans and shuffles."""

import itertools
import re
from unittest import mock

import pytest

from signfold.learning.same_group import predict_same_group
from signfold.operators.graph import graph_profile
from signfold.operators.labelings import WideAssignments
from signfold.operators.validation import verify_clusterings
from signfold.plans.scratch import materialize
from signfold.sources.tables import SCHEMAS
from tests.support import (
    BRIDGED_TRIANGLES,
    NAN,
    make_edges_df,
    make_df,
    get_physical_plan,
    recorded_writes,
    rows,
)


def get_physical_operators(df):
    """Return the operator names in the physical plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_graph_profile_scans_input_once(spark):
    edges = [
        (1, 2, 1.0),
        (2, 1, 0.0),
        (2, 3, -1.0),
        (2, 3, NAN),
        (4, 4),
        (5, None),
        (None, None),
    ]
    profile_df = graph_profile(materialize(make_edges_df(spark, edges)))

    assert get_physical_operators(profile_df).count("Scan") == 1
    assert profile_df.first().asDict() == {
        "n_skipped": 2,
        "n_edges": 5,
        "n_vertices": 4,
        "n_loops": 1,
        "n_positive": 2,
        "n_zero": 1,
        "n_negative": 1,
        "n_nan": 1,
        "n_pairs": 2,
        "n_mutual_pairs": 1,
    }


def test_only_valid_solutions_are_scored(spark):
    assignments = [(vertex, vertex // 4) for vertex in range(1, 7)]
    solutions = {
        "gap": assignments[1:],
        "repeat": assignments + assignments[:1],
        "whole": assignments,
    }
    input_rows = [(name, *row) for name, labels in solutions.items() for row in labels]
    clusterings_df = make_df(spark, input_rows, SCHEMAS["clusterings"])
    patcher = mock.patch.object(
        WideAssignments, "scores", autospec=True, side_effect=WideAssignments.scores
    )
    with patcher as scores_spy:
        results_df = verify_clusterings(
            make_edges_df(spark, BRIDGED_TRIANGLES), clusterings_df
        )

    assert [call.args[0].names for call in scores_spy.call_args_list] == [("whole",)]
    assert rows(results_df) == [
        ("gap", False, "coverage_gaps", None),
        ("repeat", False, "duplicate_assignments", None),
        ("whole", True, None, 1),
    ]


def test_feature_extraction_skips_edges_unrelated_to_labeled_pairs(spark):
    unrelated_edges = list(itertools.combinations(range(100, 130), 2))
    labeled_pairs_df = make_df(
        spark, [(1, 2, True), (1, 4, False)], SCHEMAS["judged_pairs"]
    )
    with recorded_writes() as writes:
        prediction = predict_same_group(
            make_edges_df(spark, BRIDGED_TRIANGLES + unrelated_edges), labeled_pairs_df
        )

    assert [row[:2] for row in rows(prediction.scores)] == [(1, 4)]
    assert max(n_rows for _, n_rows, _ in writes) <= len(BRIDGED_TRIANGLES)
