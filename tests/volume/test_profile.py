"""Check that graph profiling keeps the aggregation state per vertex pair small."""

import re

from signfold.operators.graph import graph_profile
from tests.support import NAN, make_edges_df, collect_single_row, get_physical_plan


def test_graph_profile_uses_two_aggregates_per_pair(spark):
    edges = [
        (0, 1, 1.0),
        (1, 0, NAN),
        (2, 2, 0.0),
        (3, 4, -1.0),
        (None, 1, 1.0),
        (2, None, 1.0),
    ]
    profile_df = graph_profile(make_edges_df(spark, edges))

    assert set(
        re.findall(r"Keys \[2\].*\nFunctions \[(\d+)\]", get_physical_plan(profile_df))
    ) == {"2"}
    assert collect_single_row(profile_df) == (2, 4, 5, 1, 1, 1, 1, 1, 2, 1)
