"""Check that scoring multiple clusterings does not sort the edges."""

from signfold.operators.labelings import WideAssignments
from tests.support import (
    BRIDGED_TRIANGLES,
    NAN,
    make_edges_df,
    make_df,
    get_physical_plan,
    rows,
    settings,
)


def test_edge_scores_avoids_sort_merge_join_when_broadcast_is_disabled(
    spark, several_parts
):
    edges_df = make_edges_df(
        spark,
        BRIDGED_TRIANGLES + [(1, 2, 1e-300), (1, 6, -1e-300), (1, 3, NAN), (2, 5, 0.0)],
    )
    assignments = [("halves", vertex, vertex // 4) for vertex in range(1, 7)]
    labels_df = make_df(
        spark, assignments, "method string, id bigint, cluster_id bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = WideAssignments.of(
            labels_df, "method", ["halves", "none"]
        ).edge_scores(edges_df)
        assert "SortMergeJoin" not in get_physical_plan(scores_df)
        assert rows(scores_df) == [("halves", 11, 8, 8, 3), ("none", 11, 0, 1, 9)]
