"""Check that trial scoring reuses the votes already partitioned by the sweep."""

from signfold.operators.bucket import bucket_trial_scores, bucket_trials
from signfold.operators.labelings import WideAssignments
from tests.support import (
    make_edges_df,
    graph_with_hubs,
    get_physical_plan,
    rows,
    shuffled_columns,
)


def test_trial_scoring_does_not_reshuffle_edges(spark, several_parts):
    edges_df = make_edges_df(spark, graph_with_hubs(6))
    scores_df = bucket_trial_scores(edges_df, 2, 1).drop("best_signed", "best_complete")

    assert not any(
        "dst" in columns for columns in shuffled_columns(get_physical_plan(scores_df))
    )
    trial_labels = WideAssignments.of(bucket_trials(edges_df, 2, 1), "trial", range(2))
    assert rows(scores_df) == rows(
        trial_labels.scores(edges_df).select(*scores_df.columns)
    )
