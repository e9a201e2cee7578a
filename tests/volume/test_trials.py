"""Check that trials write each label update only once."""

from signfold.operators.bucket import bucket_trials
from tests.support import make_edges_df, recorded_writes, rows


def test_label_update_is_written_once_per_trial(spark):
    edges = [(v, v + 1) for v in range(0, 200, 2)]
    with recorded_writes() as writes:
        labels_df = bucket_trials(make_edges_df(spark, edges), width=1 / 3)

    assert rows(labels_df) == [
        (trial, v, v | 1) for trial in range(5) for v in range(200)
    ]
    # Rows written: vertices and final labels, votes keyed by each endpoint, and five trials' label updates.
    assert sum(n_rows for _, n_rows, _ in writes) == 2 * 200 + 2 * 100 + 5 * 100
