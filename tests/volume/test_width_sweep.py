"""Check that the number of rows written does not grow with the number of sweep steps."""

from signfold.operators.bucket import bucket_width_sweep
from tests.support import make_edges_df, recorded_writes, rows


def test_labels_are_not_rewritten_in_every_step(spark):
    edges = [(v, v + 1) for v in range(0, 400, 2)]
    with recorded_writes() as writes:
        scores_df = bucket_width_sweep(make_edges_df(spark, edges), [1, 1 / 10])

    assert rows(scores_df) == [(1, 200, 2, 0), (10, 200, 2, 0)]
    # Rows written: vertices and final labels, plus each width's votes, label updates and one merge of the updates.
    assert sum(n_rows for _, n_rows, _ in writes) <= 2 * 400 + 2 * 3 * 200
