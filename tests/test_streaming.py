"""Check streaming job results across multiple batches, including recovery from a mid-batch failure."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from signfold.streaming import feeds
from signfold.streaming.agreement import DailyAgreementStream
from signfold.streaming.cluster_cost import ClusterCostStream
from signfold.streaming.degrees import VertexDegreeStream
from signfold.streaming.ingest import EdgeFileIngest
from signfold.streaming.sign_flips import SignFlipStream
from tests.support import NAN, make_edges_df, make_df, make_labels_df, rows

REMOVED = "removed"


def make_change(change_id, pair, weight, hour, delay=0):
    changed_at = datetime(2025, 3, 3) + timedelta(hours=hour)
    arrived_at = changed_at + timedelta(hours=delay)
    is_removed = weight == REMOVED
    return (
        change_id,
        *pair,
        None if is_removed else weight,
        is_removed,
        changed_at,
        arrived_at,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that starts a new job per batch, failing and restarting once on the last batch."""

    def run_batches(make_job, source, batches, fail_after):
        input_dir = f"{tmp_path}/inbox"
        job_dir = f"{tmp_path}/job"
        for batch in batches:
            batch_df = make_df(spark, batch, source.schema)
            batch_df.write.format(source.file_format).mode("append").save(input_dir)
            if batch is batches[-1]:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    fail_after_write(make_job(job_dir), *fail_after).catch_up(
                        source.stream(spark, input_dir)
                    )
            job = make_job(job_dir)
            job.catch_up(source.stream(spark, input_dir))
        return job

    return run_batches


def fail_after_write(job, table_name, method_name):
    """Patch a job to raise immediately after writing to the given table."""
    table = getattr(job, table_name)
    original_write = getattr(table, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    setattr(table, method_name, write_then_fail)
    return job


def test_degrees(spark, deliver):
    job = deliver(
        lambda job_dir: VertexDegreeStream(spark, job_dir),
        feeds.SIGNED_EDGE_SOURCE,
        [[(1, 2, None), (1, 1, -1.0), (9, None, 1.0)], [(1, 2, 0.0), (3, 2, NAN)]],
        fail_after=("degrees", "upsert"),
    )
    assert rows(job.result()) == [(1, 2, 2), (2, 2, 1), (3, 0, 1)]


def test_file_ingest(spark, deliver):
    # The malformed lines are synthetic test data.
    job = deliver(
        lambda job_dir: EdgeFileIngest(spark, job_dir),
        feeds.EDGE_FILE_SOURCE,
        [
            [("1,2",), ("src,dst",), ("",)],
            [("1,2",), ("1,2,-3",), ("2,1",), ("1,2,x",)],
        ],
        fail_after=("quarantine", "append"),
    )
    assert rows(job.result()) == [(1, 2, 2, 1), (2, 1, 1, 0)]
    assert rows(job.edges.read()) == [(1, 2, -3), (1, 2, 1), (1, 2, 1), (2, 1, 1)]
    assert rows(job.quarantine.read().select("line")) == [("1,2,x",), ("src,dst",)]


def test_daily_agreement(spark, deliver):
    first = make_change(1, (1, 2), 1.0, hour=1)
    recent = make_change(2, (1, 3), 1.0, hour=60)
    on_time = make_change(3, (1, 3), -1.0, 40, delay=24)
    too_late = make_change(4, (1, 2), 1.0, 40, delay=25)
    job = deliver(
        lambda job_dir: DailyAgreementStream(job_dir, make_labels_df(spark, {2: 1})),
        feeds.CHANGE_SOURCE,
        [
            [first, first, recent, make_change(5, (1, 2), REMOVED, hour=61)],
            [first, recent, on_time, too_late, make_change(6, (2, 1), None, hour=70)],
        ],
        fail_after=("late", "append"),
    )
    assert rows(job.result()) == [
        (date(2025, 3, 3), 1, 1, 1.0),
        (date(2025, 3, 4), 1, 1, 1.0),
        (date(2025, 3, 5), 2, 1, 0.5),
    ]
    assert rows(job.late.read()) == [too_late]


def test_cluster_cost(spark, deliver):
    edges_df = make_edges_df(spark, [(1, 2), (1, 2), (1, 3), (3, 1), (4, 1)])
    sign_flip = make_change(2, (1, 2), -1.0, hour=5)
    job = deliver(
        lambda job_dir: ClusterCostStream(
            job_dir, edges_df, make_labels_df(spark, {2: 1})
        ),
        feeds.CHANGE_SOURCE,
        [
            [
                sign_flip,
                make_change(3, (3, 1), REMOVED, hour=5),
                make_change(4, (4, 1), REMOVED, hour=5),
            ],
            [
                sign_flip,
                make_change(1, (3, 1), 1.0, hour=5, delay=9),
                make_change(5, (4, 1), -1.0, hour=6),
            ],
        ],
        fail_after=("pairs", "upsert"),
    )
    assert rows(job.result()) == [(1, 2, 2), (4, 1, 0)]


def test_late_changes_update_sign_flips(spark, deliver):
    initial_changes = [
        make_change(10 * pair[0] + hour, pair, weight, hour)
        for pair in [(1, 2), (2, 1), (3, 3)]
        for hour, weight in [(1, 1.0), (3, -1.0)]
    ]
    late_changes = [
        make_change(12, (1, 2), NAN, 2, delay=99),
        make_change(22, (2, 1), REMOVED, 2, delay=99),
    ]
    job = deliver(
        lambda job_dir: SignFlipStream(spark, job_dir),
        feeds.CHANGE_SOURCE,
        [initial_changes, late_changes + initial_changes],
        fail_after=("history", "append"),
    )
    assert rows(job.result()) == [(12, 1, 2, -1, 11), (33, 3, 3, -1, 31)]
    assert job.history.read().count() == 8


def test_sign_flips_for_hot_key_exceeding_one_window_partition(
    spark, tmp_path, tiny_tasks
):
    changes = [
        make_change(change_id, (1, 2), (-1.0) ** change_id, hour=0)
        for change_id in range(200)
    ]
    job = SignFlipStream(spark, str(tmp_path))
    feeds.replay(
        make_df(spark, changes, feeds.CHANGE_SOURCE.schema), feeds.CHANGE_SOURCE, job
    )
    assert rows(job.result()) == [(n, 1, 2, (-1) ** n, n - 1) for n in range(1, 200)]
