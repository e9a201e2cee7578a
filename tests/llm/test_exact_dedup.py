"""Tests for streaming exact deduplication.

The largest ID for each text is kept across micro-batches, restarts and hash collisions.
"""

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signfold.llm.exact_dedup import DOCUMENTS, ExactDedupStream, deduplicate
from tests.llm.corpus import make_documents_df, edge_case_documents, with_clashes
from tests.support import make_arrow_table


def expected_decisions(documents):
    ids_by_text = defaultdict(list)
    for doc_id, text in documents:
        ids_by_text[text or ""].append(doc_id)
    decisions = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        decisions.update(
            (doc_id, ids[0], len(ids), k == 0) for k, doc_id in enumerate(ids)
        )
    return decisions


def collect_decisions(job):
    return Counter(map(tuple, job.result().drop("digest").collect()))


def test_deduplicates_edge_case_rows(spark, tiny_tasks):
    records = (
        edge_case_documents()
        + [(k, "hot") for k in range(100, 160)]
        + [(20, "Hot"), (21, "hot ")]
    )
    documents_df = with_clashes(make_documents_df(spark, records))
    job = deduplicate(documents_df)
    deduplicated_df = job.kept_rows()

    expected = expected_decisions(records)
    assert collect_decisions(job) == expected
    assert job.result().filter("doc_id = 1").first().digest == hashlib.sha256().digest()
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected_ids = Counter(
        doc_id for doc_id, _, _, is_kept in expected.elements() if is_kept
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_recovers_state_after_failure_and_resolves_hash_collisions(
    spark, tmp_path, monkeypatch
):
    """Use text length as the digest so that most distinct texts collide."""
    batches = [
        [(5, "aa"), (1, "bb"), (2, "aa"), (3, "unique")],
        [(9, "bb"), (4, "aa"), (6, "cc"), (7, "cc"), (8, "unique"), (0, "x")],
    ]
    input_dir = tmp_path / "in box [1]"
    input_dir.mkdir()

    def create_job():
        return ExactDedupStream(
            spark,
            str(tmp_path / "job"),
            digest=lambda text: F.unhex(F.hex(F.length(text))),
        )

    def failing_append(*_, **__):
        raise OSError("made-up failure")

    pq.write_table(
        make_arrow_table(batches[0], DOCUMENTS), input_dir / "z first.parquet"
    )
    job = create_job()
    job.catch_up(job.stream(str(input_dir)))

    pq.write_table(
        make_arrow_table(batches[1], DOCUMENTS), input_dir / "a 100%.parquet"
    )
    monkeypatch.setattr(job._files, "append", failing_append)
    with pytest.raises(Exception, match="made-up failure"):
        job.catch_up(job.stream(str(input_dir)))
    assert collect_decisions(job) == expected_decisions(batches[0])

    job = create_job()
    job.catch_up(job.stream(str(input_dir)))
    assert collect_decisions(job) == expected_decisions(batches[0] + batches[1])
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()


def test_streams_only_rows_of_filtered_input(spark, tmp_path):
    pq.write_table(
        make_arrow_table([(1, "a"), (2, "a"), (3, "a")], DOCUMENTS),
        tmp_path / "d.parquet",
    )
    job = deduplicate(spark.read.parquet(str(tmp_path)).filter("doc_id < 3"))
    assert collect_decisions(job) == expected_decisions([(1, "a"), (2, "a")])


def test_empty_input(spark):
    job = deduplicate(make_documents_df(spark, []))
    assert job.result().collect() == job.kept_rows().collect() == []
