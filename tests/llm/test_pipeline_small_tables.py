"""Tests that stages write small tables to few files regardless of the shuffle partition count."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from corpus_pipeline import (
    drop_exact_copies,
    drop_near_copies,
    filter_by_quality,
    mix_domains,
)
from signfold.llm.tables import read_table
from signfold.operators.components import connected_components
from signfold.plans.limits import compact_small_partitions
from signfold.plans.scratch import materialize, materialize_compact
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import (
    make_arrow_table,
    collect_as_dict,
    make_edges_df,
    rows,
    settings,
)

N_PARTITIONS = 32
FEW_FILES = 4


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": str(N_PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Otherwise the file count of a plain read and write would depend on the number of cores.
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, conf):
        yield


@contextmanager
def file_counts():
    """Record the file count of each Parquet table written inside the context."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_files(writer, path, **options):
        original_write(writer, path, **options)
        counts.append(len(list(Path(path.removeprefix("file:")).rglob("*.parquet"))))

    with mock.patch.object(DataFrameWriter, "parquet", write_and_count_files):
        yield counts


@pytest.fixture
def data_dir(tmp_path):
    # Synthetic data: 50 near-duplicates, one unrelated text and two exact duplicates.
    texts = [f"{generate_text(1, 200)} ending{k}" for k in range(50)] + [
        generate_text(k, 200) for k in (2, 3, 3)
    ]
    documents = [(doc_id, text, "south") for doc_id, text in enumerate(texts)]
    labels = [(doc_id, 1) for doc_id, *_ in documents]
    tables = {
        "documents": make_arrow_table(documents, f"{DOCUMENT_SCHEMA}, lang string"),
        "labels": make_arrow_table(labels, "doc_id bigint, quality int"),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("stage", "kept_ids", "n_scattered"),
    [
        (filter_by_quality, range(53), 0),
        # A micro-batch's size is unknown until every state partition has written its output.
        (drop_exact_copies, [*range(51), 52], 1),
        (drop_near_copies, [0, 50, 51], 0),
        (mix_domains, range(53), 0),
    ],
)
def test_stage_writes_small_tables_to_few_files(
    spark, data_dir, stage, kept_ids, n_scattered
):
    with file_counts() as counts:
        result_df = stage(spark, read_table(spark, data_dir, "documents"), data_dir)

    assert rows(result_df.select("doc_id")) == [(doc_id,) for doc_id in kept_ids]
    assert counts and sum(n_files > FEW_FILES for n_files in counts) == n_scattered


def test_connected_components_writes_few_files_for_small_graph(spark):
    edges_df = materialize(
        make_edges_df(spark, [(0, leaf) for leaf in range(1, 30)]).coalesce(1)
    )
    with file_counts() as counts:
        components_df = connected_components(edges_df)

    assert collect_as_dict(components_df) == dict.fromkeys(range(30), 0)
    assert max(counts) <= FEW_FILES


def test_compact_write_preserves_upstream_parallelism(spark):
    grouped_df = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    compacted_df = materialize_compact(
        grouped_df.withColumn("partition", F.spark_partition_id())
    )

    assert len(compacted_df.inputFiles()) == 1
    assert collect_as_dict(compacted_df) == dict.fromkeys(range(1000), 5)
    assert compacted_df.select("partition").distinct().count() == N_PARTITIONS


def test_large_table_is_not_reshuffled(spark):
    large_df = spark.range(10**9)
    assert compact_small_partitions(large_df) is large_df
