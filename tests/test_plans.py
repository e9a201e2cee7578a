"""Tests for skew handling, query plans and intermediate tables on shared storage."""

import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from signfold.operators.graph import graph_vertices
from signfold.operators.labels import label_edges, resolve_labels
from signfold.operators.sizes import largest_clusters
from signfold.plans import scratch
from signfold.plans.skew import hot_keys, salted_join
from signfold.sources.filesystem import HadoopPath
from signfold.sources.tables import read_table
from signfold.sources.filesystem import HadoopPath
from tests.support import (
    make_edges_df,
    make_df,
    make_ids_df,
    edge_case_graph,
    rows,
    settings,
)

# Disable broadcast joins and AQE so that only the library's skew handling applies.
NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_partition_share(df):
    counts = [n for _, n in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(counts) / sum(counts)


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_tasks, how):
    edges_df = make_edges_df(
        spark, edge_case_graph(1) + [(1, None)] * 50 + [(1, 777)] * 50
    ).drop("weight")
    lookup_rows = [(v, -v) for v in range(30)] + [(0, 5), (None, 5)]
    lookup_df = make_df(spark, lookup_rows, "dst bigint, value bigint")
    assert len(hot_keys(edges_df, "dst")) == 3
    assert rows(salted_join(edges_df, lookup_df, "dst", how)) == rows(
        edges_df.join(lookup_df, "dst", how)
    )


def test_salted_join_handles_mixed_int_and_bigint_keys(spark, tiny_tasks):
    int_key_df = spark.range(200).selectExpr("7 AS key", "id")
    bigint_key_df = make_df(
        spark, [(7, "seven"), (2**40, "huge")], "key bigint, name string"
    )
    assert salted_join(int_key_df, bigint_key_df, "key", "inner").count() == 200


@pytest.mark.parametrize("hot_source", ["id", "7"], ids=["a hub", "copies of one edge"])
def test_label_edges_spreads_hot_key_across_partitions(spark, tiny_tasks, hot_source):
    edges_df = spark.range(30_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_source}, id) AS src", "if(id % 3 = 0, 0, id + 1) AS dst"
    )
    labels_df = resolve_labels(
        spark.range(30_001).selectExpr("id", "id div 10 AS cluster_id")
    )
    with settings(spark, NO_BROADCAST_OR_AQE):
        assert (
            largest_partition_share(
                edges_df.join(labels_df.toDF("dst", "label"), "dst")
            )
            > 1 / 3
        )
        assert largest_partition_share(label_edges(edges_df, labels_df)) < 1 / 5


def test_small_tables_are_not_sampled(spark, small_tables):
    assert hot_keys(read_table(spark, small_tables, "clusterings"), "solution") == {}


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    plan = capture_plan(
        graph_vertices(read_table(spark, small_tables, "signed_edges")), capsys
    )
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_largest_clusters_applies_limit_before_shuffle(spark, small_tables, capsys):
    largest_df = largest_clusters(
        read_table(spark, small_tables, "clusterings"), by=["solution"]
    )
    assert "row_number(), 10, Partial" in capture_plan(largest_df, capsys)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = HadoopPath(
        spark, spark.conf.get(scratch.CHECKPOINT_SETTING, tempfile.gettempdir())
    )
    scratch_df, n_rows = scratch.materialize_with_count(make_ids_df(spark, [1, 2]))
    files = [HadoopPath(spark, file) for file in scratch_df.inputFiles()]
    assert (rows(scratch_df), n_rows) == ([(1,), (2,)], 2)
    assert files and all(file.path.startswith(f"{checkpoint_dir}/") for file in files)

    scratch.release(scratch_df)
    assert not any(file.exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(session, "step")


def test_release_ignores_non_scratch_tables(spark, tmp_path):
    make_ids_df(spark, [1]).write.parquet(f"{tmp_path}/mine")
    user_df = spark.read.parquet(f"{tmp_path}/mine")
    scratch.release(user_df)
    assert rows(user_df) == [(1,)]


def test_scratch_scope_retains_only_result_dependencies(spark):
    with scratch.scratch_scope() as outer:
        with scratch.scratch_scope() as inner:
            unused_df, retained_df = (
                scratch.materialize(make_ids_df(spark, [k])) for k in (1, 2)
            )
            result_df = inner.keep(retained_df.filter("id > 0"))
        assert not HadoopPath(spark, unused_df.inputFiles()[0]).exists()
        assert rows(result_df) == [(2,)]
        assert len(outer.paths) == 1
    assert not HadoopPath(spark, retained_df.inputFiles()[0]).exists()
