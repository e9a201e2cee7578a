"""End-to-end tests for the CLI commands. Malformed lines are synthetic test data."""

import json
import os
from pathlib import Path

import pytest

from signfold.cli import EXIT_ERROR, EXIT_INVALID, EXIT_OK, main
from signfold.jobs import hand_in
from signfold.streaming.ingest import EdgeFileIngest
from tests import brute_force
from tests.support import (
    BRIDGED_TRIANGLES,
    to_csv_text,
    part_files,
    rows,
    write_files,
    read_written_pairs,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, checks its exit code and returns its parsed JSON output."""

    def run_command(*args, status=EXIT_OK):
        assert main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def graph(tmp_path):
    write_files(
        tmp_path / "in", {"graph.csv": "src,dst\n" + to_csv_text(BRIDGED_TRIANGLES)}
    )
    return tmp_path / "in/graph.csv"


def test_cluster_then_merge_then_verify(run, graph, tmp_path):
    expected_labels = brute_force.best_sweep(
        BRIDGED_TRIANGLES, 2, 7, 1 / 3, brute_force.murmur_rank
    )

    (summary,) = run(
        "cluster", graph, tmp_path / "out", "--trials=2", "--seed=7", "--width=1/3"
    )
    run("merge", tmp_path / "out", tmp_path / "all.csv")
    (result,) = run("verify-clustering", graph, tmp_path / "all.csv")

    assert read_written_pairs(tmp_path / "out") == sorted(expected_labels.items())
    assert summary["n_clusters"] == len(set(expected_labels.values()))
    assert result["cost"] == brute_force.complete_cost(
        BRIDGED_TRIANGLES, expected_labels
    )


def test_pivot_writes_single_part_file_and_prints_report(run, graph, tmp_path):
    report = run("pivot", graph, tmp_path / "out")
    assert len(part_files(tmp_path / "out")) == 1
    assert read_written_pairs(tmp_path / "out") == sorted(
        brute_force.pivot_labels(BRIDGED_TRIANGLES).items()
    )
    assert [tuple(row.values()) for row in report] == [
        (1, 3, 3, 6, 7, 2, 6 / 7),
        (2, 5, 3, 6, 7, 2, 6 / 7),
    ]


def test_match_then_verify(run, graph, tmp_path):
    run("match", graph, tmp_path / "out")
    (result,) = run("verify-matching", graph, tmp_path / "out")
    assert result["size"] == len(read_written_pairs(tmp_path / "out")) >= 2


@pytest.mark.parametrize(
    ("command", "text", "failed_check"),
    [
        ("verify-clustering", "1,1\n", "coverage_gaps"),
        ("verify-matching", "1,6\n", "foreign_matches"),
        ("verify-matching", "1,2\nx\n", "malformed"),
    ],
)
def test_verify_fails_on_invalid_solution(
    run, graph, tmp_path, command, text, failed_check
):
    write_files(tmp_path, {"solution.csv": text})
    (result,) = run(command, graph, tmp_path / "solution.csv", status=EXIT_INVALID)
    assert result["failed_check"] == failed_check


def test_invalid_input_preserves_existing_output(run, graph, tmp_path):
    output_dir = write_files(tmp_path / "out", {"part-0": "1,1\n"})
    run("cluster", graph, output_dir, "--strict", status=EXIT_ERROR)
    run("cluster", graph, output_dir, "--trials=0", status=EXIT_ERROR)
    run("pivot", tmp_path / "missing", output_dir, status=EXIT_ERROR)
    run("compact", tmp_path / "missing", output_dir, status=EXIT_ERROR)
    assert read_written_pairs(output_dir) == [(1, 1)]


def test_submission_job_rejects_rerun_with_changed_input_files(spark, tmp_path):
    edges_dir = write_files(tmp_path / "edges", {"a.csv": "1,2\n2,3\n"})
    job = hand_in.SubmissionJob(spark, edges_dir, f"{tmp_path}/work", trials=1, width=1)
    assert job.run().first().n_edges == 2
    write_files(edges_dir, {"a.csv": "1,2\n2,3\n3,4\n4,5\n"})
    with pytest.raises(ValueError, match="other arguments or files"):
        job.run()


def test_audit_reports_malformed_lines_with_line_numbers(spark, run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": "1,2\n\n1,2,x\ny\n", "b": "1,2\n"})
    report = run("audit", input_dir, tmp_path / "bad")
    stats_by_file = {
        Path(row.pop("file_name")).name: tuple(row.values()) for row in report
    }
    assert stats_by_file == {"a": (4, 1, 1, 1, 1, 3), "b": (1, 0, 0, 0, 1, None)}
    assert rows(spark.read.parquet(f"{tmp_path}/bad").drop("file_name")) == [
        (3, "1,2,x", "bad_weight"),
        (4, "y", "bad_ids"),
    ]


def test_simplify_is_idempotent(run, tmp_path):
    folder = write_files(tmp_path / "graph", {"part-0": "2,1\n1,2\n3,3\n3,1\n"})
    for _ in range(2):
        run("simplify", folder, folder)
        assert read_written_pairs(folder) == [(1, 2), (1, 3)]


def test_suite_records_elapsed_time(run, graph, tmp_path):
    (result,) = run("suite", tmp_path / "out", "--graph", "bridge", graph)
    assert (result["graph"], result["n_vertices"], result["n_edges"]) == (
        "bridge",
        6,
        7,
    )
    assert result["seconds"] > 0
    assert len(read_written_pairs(tmp_path / "out/assignments/bridge")) == 6


def test_ingest_processes_each_file_once_regardless_of_age(spark, run, graph, tmp_path):
    run("ingest", graph.parent, tmp_path / "store")
    write_files(graph.parent, {"old.csv": "8,9\n"})
    os.utime(graph.parent / "old.csv", (1e9, 1e9))
    run("ingest", graph.parent, tmp_path / "store")

    edges_df = EdgeFileIngest(spark, f"{tmp_path}/store").edges.read()
    assert rows(edges_df.drop("weight")) == [*BRIDGED_TRIANGLES, (8, 9)]


def test_query_writes_parquet_table(spark, run, small_tables, tmp_path):
    run("query", "graph_size", small_tables, tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["n_vertices", "n_edges"]
