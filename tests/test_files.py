"""Tests for reading, writing and merging text files. Malformed lines are synthetic test data."""

import gzip

import pytest
from pyspark.sql import functions as F
from signfold.sources.lines import add_line_numbers, read_lines
from signfold.sources.parts import compact_parts, merge_parts, build_ordered_chunks
from signfold.sources.sinks import write_assignment, write_assignment_single
from signfold.sources.text import (
    MalformedLineError,
    read_assignment,
    read_pairs,
    read_unweighted_edges,
    read_weighted_edges,
)
from tests.support import (
    make_labels_df,
    part_files,
    rows,
    settings,
    write_files,
    read_written_pairs,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}

OUTPUT_FOLDER = {
    "part-00002": "",
    "part-00010": "last\r\n é \r\n",
    "part-00001": "b\n\na",
    "part-00001.crc": "x",
    "_SUCCESS": "",
    "notes": "x",
    "_temporary/0/part-00000": "x",
    "day=1/part-00000": "x",
}
MERGED_TEXT = "b\n\na\nlast\n é \n"


def test_readers_differ_only_in_weight_handling(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": "1,2\n\n 10 ,\t9 ,\r\n3,4,-0.5,x\n5,6,bad"})
    assert rows(read_weighted_edges(spark, path)) == [
        (1, 2, 1),
        (3, 4, -0.5),
        (10, 9, 1),
    ]
    assert rows(read_unweighted_edges(spark, path)) == [
        (1, 2, 1),
        (3, 4, 1),
        (5, 6, 1),
        (10, 9, 1),
    ]
    assert rows(read_pairs(spark, path, strict=True)) == [
        (1, 2),
        (3, 4),
        (5, 6),
        (9, 10),
    ]


def test_reads_glob_patterns_and_compressed_files(spark, tmp_path):
    write_files(tmp_path, {"edges-1.csv": "1,2", "other.csv": "8,9"})
    (tmp_path / "edges-2.csv.gz").write_bytes(gzip.compress(b"3,4\n"))
    assert rows(read_pairs(spark, f"{tmp_path}/edges-*")) == [(1, 2), (3, 4)]


@pytest.mark.parametrize(
    ("reader", "line"),
    [
        (read_weighted_edges, "1,2,bad"),
        (read_unweighted_edges, "src,dst"),
        (read_pairs, "1"),
        (read_assignment, "1.5,2"),
    ],
)
def test_strict_mode_error_reports_malformed_line_and_file(
    spark, tmp_path, reader, line
):
    write_files(tmp_path, {"input.csv": f"1,2\n{line}\n"})
    with pytest.raises(MalformedLineError, match=f"{line}.*input.csv"):
        reader(spark, f"{tmp_path}/input.csv", strict=True)


def test_malformed_lines_are_quarantined(spark, tmp_path):
    path = write_files(tmp_path / "in", {"a b.csv": "1,2\n\nx\n1,2,y\n"})
    read_weighted_edges(spark, path, quarantine=f"{tmp_path}/bad")
    assert rows(spark.read.parquet(f"{tmp_path}/bad")) == [
        (f"file:{path}/a b.csv", "1,2,y", "bad_weight"),
        (f"file:{path}/a b.csv", "x", "bad_ids"),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {str(n): "".join(f"{i}\n" for i in range(1, n + 1)) for n in (3, 40, 900)}
    with settings(spark, SMALL_SPLITS):
        lines = add_line_numbers(
            read_lines(spark, write_files(tmp_path, files))
        ).collect()
    assert len(lines) == 943
    assert all(int(row.line) == row.line_no for row in lines)


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    output_dir = f"{tmp_path}/labels"
    write_assignment(make_labels_df(spark, {1: 1, 2: 1}), output_dir)
    write_assignment_single(make_labels_df(spark, {3: 3, 4: -3, 5: 3}), output_dir)

    assert read_written_pairs(output_dir) == [(3, 3), (4, -3), (5, 3)]
    assert len(part_files(output_dir)) == 1
    (backup_dir,) = tmp_path.glob("_*")
    assert read_written_pairs(backup_dir) == [(1, 1), (2, 1)]


def test_failed_write_preserves_existing_output(spark, tmp_path):
    output_dir = f"{tmp_path}/labels"
    write_assignment(make_labels_df(spark, {1: 1}), output_dir)
    failing_df = spark.range(1, numPartitions=1).withColumn(
        "cluster_id", F.raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        write_assignment(failing_df, output_dir)
    assert read_written_pairs(output_dir) == [(1, 1)]


@pytest.mark.parametrize("target", ["", "thesis.txt"], ids=["folder", "file"])
def test_non_output_path_is_not_overwritten(spark, tmp_path, target):
    write_files(tmp_path, {"thesis.txt": "keep me"})
    with pytest.raises(FileExistsError):
        write_assignment(make_labels_df(spark, {1: 1}), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_merge_concatenates_only_top_level_part_files_in_order(spark, tmp_path):
    parts_dir = write_files(tmp_path / "run [1]", OUTPUT_FOLDER)
    no_parts_dir = write_files(tmp_path / "_empty", {"notes": "x"})
    write_files(tmp_path / "out", {"full.txt": "old"})

    merge_parts(
        spark,
        {
            parts_dir: f"{tmp_path}/out/full.txt",
            no_parts_dir: f"{tmp_path}/out/empty.txt",
        },
    )

    assert (tmp_path / "out/full.txt").read_bytes().decode() == MERGED_TEXT
    assert (tmp_path / "out/empty.txt").read_bytes() == b""


def test_merge_rejects_missing_input_and_directory_as_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        merge_parts(spark, {f"{tmp_path}/missing": f"{tmp_path}/merged.txt"})
    with pytest.raises(IsADirectoryError):
        merge_parts(
            spark, {write_files(tmp_path / "run", OUTPUT_FOLDER): str(tmp_path)}
        )


@pytest.mark.parametrize("num_files", [1, 3])
def test_in_place_compaction_preserves_line_order(spark, tmp_path, num_files):
    files = {
        f"part-{n}": "".join(f"{n} {-i}\n" for i in range(60 * n)) for n in range(8)
    }
    folder = write_files(tmp_path / "run", files)
    with settings(spark, SMALL_SPLITS):
        compact_parts(spark, folder, folder, num_files)
    assert len(part_files(folder)) == num_files
    assert "".join(part.read_text() for part in part_files(folder)) == "".join(
        files.values()
    )


def test_lines_are_batched_into_ordered_chunks_for_single_writer(spark):
    lines_df = spark.range(10_000).selectExpr(
        "'a' AS file_key", "id", "string(id) AS line"
    )
    chunks = [
        row.text
        for row in build_ordered_chunks(lines_df.repartition(4), ["id"]).collect()
    ]
    assert len(chunks) == 10
    assert "\n".join(chunks) == "\n".join(map(str, range(10_000)))


def test_merge_and_compaction_preserve_byte_order_marks(spark, tmp_path):
    files = {"part-0": "\ufeffa\n\ufeffb\n", "part-1 é%": "\ufeff\n", "part-2": "c\n"}
    folder = write_files(tmp_path / "run [1]", files)
    merge_parts(spark, {folder: f"{tmp_path}/merged.txt"})
    compact_parts(spark, folder, f"{tmp_path}/compacted")
    for output_file in (tmp_path / "merged.txt", *part_files(tmp_path / "compacted")):
        assert output_file.read_text("utf-8") == "".join(files.values())


@pytest.mark.parametrize("name", ["_m.csv", ".m.csv", "_m*"])
def test_hidden_file_path_raises_instead_of_being_skipped(spark, tmp_path, name):
    write_files(tmp_path, {"_m.csv": "1,2\n", ".m.csv": "1,2\n"})
    for reader in (read_pairs, read_assignment):
        with pytest.raises(ValueError, match="does not read"):
            reader(spark, f"{tmp_path}/{name}")
