"""Compact and merge the part files in output directories.

Line content and order (by file name, then by position) are preserved. Every output line ends in a
single newline.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.plans.limits import get_shuffle_partitions
from signfold.sources.filesystem import HadoopPath
from signfold.sources.lines import LINE_ORDER, read_part_lines
from signfold.sources.sinks import publish, staging_beside, write_lines

_CHUNK_BITS = 10


def compact_parts(
    spark: SparkSession, input_dir: str, output_dir: str, num_files: int = 1
) -> None:
    """Compact a directory's part files into at most ``num_files`` files, one per write task.

    Reading the new files in name order yields the lines in their original order.
    """
    if num_files < 1:
        raise ValueError(f"at least one file is needed, got {num_files}")
    lines = read_part_lines(spark, {input_dir: input_dir}, verbatim=True)
    sorted_lines = lines.repartitionByRange(
        num_files, *LINE_ORDER
    ).sortWithinPartitions(*LINE_ORDER)
    write_lines(sorted_lines.select("line"), output_dir)


def merge_parts(spark: SparkSession, outputs: Mapping[str, str]) -> None:
    """Merge each directory in ``{directory: file}`` into one plain file, in a single Spark job.

    A directory without part files produces an empty file. Output files must share a filesystem.
    Each is written by a single task, so prefer `compact_parts` if the consumer can read several.
    """
    input_dirs = {str(index): input_dir for index, input_dir in enumerate(outputs)}
    lines = read_part_lines(spark, input_dirs, verbatim=True).withColumnRenamed(
        "folder", "file_key"
    )
    targets = {
        key: HadoopPath(spark, outputs[input_dir])
        for key, input_dir in input_dirs.items()
    }
    for target in targets.values():
        if target.is_folder():
            raise IsADirectoryError(f"{target} is a folder, not a file")
    if targets:
        write_named_files(lines, targets.items(), LINE_ORDER, beside=targets["0"])


def write_named_files(
    lines: DataFrame,
    targets: Iterable[tuple[str, HadoopPath]],
    sort_cols: Sequence[str],
    beside: HadoopPath,
) -> None:
    """Write each ``line`` to the file for its alphanumeric ``file_key``, sorted by ``sort_cols``.

    Files are staged next to ``beside``. ``targets`` is consumed only after staging completes.
    """
    with staging_beside(beside) as staging_path:
        writer = build_ordered_chunks(lines, sort_cols).write.partitionBy("file_key")
        writer.option("maxRecordsPerFile", 0).text(staging_path.path)
        for key, target in targets:
            publish(_get_single_part_file(staging_path / f"file_key={key}"), target)


def build_ordered_chunks(lines: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Build ordered ``(file_key, text)`` chunks of about 1,000 lines, partitioned by file.

    Lines are sorted and concatenated in parallel, so each file's single write task only appends
    prebuilt chunks. The last column in ``sort_cols`` must be an integer.
    """
    *leading_cols, position_col = sort_cols
    sorted_lines = F.sort_array(F.collect_list(F.struct(position_col, "line")))["line"]
    return (
        lines.groupBy(
            "file_key",
            *leading_cols,
            F.shiftright(position_col, _CHUNK_BITS).alias("run"),
        )
        .agg(F.array_join(sorted_lines, "\n", "").alias("text"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "file_key")
        .sortWithinPartitions("file_key", *leading_cols, "run")
        .select("file_key", "text")
    )


def _get_single_part_file(directory: HadoopPath) -> HadoopPath:
    part_names = [name for name in directory.names() if name.startswith("part-")]
    if part_names:
        (name,) = part_names
        return directory / name
    empty_file = directory / "empty"
    empty_file.make_file()
    return empty_file
