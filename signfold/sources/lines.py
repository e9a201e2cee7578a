"""Read text files into DataFrames of lines with source file and position metadata."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signfold.plans.scratch import materialize
from signfold.sources.filesystem import HadoopPath

PART_FILE_PATTERN = "part-*"
CHECKSUM_SUFFIX = ".crc"
BYTE_ORDER_MARK = "\ufeff"

# Sort key that orders lines by file name (bytewise), then by position within the file.
LINE_ORDER = ("file_name", "split_start", "sequence")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file, directory tree or glob pattern.

    Returns ``line`` and the `LINE_ORDER` columns; ``file_name`` is the file's full path.

    Raises:
        ValueError: The path is a file that Spark treats as hidden and would silently skip.
    """
    raw_lines = _scan_text(spark, [path])
    input_path = HadoopPath(spark, path)
    is_hidden = input_path.name.startswith(("_", ".")) or input_path.name.endswith(
        "._COPYING_"
    )
    if is_hidden and not input_path.is_folder() and not raw_lines.inputFiles():
        raise ValueError(
            f"Spark does not read a file named {input_path.name}; rename or copy it"
        )
    return _located(raw_lines, F.col("_metadata.file_path"))


def hash_file_listing(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of the files that `read_lines` would read."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    (digest,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return digest or 0


def read_part_lines(
    spark: SparkSession, directories: Mapping[str, str], *, verbatim: bool = False
) -> DataFrame:
    """Read all lines from the data files in output directories given as ``{name: path}``.

    Data files are the top-level ``part-*`` files. Checksums, markers, notes and files left in
    subdirectories by aborted attempts are ignored. Returns ``folder`` (the name), ``line`` and the
    `LINE_ORDER` columns.

    Args:
        verbatim: Preserve a file's leading byte order mark (BOM), which text readers strip.

    Raises:
        FileNotFoundError: A directory does not exist. Directories without data files are allowed.
    """
    dir_paths = {name: HadoopPath(spark, path) for name, path in directories.items()}
    for dir_path in dir_paths.values():
        if not dir_path.is_folder():
            raise FileNotFoundError(f"there is no folder {dir_path}")

    raw_lines = _scan_text(
        spark, [dir_path.literal for dir_path in dir_paths.values()], PART_FILE_PATTERN
    )
    path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    names_by_prefix = F.map_from_arrays(
        F.lit([f"{dir_path.uri}/" for dir_path in dir_paths.values()]).cast(
            "array<string>"
        ),
        F.lit(list(dir_paths)).cast("array<string>"),
    )
    dir_name = names_by_prefix[F.left(path, F.length(path) - F.length(file_name))]
    part_lines = raw_lines.filter(
        dir_name.isNotNull() & ~file_name.endswith(CHECKSUM_SUFFIX)
    )
    lines = _located(
        part_lines, file_name, dir_name.alias("folder"), decode_path(path).alias("path")
    )
    return (
        _restore_byte_order_marks(lines, raw_lines.inputFiles()) if verbatim else lines
    ).drop("path")


def add_line_numbers(
    lines: DataFrame, group_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add a 1-based ``line_no``, ordered by `LINE_ORDER` within each ``group_cols`` group.

    ``lines`` must be the unfiltered output of a reader in this module. Only one row per file split
    is sorted, to compute the split's offset, so large files are numbered in parallel.
    """
    materialized_lines = materialize(lines)
    split_keys = list(dict.fromkeys([*group_cols, "file_name", "split_start"]))
    cumulative_window = Window.partitionBy(*group_cols).orderBy(
        "file_name", "split_start"
    )
    offsets = (
        materialized_lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("sequence").alias("last"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(cumulative_window) - F.col("last")).alias("offset"),
        )
    )
    return (
        materialized_lines.join(offsets, split_keys)
        .withColumn("line_no", F.col("sequence") + F.col("offset"))
        .drop("split_start", "sequence", "offset")
    )


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)


def _scan_text(spark: SparkSession, paths: list[str], pattern: str = "*") -> DataFrame:
    return spark.read.text(paths, recursiveFileLookup=True, pathGlobFilter=pattern)


def _located(raw_lines: DataFrame, file_name: Column, *extra_cols: Column) -> DataFrame:
    return raw_lines.select(
        *extra_cols,
        decode_path(file_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("sequence"),
        F.col("value").alias("line"),
    )


def _restore_byte_order_marks(lines: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Prepend the byte order mark to the first line of each file that originally had one."""
    spark = lines.sparkSession

    def get_path_if_has_bom(uri: str) -> str | None:
        file = HadoopPath(spark, unquote(uri))
        return file.path if file.starts_with(BYTE_ORDER_MARK.encode()) else None

    with ThreadPoolExecutor() as pool:
        bom_paths = list(filter(None, pool.map(get_path_if_has_bom, uris)))
    if not bom_paths:
        return lines
    materialized_lines = materialize(lines)
    first_line_boms = (
        materialized_lines.filter(
            F.col("path").isin(bom_paths) & (F.col("split_start") == 0)
        )
        .groupBy("path")
        .agg(F.min("sequence").alias("sequence"))
        .select("sequence", F.lit(BYTE_ORDER_MARK).alias("mark"))
    )
    lines_with_bom = materialized_lines.join(first_line_boms, "sequence", "left")
    return lines_with_bom.withColumn("line", F.concat_ws("", "mark", "line")).select(
        *lines.columns
    )
