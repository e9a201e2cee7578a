"""Staged writes that prevent a failed run from corrupting existing output.

Output is staged next to its destination and renamed into place once complete. Previous output is
kept alongside it as a backup named ``_<name>.replaced-<time>``, which Spark readers ignore. Backups
must be removed manually.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.sources.filesystem import HadoopPath

_OUTPUT_PREFIXES = ("part-", "_", ".")


def write_assignment(assignment: DataFrame, path: str) -> None:
    """Write headerless ``id,cluster_id`` lines as part files, replacing existing output."""
    write_lines(_to_csv_lines(assignment, "id", "cluster_id"), path)


def write_assignment_single(assignment: DataFrame, path: str) -> None:
    """Like `write_assignment`, but write a single part file for tools that cannot read several.

    The final write runs in a single task. All upstream stages still run in parallel.
    """
    write_lines(_to_csv_lines(assignment, "id", "cluster_id").repartition(1), path)


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write headerless ``src,dst`` lines as part files, replacing existing output."""
    write_lines(_to_csv_lines(pairs, "src", "dst"), path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text part files, replacing existing output."""
    with _staged_overwrite(HadoopPath(lines.sparkSession, path)) as staging_path:
        lines.write.text(staging_path.path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet directory, replacing existing output, and return the written table."""
    target = HadoopPath(df.sparkSession, path)
    with _staged_overwrite(target) as staging_path:
        df.write.parquet(staging_path.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.literal)


def check_replaceable(target: HadoopPath) -> None:
    """Raise `FileExistsError` if ``target`` exists and is not a Spark output directory."""
    if target.exists() and not target.is_folder():
        raise FileExistsError(f"{target} is a file, not an output folder")
    for name in target.names():
        if not name.startswith(_OUTPUT_PREFIXES):
            raise FileExistsError(f"{target} is not an output folder: it holds {name}")


@contextmanager
def staging_beside(target: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a unique staging path next to ``target`` and clean it up on exit."""
    staging_path = target.parent / f"_staged-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        staging_path.delete()


def publish(staging_path: HadoopPath, target: HadoopPath) -> None:
    """Rename a staged file or directory to ``target``, backing up existing output alongside it."""
    if target.exists():
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target.move_to(target.parent / f"_{target.name}.replaced-{timestamp}")
    staging_path.move_to(target)


@contextmanager
def _staged_overwrite(target: HadoopPath) -> Iterator[HadoopPath]:
    check_replaceable(target)
    with staging_beside(target) as staging_path:
        yield staging_path
        publish(staging_path, target)


def _to_csv_lines(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.concat_ws(",", *columns).alias("line"))
