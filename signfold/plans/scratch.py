"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate lineage by writing each step as Parquet under ``spark.checkpoint.dir``.
A materialized table survives executor loss, supports column pruning, and gives the planner its
actual size, whereas the size estimate of a checkpointed plan keeps growing from step to step.

Each application uses its own directory, which is deleted when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from signfold.plans.limits import compact_small_partitions
from signfold.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITE_OPTIONS = {
    "compression": "zstd",
    # Vertex ids rarely repeat within a page, so dictionary encoding only slows the write.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_lock = threading.Lock()
_run_dirs: dict[tuple[str, str | None], str] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Scope:
    """Tracks the scratch paths allocated within one `scratch_scope`."""

    def __init__(self, outer: "Scope | None"):
        self._outer = outer
        self.paths: dict[str, SparkSession] = {}

    def keep(self, result: DataFrame) -> DataFrame:
        """Exclude the paths ``result`` reads from cleanup and pass them to any enclosing scope."""
        path_segments = {
            segment for file in result.inputFiles() for segment in file.split("/")
        }
        for path in list(self.paths):
            if path.rpartition("/")[
                2
            ] in path_segments or path == _materialized_tables.get(result):
                spark = self.paths.pop(path)
                if self._outer is not None:
                    self._outer.paths[path] = spark
        return result


_current_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete scratch data created in this context on exit, unless retained with `Scope.keep`."""
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for path, spark in scope.paths.items():
            HadoopPath(spark, path).delete()


def app_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return f"{_get_run_dir(spark)}/{name}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an `app_scratch_path`, registered for cleanup with any active `scratch_scope`."""
    path = app_scratch_path(spark, name)
    if (scope := _current_scope.get()) is not None:
        scope.paths[path] = spark
    return path


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, split_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage.

    The result belongs to ``spark``, which defaults to the session of ``df``. ``split_by``
    partitions the output by that column, so filters on it benefit from partition pruning.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "step")
    df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=split_by)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_tables[table] = path
    return table


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize shuffle output, compacting it into fewer files if it is small."""
    return materialize(compact_small_partitions(df))


def materialize_bucketed(
    df: DataFrame, n_partitions: int, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Materialize rows already in ``n_partitions`` hash partitions of ``keys``, preserving them.

    Spark reads bucketing metadata only from the catalog, so the files are registered as an external
    table just long enough to open them. They are sorted by ``order``, or by ``keys`` by default.
    """
    if n_partitions == 1:
        materialized = materialize(df)
        table = materialized.coalesce(1)
        _materialized_tables[table] = _materialized_tables.pop(materialized)
        return table
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    table_name = f"signfold_{uuid.uuid4().hex}"
    # Sorted keys, and columns that depend on them, compress very well.
    writer = df.write.options(**_WRITE_OPTIONS).sortBy(*(order or keys))
    try:
        writer.bucketBy(n_partitions, *keys).saveAsTable(
            table_name, format="parquet", path=path
        )
        table = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _materialized_tables[table] = path
    return table


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and evaluate the named aggregates in the same pass."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    table = materialize(df.observe(observation, *aggregates))
    return table, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    table, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return table, metrics["n_rows"]


def release(*tables: DataFrame | None) -> None:
    """Delete the files of tables returned by `materialize`. Other inputs are ignored."""
    for table in tables:
        if table in _materialized_tables:
            HadoopPath(table.sparkSession, _materialized_tables.pop(table)).delete()


def _get_run_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _run_dirs:
            parent_dir = HadoopPath(
                spark, checkpoint_dir or _local_fallback_dir(sc.master)
            )
            run_dir = parent_dir / f"signfold-{uuid.uuid4().hex}"
            run_dir.make_folder()
            run_dir.delete_on_exit()
            _run_dirs[cache_key] = run_dir.path
        return _run_dirs[cache_key]


def _local_fallback_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
