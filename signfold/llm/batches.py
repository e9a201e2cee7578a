"""Helpers for running numpy code inside Spark tasks, on size-bounded slices of Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signfold.llm.columns import temp_column_name
from signfold.plans.scratch import app_scratch_path
from signfold.sources.filesystem import HadoopPath

SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 2048

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
# One Arrow array, numpy array or list per output column.
Columns = Sequence[Any]

_PACKAGE = __name__.partition(".")[0]

_lock = threading.Lock()
_shipped_to: set[str] = set()


def arrow_udf_column(
    spark: SparkSession,
    func: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
) -> Column:
    """Run ``func`` as an Arrow UDF on one array per input, returning a struct of ``schema``."""
    _ship_package(spark)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(batches):
            yield _record_batch(func(*batch.flatten()), arrow_schema).to_struct_array()

    return compute_slices(
        F.struct(*[column.alias(f"in{k}") for k, column in enumerate(inputs)])
    )


def with_arrow_udf_columns(
    df: DataFrame, func: Callable[..., Columns], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the fields of `arrow_udf_column` as columns. Only the inputs leave the JVM."""
    temp_col = temp_column_name(df)
    df = df.withColumn(
        temp_col, arrow_udf_column(df.sparkSession, func, inputs, schema)
    )
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def map_slices(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map the batch slices of each partition to any number of rows matching ``schema``."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(_split_batches(batches)):
            yield _record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_slices, schema)


def _split_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Halve batches until they fit the slice limits or hold one row, to bound working memory."""
    for batch in batches:
        if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
            middle = len(batch) // 2
            yield from _split_batches([batch[:middle], batch[middle:]])
        elif len(batch):
            yield batch


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors once per application, so it need not be installed."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        zip_path = HadoopPath(spark, f"{app_scratch_path(spark, _PACKAGE)}.zip")
        zip_path.make_file(buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _shipped_to.add(sc.applicationId)


def _iter_source_files(directory: Any, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
