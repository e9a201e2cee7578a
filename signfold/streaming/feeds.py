"""File stream sources and a helper to replay a stored table as a stream."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.functions.ranks import DEFAULT_SEED, hash_uniform
from signfold.functions.times import epoch_seconds
from signfold.sources.filesystem import HadoopPath
from signfold.sources.sinks import staging_beside
from signfold.sources.tables import EDGE_CHANGE_SCHEMA, EDGE_SCHEMA, PAIR_SCHEMA
from signfold.streaming.job import StreamJob

DEFAULT_REPLAY_BATCHES = 2

_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    # By default, Spark skips new files whose modification time is more than a week old.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class FileStreamSource:
    """Schema and file format of a streaming input directory."""

    schema: str
    file_format: str = "parquet"

    def stream(
        self, spark: SparkSession, folder: str, **options: str | int
    ) -> DataFrame:
        """Read ``folder`` as a stream with reader ``options`` such as ``maxBytesPerTrigger``."""
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        return reader.options(**_SOURCE_OPTIONS | options).load(folder)


SIGNED_EDGE_SOURCE = FileStreamSource(EDGE_SCHEMA)
PAIR_SOURCE = FileStreamSource(PAIR_SCHEMA)
CHANGE_SOURCE = FileStreamSource(EDGE_CHANGE_SCHEMA)
EDGE_FILE_SOURCE = FileStreamSource("line string", "text")


def replay(
    history: DataFrame,
    source: FileStreamSource,
    job: StreamJob,
    *,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
    arrival: str | None = None,
) -> None:
    """Backfill a new job by writing historical rows to ``<job folder>/inbox`` in batches.

    The job catches up after each batch, so no micro-batch has to hold the full history. It can
    then continue processing live files from the same directory.

    Args:
        deliveries: The number of batches to split the history into.
        arrival: An optional timestamp column used to split rows into consecutive time ranges.
    """
    if deliveries < 1:
        raise ValueError(f"at least one delivery is needed, got {deliveries}")
    spark = history.sparkSession
    input_dir = HadoopPath(spark, job.folder) / "inbox"
    if input_dir.exists():
        raise FileExistsError(f"{input_dir} has already received rows")
    fraction = (
        _elapsed_fraction(history, arrival)
        if arrival
        else hash_uniform(DEFAULT_SEED, *history.columns)
    )
    assigned_batch = F.least(F.floor(fraction * deliveries), F.lit(deliveries - 1))
    for batch_index in range(deliveries):
        with staging_beside(input_dir) as staging_dir:
            history.filter(assigned_batch == batch_index).write.format(
                source.file_format
            ).save(staging_dir.path)
            staging_dir.move_to(input_dir / f"delivery-{batch_index}")
        job.catch_up(source.stream(spark, input_dir.path))


def _elapsed_fraction(df: DataFrame, timestamp_col: str) -> Column:
    """Min-max scale a timestamp column to the range [0, 1]."""
    seconds = epoch_seconds(timestamp_col)
    start, end = df.agg(F.min(seconds), F.max(seconds)).first()
    return F.lit(0.0) if start == end else (seconds - start) / (end - start)
