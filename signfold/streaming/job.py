"""Base class for streaming jobs, handling storage layout, startup and exactly-once writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signfold.plans.scratch import materialize, release
from signfold.sources.stored_table import VersionedTable

# Keyed state grows with the data, so use RocksDB to keep it on executor disks instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the keys changed by each batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating megabytes of disk per partition regardless of its key count.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Share one memory limit across an executor's state stores, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that maintains versioned tables in the same folder as its checkpoint.

    On restart, Spark replays the unfinished micro-batch. To make this idempotent, batch ``n`` reads
    each table's snapshot before version ``n + 1`` and writes that version, which can be committed
    only once. Version 0 is reserved for the initial load. To resume, start a job on the same folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def commit(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of `transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest commit."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with _state_store_defaults(stream.sparkSession):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize once so later actions do not reread the source and rerun stateful operators.
        materialized = materialize(batch, self.spark)
        if not materialized.isEmpty():
            self.commit(materialized, batch_id + 1)
        release(materialized)

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        lookup: Sequence[str] | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key, lookup)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_SETTINGS` so that a query inherits them at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
