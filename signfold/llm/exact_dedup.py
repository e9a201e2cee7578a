"""Exact deduplication of a stream of Parquet files, using only built-in Spark operators.

The stream's keyed state is stored in RocksDB and never expires. For each digest it holds the row
count, the id and location of the retained row, and the location of the first occurrence. A location
is a file path and a row index, so the state holds no text. Whenever a digest repeats, the first
occurrence is read back and compared byte for byte, so hash collisions cannot affect the result.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.llm.columns import hint_shuffle_hash
from signfold.plans.limits import compact_small_partitions
from signfold.plans.scratch import materialize_compact, release, scratch_path
from signfold.plans.skew import hot_keys_from_counts, salted_join
from signfold.sources.filesystem import HadoopPath, literal_path
from signfold.streaming.feeds import FileStreamSource
from signfold.streaming.job import StreamJob

DOCUMENTS = "doc_id bigint, text string"
DEFAULT_BATCH_BYTES = 1 << 40

_LOCATION_SCHEMA = "place struct<file: string, row: bigint>"


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 hash of ``content``. This is the default digest function."""
    return F.unhex(F.sha2(content, 256))


class ExactDedupStream(StreamJob):
    """Streaming job that marks each row of a Parquet file stream as kept or duplicate.

    Texts are compared byte for byte, and null is treated as empty. Among duplicates, the row with
    the largest ``doc_id`` is kept, even if it arrives last. Null ids sort lowest, and ties on id
    and text go to the last row by file and row index. Other columns are ignored.
    Source files must not be moved or modified.

    Args:
        folder: Directory for the job's state and tables. Reuse it to resume the job.
        schema: Schema of the source files, as a DDL string.
        digest: Hash function for the text bytes. A weak hash is slower but gives the same results.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = DOCUMENTS,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, folder)
        self._schema = schema
        self._digest = digest
        self._files = self._table("files", "file string")
        self._rows = self._table(
            "rows", f"doc_id bigint, {_LOCATION_SCHEMA}, digest binary"
        )
        self._groups = self._table(
            "groups",
            f"digest binary, group_size bigint, keeper struct<doc_id bigint, {_LOCATION_SCHEMA}>",
            key=["digest"],
            lookup=(),
        )
        self._collisions = self._table(
            "collisions", f"{_LOCATION_SCHEMA}, digest binary, content binary"
        )

    def stream(self, source: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Stream the files under ``source`` in micro-batches of about ``batch_bytes``."""
        path = HadoopPath(self.spark, source).literal
        return FileStreamSource(self._schema).stream(
            self.spark, path, maxBytesPerTrigger=batch_bytes
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        rows = self._located(stream).withColumns(
            {"file": F.col("place.file"), "batch_time": F.current_timestamp()}
        )
        first_seen = F.min(F.struct("batch_time", "place"))["place"]
        # The second grouping set tells `commit` which files the batch has read.
        return rows.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            *_group_aggregates(), first_seen.alias("original")
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        files = batch.filter(F.col("file").isNotNull()).select("file")
        groups = batch.filter(F.col("file").isNull())
        duplicates = groups.filter(F.col("group_size") > 1).select("digest", "original")
        hot_keys = hot_keys_from_counts(groups, "digest", "group_size")

        new_files = _file_names(files)
        new_rows = salted_join(
            self._located(self._read(new_files)), duplicates, "digest", hot=hot_keys
        )
        content_if_duplicate = F.when(F.col("original").isNotNull(), F.col("content"))
        new_rows = materialize_compact(
            new_rows.withColumn("content", content_if_duplicate)
        )

        is_original = F.col("place") == F.col("original")
        originals = new_rows.filter(is_original).select("digest", "content")
        if old_files := _file_names(duplicates.select("original.file")) - new_files:
            old_rows = self._located(self._read(old_files)).select("place", "content")
            originals = originals.union(
                old_rows.join(duplicates, is_original).select("digest", "content")
            )
        compared = salted_join(
            new_rows.filter(~is_original),
            originals.toDF("digest", "expected"),
            "digest",
            hot=hot_keys,
        )
        is_collision = ~F.col("content").eqNullSafe(F.col("expected"))

        self._collisions.append(
            compact_small_partitions(compared.filter(is_collision)), version=version
        )
        self._rows.append(new_rows, version=version)
        self._groups.upsert(groups, version=version)
        # Written last, because it marks the batch as complete for readers.
        self._files.append(files, version=version)
        release(new_rows)

    def result(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every row processed so far."""
        return self._decisions(self._files.version() + 1).drop("place")

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all their source columns."""
        before = self._files.version() + 1
        rows = self._read(_file_names(self._files.read(before=before)))
        dropped = self._decisions(before).filter(~F.col("kept")).select("place")
        with_location = rows.select(
            F.struct(rows["*"]).alias("document"), _row_location(rows)
        )
        return with_location.join(
            hint_shuffle_hash(dropped), "place", "left_anti"
        ).select("document.*")

    def _decisions(self, before: int) -> DataFrame:
        rows, groups, collisions = (
            table.read(before=before)
            for table in (self._rows, self._groups, self._collisions)
        )
        if collisions.isEmpty():
            resolved = salted_join(rows, groups, "digest")
        else:
            colliding_digests = collisions.select("digest").distinct()
            collision_free_groups = groups.join(
                colliding_digests, "digest", "left_anti"
            )
            collision_free = salted_join(rows, collision_free_groups, "digest", "inner")
            colliding = salted_join(rows, colliding_digests, "digest", "left_semi")
            resolved = collision_free.unionByName(
                _resolve_hash_collisions(colliding, collisions)
            )
        return resolved.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("place") == F.col("keeper.place")).alias("kept"),
            "digest",
            "place",
        )

    def _read(self, files: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *map(literal_path, sorted(files))
        )

    def _located(self, rows: DataFrame) -> DataFrame:
        content = F.coalesce("text", F.lit("")).cast("binary")
        return rows.select(
            F.col("doc_id").cast("bigint"),
            _row_location(rows),
            content.alias("content"),
            self._digest(content).alias("digest"),
        )


def deduplicate(
    documents: DataFrame, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> ExactDedupStream:
    """Run a new deduplication job over ``documents`` in the scratch directory and return the job.

    A plain Parquet scan is streamed in place; any other DataFrame is first written to Parquet.
    Empty input produces empty results.
    """
    spark = documents.sparkSession
    source = _parquet_source(documents)
    if source is None:
        documents.write.parquet(source := scratch_path(spark, "documents"))
    job = ExactDedupStream(
        spark, scratch_path(spark, "dedup"), documents.schema.toDDL()
    )
    job.catch_up(job.stream(source, batch_bytes))
    return job


def _group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "place")).alias("keeper"),
    ]


def _resolve_hash_collisions(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows by content where different texts share a digest."""
    variants = rows.join(collisions.select("place", "content"), "place", "left")
    # Content is null for copies of the first text; the struct makes the join key null-safe.
    variants = variants.select(
        *rows.columns, F.struct("digest", "content").alias("variant")
    )
    groups = variants.groupBy("variant").agg(*_group_aggregates())
    return salted_join(variants, groups, "variant").drop("variant")


def _row_location(rows: DataFrame) -> Column:
    metadata = rows.metadataColumn("_metadata")
    fields = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return F.struct(*fields).alias("place")


def _file_names(files: DataFrame) -> set[str]:
    """Collect distinct file names. The stream source already lists at least as many on the driver."""
    return {row[0] for row in files.distinct().collect()}


def _parquet_source(documents: DataFrame) -> str | None:
    """Return the source path for a plain scan of one Parquet file or flat directory, else None."""
    plan = documents._jdf.queryExecution().optimizedPlan()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString().lower() != "parquet"
    ):
        return None
    roots = plan.relation().location().rootPaths()
    if roots.size() != 1:
        return None
    root = HadoopPath(documents.sparkSession, roots.head().toString())
    # The stream recurses into subdirectories, which the batch scan skips or treats as partitions.
    reader = documents.sparkSession.read.schema(documents.schema)
    stream_files = reader.parquet(root.literal, recursiveFileLookup=True).inputFiles()
    is_unpartitioned = plan.relation().partitionSchema().isEmpty()
    return (
        root.path
        if is_unpartitioned and set(stream_files) == set(documents.inputFiles())
        else None
    )
