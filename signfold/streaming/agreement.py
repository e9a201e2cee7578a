"""Monitor daily agreement between incoming edges and the current clustering."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.functions.signs import is_agreement
from signfold.functions.times import epoch_seconds
from signfold.operators.graph import clean_edges
from signfold.operators.labels import label_edges, same_cluster
from signfold.plans.combine import sum_by_key
from signfold.sources.tables import ASSIGNMENT_SCHEMA, EDGE_CHANGE_SCHEMA
from signfold.streaming.job import StreamJob

DEFAULT_MAX_DELAY = timedelta(hours=24)


class DailyAgreementStream(StreamJob):
    """Maintains ``(change_date, n_edges, n_agree, ratio)``. A falling ratio calls for reclustering.

    Each change that sets a weight is counted once, on its ``changed_at`` date. Changes that arrive
    more than ``max_delay`` late are routed to the ``late`` table instead.

    Input must be ordered by ``arrived_at`` to within ``max_delay``. Redelivered events keep their
    original arrival time, so any event older than the watermark has already been counted, and the
    deduplication state stays small.

    Args:
        assignment: The clustering to monitor. Restarts in the same folder reuse the original one.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: str,
        assignment: DataFrame,
        max_delay: timedelta = DEFAULT_MAX_DELAY,
    ):
        super().__init__(assignment.sparkSession, folder)
        self.max_delay = max_delay
        self.labels = self._table("labels", ASSIGNMENT_SCHEMA)
        self.late = self._table("late", EDGE_CHANGE_SCHEMA)
        self.days = self._table(
            "days", "change_date date, n_edges bigint, n_agree bigint, ratio double"
        )
        self.labels.replace(assignment, version=0)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Deduplicate with an aggregation instead of dropDuplicates to get a map-side combine.
        # In a stream, current_timestamp is fixed per micro-batch and is unchanged on replay.
        return (
            clean_edges(stream)
            .filter(~F.col("removed"))
            .withColumn("arrival", F.timestamp_seconds(epoch_seconds("arrived_at")))
            .withWatermark(
                "arrival", f"{self.max_delay // timedelta(seconds=1) + 1} seconds"
            )
            .withColumn("seen", F.current_timestamp())
            .groupBy("arrival", *stream.columns)
            .agg((F.min("seen") == F.max("seen")).alias("only_in_this_batch"))
            .filter("only_in_this_batch")
            .select(*stream.columns)
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        is_late = F.col("arrived_at") > F.col("changed_at") + F.lit(self.max_delay)
        self.late.append(batch.filter(is_late), version=version)

        batch_counts = (
            label_edges(
                batch.filter(~is_late), self.labels.read(), keep_unlabelled=True
            )
            .groupBy(F.to_date("changed_at").alias("change_date"))
            .agg(
                F.count("*").alias("n_edges"),
                F.count_if(is_agreement(F.col("weight"), same_cluster())).alias(
                    "n_agree"
                ),
            )
        )
        totals = sum_by_key(
            [self.days.read(before=version).drop("ratio"), batch_counts],
            ["change_date"],
        )
        ratio = F.col("n_agree") / F.col("n_edges")
        self.days.replace(totals.withColumn("ratio", ratio), version=version)

    def result(self) -> DataFrame:
        return self.days.read()
