"""Detect changes that flip a pair's sign between positive (similar) and negative (dissimilar)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.operators.changes import CHANGE_ORDER, with_previous_change
from signfold.operators.graph import ENDS, sign_edges
from signfold.plans.combine import union_all
from signfold.plans.scratch import materialize, release
from signfold.sources.tables import PAIR_SCHEMA
from signfold.streaming.job import StreamJob


class SignFlipStream(StreamJob):
    """Maintains ``(change_id, src, dst, sign, previous_change_id)`` for every sign flip.

    A flip is a change with the opposite sign to the pair's previous change; removals have no sign.
    Changes can arrive arbitrarily late and out of order, so all are retained in ``history``. Each
    batch reads history only for the pairs it contains, and updates the flip status only for its
    own changes and their immediate successors.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = self._table(
            "history",
            f"{PAIR_SCHEMA}, changed_at timestamp_ntz, change_id bigint, sign tinyint",
            lookup=ENDS,
        )
        self.flips = self._table(
            "flips",
            f"change_id bigint, {PAIR_SCHEMA}, sign tinyint, previous_change_id bigint",
            key=["change_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        sign = F.when(~F.col("removed"), F.col("sign"))
        return sign_edges(stream).select(*ENDS, *CHANGE_ORDER, sign.alias("sign"))

    def commit(self, batch: DataFrame, version: int) -> None:
        stored_changes = self.history.read(
            before=version, matching=batch.select(*ENDS).distinct()
        )
        all_changes = (
            union_all([stored_changes.withColumn("is_known", F.lit(True)), batch])
            .groupBy(*batch.columns)
            .agg((F.count("is_known") == 0).alias("is_new"))
        )
        with_previous = with_previous_change(
            all_changes, ["change_id", "sign", "is_new"]
        )
        affected = materialize(
            with_previous.filter(F.col("is_new") | F.col("previous.is_new"))
        )

        is_flip = (F.col("sign") + F.col("previous.sign")).eqNullSafe(0)
        flips = affected.filter(is_flip).selectExpr(
            "*", "previous.change_id AS previous_change_id"
        )
        retracted = affected.filter(~is_flip & ~F.col("is_new"))
        self.history.append(affected.filter("is_new"), version=version)
        self.flips.upsert(flips, deleted=retracted, version=version)
        release(affected)

    def result(self) -> DataFrame:
        return self.flips.read()
