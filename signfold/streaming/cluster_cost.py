"""Incrementally update each cluster's signed cost as edges are added, reweighted and removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.signs import is_disagreement
from signfold.operators.changes import CHANGE_ORDER, last_changes
from signfold.operators.graph import ENDS, find_hubs, graph_vertices
from signfold.operators.labels import label_edges, same_cluster
from signfold.plans.combine import sum_by_key
from signfold.plans.scratch import materialize, release
from signfold.sources.tables import ASSIGNMENT_SCHEMA, PAIR_SCHEMA
from signfold.streaming.job import StreamJob

_METRIC_COLUMNS = ("n_edges", "cost")


class ClusterCostStream(StreamJob):
    """Maintains ``(cluster_id, n_edges, cost)``, grouping edges by their source vertex's cluster.

    For each directed pair, the job stores its contribution to these metrics and its latest change.
    A batch applies deltas only for pairs with a newer change, so late and duplicate changes are
    handled safely, and the full graph is never rejoined to its labels.

    Args:
        edges: The initial graph, before any changes.
        assignment: The clustering. Restarts in the same folder reuse the original graph and labels.
    """

    def __init__(self, folder: str, edges: DataFrame, assignment: DataFrame):
        super().__init__(edges.sparkSession, folder)
        self.labels = self._table("labels", ASSIGNMENT_SCHEMA, key=["id"])
        self.pairs = self._table(
            "pairs",
            f"{PAIR_SCHEMA}, cluster_id bigint, n_edges bigint, cost bigint, "
            "changed_at timestamp_ntz, change_id bigint",
            key=ENDS,
        )
        self.costs = self._table(
            "costs",
            "cluster_id bigint, n_edges bigint, cost bigint",
            key=["cluster_id"],
        )
        if self.costs.version() < 0:
            self._load(edges, assignment)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*ENDS, "weight", "removed", *CHANGE_ORDER)

    def commit(self, batch: DataFrame, version: int) -> None:
        updates = materialize(self._newer_changes(batch, version))
        deltas = updates.groupBy("cluster_id").agg(
            *[
                F.sum(F.col(name) - F.zeroifnull(f"old.{name}")).alias(name)
                for name in _METRIC_COLUMNS
            ]
        )
        previous_totals = self.costs.read(
            before=version, matching=deltas.select("cluster_id")
        )
        totals = materialize(sum_by_key([previous_totals, deltas], ["cluster_id"]))

        is_empty = F.col("n_edges") == 0
        self.pairs.upsert(updates, version=version)
        self.costs.upsert(
            totals.filter(~is_empty), deleted=totals.filter(is_empty), version=version
        )
        release(updates, totals)

    def result(self) -> DataFrame:
        return self.costs.read()

    def _load(self, edges: DataFrame, assignment: DataFrame) -> None:
        self.labels.replace(assignment, version=0)
        pairs = (
            label_edges(edges, self.labels.read(), keep_unlabelled=True)
            .groupBy(*ENDS, F.col("src_cluster").alias("cluster_id"))
            .agg(
                F.count("*").alias("n_edges"),
                F.count_if(_is_contradicted()).alias("cost"),
            )
            .withColumn("changed_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("change_id", F.lit(None).cast("bigint"))
        )
        self.pairs.replace(pairs, version=0)
        pair_metrics = self.pairs.read().select("cluster_id", *_METRIC_COLUMNS)
        self.costs.replace(sum_by_key([pair_metrics], ["cluster_id"]), version=0)

    def _newer_changes(self, batch: DataFrame, version: int) -> DataFrame:
        """Return updated rows for pairs with a newer change, with the stored state in ``old``."""
        latest = last_changes(batch)
        stored_pairs = self.pairs.read(before=version, matching=latest.select(*ENDS))
        previous_state = stored_pairs.select(
            *ENDS,
            F.struct(F.struct(*CHANGE_ORDER).alias("seen"), *_METRIC_COLUMNS).alias(
                "old"
            ),
        )
        # Pairs with no prior change have null ordering columns, which sort before any change.
        is_newer = F.col("old").isNull() | (F.struct(*CHANGE_ORDER) > F.col("old.seen"))
        updates = latest.join(previous_state, list(ENDS), "left").filter(is_newer)
        is_active = ~F.col("removed")
        labels = self.labels.read(matching=graph_vertices(batch))
        labelled = label_edges(
            updates, labels, keep_unlabelled=True, hubs=find_hubs(batch)
        )
        return labelled.select(
            *ENDS,
            F.col("src_cluster").alias("cluster_id"),
            is_active.cast("bigint").alias("n_edges"),
            (is_active & _is_contradicted()).cast("bigint").alias("cost"),
            *CHANGE_ORDER,
            "old",
        )


def _is_contradicted() -> Column:
    return is_disagreement(F.col("weight"), same_cluster())
