"""Bucket sweep: greedy cluster merging, one rank bucket at a time.

A sweep starts from singleton clusters and processes the buckets in order. Each vertex in the bucket
sums the signs of its outgoing edges (its votes) per neighbouring cluster and merges into the best
one if that does not increase the cost. Vertices already in its cluster move with it.

Multiple sweeps run together, with ``trial`` in every key, so the number of Spark steps equals the
number of buckets regardless of the number of trials. Each edge is counted once per sweep, in the
step for its source's bucket, and the state holds only relabelled vertices. A label changes only in
the bucket of the vertex it refers to, so a voting vertex is always still labelled with its own id.

With many trials, the votes are materialized twice, partitioned by source and by target, and are not
shuffled again. A step shuffles only the updated target labels needed by the current bucket's
sources, and the members of those sources' clusters. It writes only the changed labels,
co-partitioned with the votes by target.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from signfold.functions.counts import total
from signfold.operators.graph import ENDS, sign_edges
from signfold.operators.labelings import WideAssignments
from signfold.operators.merges import best_merges
from signfold.plans.combine import union_all
from signfold.plans.packed import PART, gather_with, packed_distinct
from signfold.plans.resident import PrepartitionedTable
from signfold.plans.scratch import materialize, materialize_bucketed, release
from signfold.plans.skew import HotKeys, hot_keys, salt_count, salted_join

# Compact the per-step change tables once there are more than this, to keep query plans small.
_MAX_CHANGE_TABLES = 8


def edge_votes(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, net)``, where ``net`` is the sign of each edge."""
    return sign_edges(edges).select(*ENDS, F.col("sign").alias("net"))


class BucketSweeper:
    """Partitions a graph's votes and runs one sweep per entry of ``buckets``.

    Args:
        votes: ``(src, dst, net)``, summed per pair. A net of 0 still defines a merge candidate.
        vertices: The ``id`` of every vertex. Duplicates are allowed.
        buckets: One expression per trial that maps ``id`` to a bucket. A vertex whose bucket is
            outside ``range(n_buckets)`` never initiates a merge.
        hubs: The graph's hot vertex keys.
        vertex_attrs: Any additional columns that ``buckets`` needs, at most one row per ``id``.
    """

    def __init__(
        self,
        votes: DataFrame,
        vertices: DataFrame,
        buckets: Sequence[Column],
        n_buckets: int,
        hubs: HotKeys,
        vertex_attrs: DataFrame | None = None,
    ):
        self._trials = range(len(buckets))
        self._n_buckets = n_buckets
        self._buckets = buckets
        self._traits = vertex_attrs
        self._final = None
        self._label_names = [f"label_{trial}" for trial in self._trials]
        by_src = PrepartitionedTable.of(
            votes, "src", hot_keys(votes, "src") if hubs else {}
        )
        by_dst = replace(by_src, on="dst", hubs=hubs)
        n_partitions = by_src.n_parts

        packed_cols, self._turns = _pack_bucket_columns(len(buckets), n_buckets)
        all_vertices = self._with_traits(packed_distinct(vertices, n_partitions), {})
        ranked = all_vertices.withColumns(
            {f"bucket_{t}": bucket for t, bucket in enumerate(buckets)}
        )
        self._schedule = materialize(ranked.select("id", *packed_cols))

        src_schedule = by_src.in_all_lanes(
            self._schedule.withColumnRenamed("id", "src")
        )
        net_votes = (
            gather_with(
                by_src.in_lanes(votes, "dst"), src_schedule, by_src.keys, n_partitions
            )
            .groupBy(*src_schedule.columns, "dst", PART)
            .agg(F.sum("net").alias("net"), F.count("*").alias("n_votes"))
        )

        # With few trials, a step reads few votes, so partition them on disk by step. With many, it
        # reads a large share, and tables shared by all steps need far less writing and shuffling.
        self._by_step = None
        if len(buckets) ** 2 <= n_buckets:
            self._by_step = materialize(self._per_trial(net_votes), split_by="bucket")
            raw_votes = by_dst.beside(votes.withColumn("n_votes", F.lit(1)))
            self._by_voter = by_src
            self._by_target = by_dst.holding(raw_votes)
        else:
            bucketed_votes = materialize_bucketed(
                net_votes, n_partitions, [PART], order=ENDS
            )
            self._by_voter = by_src.holding(bucketed_votes)
            salted_votes = by_dst.in_lanes(bucketed_votes.drop(PART, *by_src.keys[1:]))
            self._by_target = by_dst.receiving(salted_votes).stored()

    def run(self) -> WideAssignments:
        """Run the sweeps and return the materialized labels for every trial."""
        by_dst, changes = self._by_target, []
        for bucket in range(self._n_buckets):
            if len(changes) > _MAX_CHANGE_TABLES:
                compacted = by_dst.holding(self._latest(changes)).stored().rows
                release(*changes)
                changes = [compacted]
            updates = by_dst.in_all_lanes(self._moves(bucket, changes))
            changes.append(by_dst.receiving(updates).stored().rows)

        # The labels are already partitioned by target, so the join shuffles only the vertex ids.
        all_vertices = by_dst.holding(
            by_dst.visiting(self._schedule.selectExpr("id AS dst"))
        )
        filled_labels = {name: F.coalesce(name, "dst") for name in self._label_names}
        labels = all_vertices.meet(self._labels(changes)).withColumns(filled_labels)
        self._final = by_dst.holding(labels).stored().rows
        release(*changes)
        assignments = by_dst.without_copies(self._final).select(
            "dst", F.array(*self._label_names)
        )
        trial_field = StructField("trial", IntegerType())
        return WideAssignments(
            assignments.toDF("id", "labels"),
            trial_field,
            tuple(self._trials),
            by_dst.hubs,
        )

    def finish(self) -> WideAssignments:
        """Call `run`, then `release`, and return the assignments."""
        assignments = self.run()
        self.release()
        return assignments

    def cuts(self, condition: Column) -> tuple[list[int], list[int]]:
        """Return the per-trial sum and count of cut votes matching ``condition``, after `run`."""
        by_src = self._by_voter
        by_dst = self._by_target
        label_cols = self._label_names
        labels = by_dst.without_copies(self._final).select("dst", *label_cols)
        votes = by_dst.holding(by_dst.rows.filter(condition))
        labelled_votes = votes.meet(self._final).select(
            "src", "net", "n_votes", *label_cols
        )
        # A source's own labels use the same columns, in the only row with a null net.
        inputs = [
            by_src.in_lanes(labelled_votes),
            by_src.in_all_lanes(labels.toDF("src", *label_cols)),
        ]
        src_window = Window.partitionBy("src", PART)
        is_src_row = F.col("net").isNull()
        src_labels = {
            f"own_{name}": F.max(F.when(is_src_row, F.col(name))).over(src_window)
            for name in label_cols
        }
        combined = by_src.gathered(union_all(inputs)).withColumns(src_labels)
        cut_conditions = [
            F.col(src_label) != F.col(dst_label)
            for src_label, dst_label in zip(src_labels, label_cols)
        ]
        aggregates = [
            F.array(
                *[total(F.when(is_cut, F.col(metric))) for is_cut in cut_conditions]
            )
            for metric in ("net", "n_votes")
        ]
        return tuple(combined.agg(*aggregates).first())

    def release(self) -> None:
        """Delete the materialized schedule and vote tables."""
        release(
            self._schedule, self._by_step, self._by_voter.rows, self._by_target.rows
        )

    def _moves(self, bucket: int, changes: Sequence[DataFrame]) -> DataFrame:
        """Return ``(trial, dst, label, due, step)`` for each vertex ``dst`` relabelled in a step.

        ``due`` is the bucket of the new label, which is the only step that can change it again.
        """
        by_src = self._by_voter
        gains = self._gains(bucket, changes)
        members, hot_clusters = None, {}
        if changes:
            due_changes = self._by_target.without_copies(
                union_all(changes).filter(F.col("due") == bucket)
            )
            members = due_changes.selectExpr("trial", "label AS voter", "dst")
            hot_clusters = hot_keys(members, "voter")
        skewed_keys = {**by_src.hubs, **hot_clusters}
        is_skewed = salt_count(F.col("voter"), skewed_keys) > 1

        # Keep each merge in the partition that computed it and shuffle the cluster members there.
        updates = self._choices(gains.filter(~is_skewed), ["trial", "part"])
        updates = updates.withColumn("dst", F.col("voter"))
        if changes:
            updates = self._with_followers(updates, members.filter(~is_skewed))
        updates = updates.select("trial", "dst", "label", "due")
        if skewed_keys:
            skewed_updates = self._spread_moves(
                bucket, gains, members, hot_clusters, is_skewed
            )
            updates = updates.union(skewed_updates)
        return updates.withColumn("step", F.lit(bucket))

    def _with_followers(self, merges: DataFrame, members: DataFrame) -> DataFrame:
        """Return the merges, plus a copy for each member ``dst`` of the merging cluster."""
        by_src = self._by_voter
        # Coalesce so that packed shuffle batches stay full however many change tables there are.
        coalesced = members.withColumnRenamed("voter", "src").coalesce(by_src.n_parts)
        shuffled = by_src.gathered(by_src.in_lanes(coalesced, "dst"))
        shuffled = shuffled.selectExpr(
            "trial", f"{PART} AS part", "src AS voter", "dst"
        )
        cluster_window = Window.partitionBy("voter", "trial", "part")
        return (
            merges.unionByName(shuffled, allowMissingColumns=True)
            .withColumns(
                {name: F.max(name).over(cluster_window) for name in ("label", "due")}
            )
            .filter(F.col("label").isNotNull())
        )

    def _spread_moves(
        self,
        bucket: int,
        gains: DataFrame,
        members: DataFrame | None,
        hot_clusters: HotKeys,
        is_skewed: Column,
    ) -> DataFrame:
        """Return label updates for sources with too many votes or members for one partition."""
        gains = gains.filter(is_skewed)
        if self._by_voter.hubs:
            gains = gains.groupBy("voter", "trial", "dst_cluster").agg(
                F.sum("gain").alias("gain")
            )
        merges = self._choices(gains, ["trial"]).hint("shuffle_hash")

        trial_buckets = F.posexplode(F.array(*self._turns)).alias("trial", "bucket")
        active_vertices = self._schedule.select(trial_buckets, "id").filter(
            F.col("bucket") == bucket
        )
        all_members = active_vertices.selectExpr("trial", "id AS voter", "id AS dst")
        if members is not None:
            all_members = all_members.union(members)
        updates = salted_join(
            all_members.filter(is_skewed),
            merges,
            "voter",
            hot=hot_clusters,
            by=["trial"],
        )
        return updates.filter(F.col("label").isNotNull()).select(
            "trial", "dst", "label", "due"
        )

    def _choices(self, gains: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``(*by, voter, label, due)`` for sources that merge into another cluster."""
        best = best_merges(gains.withColumnRenamed("voter", "src_cluster"), by)
        merges = best.selectExpr(*by, "src_cluster AS voter", "dst_cluster AS id")
        label_bucket = self._of_trial(self._buckets)
        return self._with_traits(
            merges.filter("voter != id"), self._by_target.hubs
        ).select(
            *by,
            "voter",
            F.col("id").alias("label"),
            label_bucket.cast("bigint").alias("due"),
        )

    def _gains(self, bucket: int, changes: Sequence[DataFrame]) -> DataFrame:
        """Return ``(voter, trial, part, dst_cluster, gain)``. Only hubs span partitions."""
        by_src, by_dst = self._by_voter, self._by_target
        null_label = F.lit(None).cast("bigint")
        if self._by_step is None:
            vote_dfs = [
                self._due(by_src.rows, bucket, [PART]).withColumn("label", null_label)
            ]
            to_shuffle = [self._news(bucket, changes)] if changes else []
        else:
            bucket_votes = self._by_step.filter(F.col("bucket") == bucket).drop(
                "bucket"
            )
            vote_dfs, to_shuffle = [], [bucket_votes.withColumn("label", null_label)]
            if changes:
                labels = by_dst.without_copies(self._latest(changes)).drop(
                    "due", "step"
                )
                to_shuffle = [
                    salted_join(
                        bucket_votes, labels, "dst", hot=by_dst.hubs, by=["trial"]
                    )
                ]
        vote_dfs += [by_src.gathered(by_src.in_lanes(df, "dst")) for df in to_shuffle]
        return _aggregate_votes(vote_dfs)

    def _news(self, bucket: int, changes: Sequence[DataFrame]) -> DataFrame:
        """Return ``(src, dst, trial, label)`` for a step's votes whose target was relabelled."""
        label_cols = self._label_names
        labelled_votes = self._by_target.meet(self._labels(changes), "inner")
        label = self._of_trial([F.col(name) for name in label_cols])
        updates = self._due(labelled_votes, bucket, label_cols).withColumn(
            "label", label
        )
        return updates.filter(F.col("label").isNotNull()).select(
            *ENDS, "trial", "label"
        )

    def _labels(self, changes: Sequence[DataFrame]) -> DataFrame:
        """Return one row per relabelled vertex and salt, with its latest label in each trial."""
        labels = [
            F.max_by("label", F.when(F.col("trial") == trial, F.col("step"))).alias(
                name
            )
            for trial, name in enumerate(self._label_names)
        ]
        return self._by_target.combined(changes, [], *labels)

    def _latest(self, changes: Sequence[DataFrame]) -> DataFrame:
        """Return the latest change for each vertex, salt and trial."""
        latest = [
            F.max_by(name, "step").alias(name) for name in ("label", "due", "step")
        ]
        return self._by_target.combined(changes, ["trial"], *latest)

    def _of_trial(self, values: Sequence[Column]) -> Column:
        return F.coalesce(
            *[F.when(F.col("trial") == t, values[t]) for t in self._trials]
        )

    def _with_traits(self, df: DataFrame, hot: HotKeys) -> DataFrame:
        return (
            df if self._traits is None else salted_join(df, self._traits, "id", hot=hot)
        )

    def _due(
        self, votes: DataFrame, bucket: int, extra_cols: Sequence[str]
    ) -> DataFrame:
        active_votes = votes.filter(
            reduce(or_, [trial_bucket == bucket for trial_bucket in self._turns])
        )
        return (
            self._per_trial(active_votes, extra_cols)
            .filter(F.col("bucket") == bucket)
            .drop("bucket")
        )

    def _per_trial(self, votes: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        trial_buckets = F.posexplode(F.array(*self._turns)).alias("trial", "bucket")
        return votes.select(*ENDS, "net", *extra_cols, trial_buckets)


def _pack_bucket_columns(
    n_trials: int, n_buckets: int
) -> tuple[list[Column], list[Column]]:
    """Return the ``bucket_<trial>`` columns bit-packed into longs, and expressions to unpack them.

    Every vote includes its source's buckets, and one column per trial would double the row size.
    """
    n_bits = n_buckets.bit_length()
    bit_fields, unpack_exprs = {}, []
    for trial in range(n_trials):
        word_index, field_index = divmod(trial, 63 // n_bits)
        name, shift, bucket = (
            f"turns_{word_index}",
            field_index * n_bits,
            F.col(f"bucket_{trial}"),
        )
        encoded_bucket = F.when(bucket.between(0, n_buckets - 1), bucket).otherwise(
            n_buckets
        )
        bit_fields.setdefault(name, []).append(
            F.shiftleft(encoded_bucket.cast("bigint"), shift)
        )
        unpack_exprs.append(
            F.shiftright(name, shift).bitwiseAND(2**n_bits - 1).cast("int")
        )
    return [
        sum(fields).alias(name) for name, fields in bit_fields.items()
    ], unpack_exprs


def _aggregate_votes(vote_dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum votes per partition and cluster. A vote and its target's ``label`` may be two rows."""
    # Rename before the union so that Spark recognizes its inputs as co-partitioned.
    renames = {"src": "voter", PART: "part"}
    return (
        union_all(df.withColumnsRenamed(renames) for df in vote_dfs)
        .groupBy("voter", "trial", "part", "dst")
        .agg(
            F.sum("net").alias("net"),
            F.coalesce(F.max("label"), "dst").alias("dst_cluster"),
        )
        .groupBy("voter", "trial", "part", "dst_cluster")
        .agg(F.sum("net").alias("gain"))
    )
