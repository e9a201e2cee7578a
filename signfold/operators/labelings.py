"""Wide-format representation and scoring of multiple clusterings of one graph."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from signfold.functions.counts import pair_count, safe_ratio
from signfold.functions.signs import is_agreement, is_disagreement
from signfold.operators.costs import complete_disagreements
from signfold.operators.graph import ENDS, find_hubs, join_endpoints, clean_edges
from signfold.operators.labels import drop_null_labels
from signfold.operators.sizes import cluster_sizes
from signfold.plans.combine import sum_by_key, union_all
from signfold.plans.limits import resident_parts
from signfold.plans.packed import packed_counts
from signfold.plans.resident import PrepartitionedTable
from signfold.plans.scratch import materialize, scratch_scope
from signfold.plans.skew import HotKeys

Name = int | str

# Maximum clusterings per pass over the edges. This limits row width, not row count.
BATCH_SIZE = 128


def labeling_names(df: DataFrame, by: str) -> list[Name]:
    """Collect the sorted, distinct, non-null trial or solution names from column ``by``."""
    names = df.filter(F.col(by).isNotNull()).select(by).distinct()
    return sorted(name for (name,) in names.collect())


def compute_in_batches(
    df: DataFrame,
    by: str,
    compute: Callable[[WideAssignments], DataFrame],
    names: Sequence[Name] | None = None,
) -> DataFrame:
    """Apply ``compute`` to the clusterings in batches of `BATCH_SIZE` and union the results."""
    names = labeling_names(df, by) if names is None else list(names)
    if len(names) <= BATCH_SIZE:
        return compute(WideAssignments.of(df, by, names))
    results = []
    for start in range(0, len(names), BATCH_SIZE):
        batch = names[start : start + BATCH_SIZE]
        with scratch_scope() as scope:
            result = compute(
                WideAssignments.of(df.filter(F.col(by).isin(batch)), by, batch)
            )
            results.append(scope.keep(materialize(result)))
    return union_all(results)


def build_names_df(
    spark: SparkSession, by: StructField, names: Sequence[Name]
) -> DataFrame:
    """Build a DataFrame with one row per name, so reports can include solutions with no rows."""
    return spark.range(1, numPartitions=1).select(
        F.explode(_name_array(by, names)).alias(by.name)
    )


@dataclass(frozen=True)
class WideAssignments:
    """Cluster labels from multiple trials, methods or solutions, pivoted to one row per vertex.

    With all of a vertex's labels in one row, the edges are joined and shuffled once regardless of
    how many clusterings are compared.

    Attributes:
        table: ``id`` and ``labels``, an array with one entry per name, null for a missing label.
        by: The output column that identifies the clustering.
        names: The clustering names, in the order of ``labels``.
        hubs: The graph's precomputed hot keys, if available.
    """

    table: DataFrame
    by: StructField
    names: tuple[Name, ...]
    hubs: HotKeys | None = None

    @classmethod
    def of(
        cls, df: DataFrame, by: str, names: Sequence[Name] | None = None
    ) -> WideAssignments:
        """Pivot ``(by, id, cluster_id)`` rows, keeping the smallest label of a duplicate vertex."""
        names = tuple(labeling_names(df, by) if names is None else names)
        labels = [
            F.min(F.when(F.col(by) == name, F.col("cluster_id"))) for name in names
        ]
        table = drop_null_labels(df).groupBy("id").agg(_label_array(labels))
        return cls(table, df.schema[by], names)

    def covering(self, vertices: DataFrame) -> WideAssignments:
        """Return labels for exactly these vertices, defaulting missing labels to the vertex id."""
        labels = [F.coalesce(F.get("labels", i), "id") for i in range(len(self.names))]
        joined = vertices.select("id").join(self.table, "id", "left")
        return replace(self, table=joined.select("id", _label_array(labels)))

    def materialized(self) -> WideAssignments:
        """Return a copy with the label table materialized."""
        return replace(self, table=materialize(self.table))

    def only(self, names: Sequence[Name]) -> WideAssignments:
        """Return a copy containing only the named clusterings."""
        labels = [F.get("labels", self.names.index(name)) for name in names]
        table = self.table.select("id", _label_array(labels))
        return replace(self, table=table, names=tuple(names))

    def pick(self, name: Name) -> DataFrame:
        """Return the named clustering as ``(id, cluster_id)``."""
        return self.table.select(
            "id", F.get("labels", self.names.index(name)).alias("cluster_id")
        )

    def stacked(self) -> DataFrame:
        """Unpivot to ``(by, id, cluster_id)`` per clustering and vertex, including null labels."""
        return self._unpivot(self.table, ["id"], cluster_id="labels")

    def against(self, vertices: DataFrame) -> DataFrame:
        """Full outer join with ``vertices``, flagged as ``known``, then unpivot like `stacked`."""
        known_vertices = vertices.select("id", F.lit(True).alias("known"))
        joined = known_vertices.join(self.table, "id", "full").fillna({"known": False})
        return self._unpivot(joined, ["id", "known"], cluster_id="labels")

    def on_edges(self, edges: DataFrame, hubs: HotKeys | None = None) -> DataFrame:
        """Return each edge per clustering, with nullable ``src_cluster`` and ``dst_cluster``."""
        joined = join_endpoints(
            edges, self.table, "left", self.hubs if hubs is None else hubs
        )
        return self._unpivot(
            joined, edges.columns, src_cluster="src_labels", dst_cluster="dst_labels"
        )

    def edge_scores(self, edges: DataFrame) -> DataFrame:
        """Return ``(by, n_edges, n_inside, n_agree, signed_cost)`` for each clustering.

        Missing labels default to the vertex id.
        """
        return self._per_name(self._edge_counts(edges))

    def scores(self, edges: DataFrame) -> DataFrame:
        """Return `edge_scores` plus ``n_clusters``, ``max_size``, ``agreement``, ``complete_cost``.

        Sizes count labelled vertices, so call `covering` first unless those match the graph's.
        """
        sizes = cluster_sizes(drop_null_labels(self.stacked()), [self.by.name])
        return self._per_name(
            self._edge_counts(edges), self._size_counts(sizes)
        ).withColumns(
            {
                "agreement": safe_ratio(F.col("n_agree"), F.col("n_edges")),
                "complete_cost": complete_disagreements(),
            }
        )

    def shapes(self) -> DataFrame:
        """Return ``(by, n_clusters, max_size, n_cluster_pairs)`` over the labelled vertices."""
        exploded = self.table.select(
            "id", F.posexplode("labels").alias("slot", "cluster_id")
        )
        labels = drop_null_labels(exploded).select("cluster_id", "slot")
        sizes = packed_counts(labels, resident_parts(self.table), "size")
        name = F.get(_name_array(self.by, self.names), "slot")
        return self._per_name(self._size_counts(sizes.withColumn(self.by.name, name)))

    def cheapest(self, scores: DataFrame, cost_col: str) -> tuple[Name, int]:
        """Return the name and cost of the lowest-cost clustering. Ties go to the smallest name."""
        best = scores.orderBy(cost_col, self.by.name).first()
        return best[self.by.name], best[cost_col]

    def _size_counts(self, sizes: DataFrame) -> DataFrame:
        size = F.col("size")
        return sizes.groupBy(self.by.name).agg(
            F.count("*").alias("n_clusters"),
            F.max(size).alias("max_size"),
            F.sum(pair_count(size)).alias("n_cluster_pairs"),
        )

    def _edge_counts(self, edges: DataFrame) -> DataFrame:
        edges = clean_edges(edges)
        hubs = find_hubs(edges) if self.hubs is None else self.hubs
        weight = F.col("weight")
        indices = range(len(self.names))
        # Only the weight's sign matters, and the source is not needed once its labels are joined.
        signed_edges = edges.select(
            *ENDS, F.signum(weight).cast("float").alias("weight")
        )
        by_src = PrepartitionedTable.of(signed_edges, "src", hubs)
        by_dst = replace(by_src, on="dst")
        labelled = by_src.join(self.table.toDF("src", "labels"))
        src_labels = _label_array(
            [F.coalesce(F.get("labels", i), "src") for i in indices]
        )
        repartitioned = by_dst.beside(labelled.select(*ENDS, "weight", src_labels))
        joined = by_dst.holding(repartitioned).join(
            self.table.toDF("dst", "dst_labels")
        )
        is_intra_cluster = F.col("src_cluster") == F.coalesce("dst_cluster", "dst")
        return (
            self._unpivot(
                joined,
                ["dst", "weight"],
                src_cluster="labels",
                dst_cluster="dst_labels",
            )
            .groupBy(self.by.name)
            .agg(
                F.count("*").alias("n_edges"),
                F.count_if(is_intra_cluster).alias("n_inside"),
                F.count_if(is_agreement(weight, is_intra_cluster)).alias("n_agree"),
                F.count_if(is_disagreement(weight, is_intra_cluster)).alias(
                    "signed_cost"
                ),
            )
        )

    def _per_name(self, *counts: DataFrame) -> DataFrame:
        names_df = build_names_df(self.table.sparkSession, self.by, self.names)
        return sum_by_key([names_df, *counts], [self.by.name])

    def _unpivot(
        self, df: DataFrame, keep_cols: Sequence[str], **array_cols: str
    ) -> DataFrame:
        names = _name_array(self.by, self.names)
        exploded = df.select("*", F.posexplode(names).alias("slot", self.by.name))
        value_cols = [
            F.get(array, "slot").alias(name) for name, array in array_cols.items()
        ]
        return exploded.select(self.by.name, *keep_cols, *value_cols)


def _name_array(by: StructField, names: Sequence[Name]) -> Column:
    return F.lit(list(names)).cast(ArrayType(by.dataType))


def _label_array(labels: Sequence[Column]) -> Column:
    return F.array(*labels).cast("array<bigint>").alias("labels")
