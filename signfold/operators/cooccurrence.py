"""Build a similarity graph that connects items co-occurring in multiple baskets.

Enumerating all pairs per basket is quadratic in the largest basket, even though pairs that occur
only there are discarded. Two items in two baskets form a four-cycle, so each cycle is instead found
from its highest-degree vertex, the ``corner`` (Chiba and Nishizeki, SIAM J. Comput. 1985). Paths
from that vertex visit only smaller baskets or rarer items, which bounds the work for m rows by
m^1.5 plus the number of cycles, and makes the cost of a single huge basket linear in its size.

Large, similar baskets generate the same pairs many times. A basket therefore enumerates the pairs
in its overlaps with others only if those are fewer than its own pairs, and otherwise uses its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.counts import pair_count
from signfold.operators.graph import ENDS, join_endpoints, simple_pairs
from signfold.plans.combine import sum_by_key
from signfold.plans.limits import repartition_for_compute
from signfold.plans.scratch import (
    materialize,
    materialize_with_count,
    release,
    scratch_scope,
)
from signfold.plans.skew import hot_keys, salted_join

_BASKETS = ("corner", "opposite")


def cooccurrence_edges(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """Return ``(src, dst)``, smaller id first, for items sharing at least two distinct baskets."""
    basket_items = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    entries = materialize(basket_items.dropna().distinct())
    entries_with_sizes = _with_size(
        _with_size(entries, entries, "basket"), entries, "item"
    )
    graph = materialize(repartition_for_compute(entries_with_sizes, "basket", "item"))
    item_is_corner = F.col("item_size") >= F.col("basket_size")

    item_pairs = (
        _paths(graph, item_is_corner, corner="item", via="basket")
        .groupBy(F.col("corner").alias("src"), F.col("opposite").alias("dst"))
        .count()
        .filter(F.col("count") >= 2)
        .drop("count")
    )
    with scratch_scope() as scope:
        shared, n_shared = materialize_with_count(
            _paths(graph, ~item_is_corner, corner="basket", via="item")
        )
        all_pairs = (
            item_pairs.unionByName(_pairs_from_baskets(shared))
            if n_shared
            else item_pairs
        )
        edges = scope.keep(materialize(simple_pairs(all_pairs)))
    release(entries, graph)
    return edges


def _pairs_from_baskets(shared: DataFrame) -> DataFrame:
    """Return the item pairs that occur in a basket overlap or in the item lists of two baskets."""
    item_lists = materialize(_shortest_lists(shared))
    left, right = (item_lists.withColumnRenamed("item", endpoint) for endpoint in ENDS)
    n_baskets = F.when(F.col("corner") == F.col("opposite"), 1).otherwise(2)
    return (
        salted_join(left, right, _BASKETS, "inner")
        .filter(F.col("src") < F.col("dst"))
        .groupBy(*ENDS)
        .agg(F.sum(n_baskets).alias("n_baskets"))
        .filter(F.col("n_baskets") >= 2)
        .select(*ENDS)
    )


def _shortest_lists(shared: DataFrame) -> DataFrame:
    """Select each basket's overlaps or its own item list, whichever generates fewer pairs.

    Returns ``(corner, opposite, item)``, with ``corner == opposite`` for a basket's own list.
    """
    overlaps = materialize(
        shared.groupBy(*_BASKETS).count().filter(F.col("count") >= 2)
    )
    basket = F.explode(F.array(*_BASKETS)).alias("id")
    overlap_items = salted_join(
        shared, overlaps.select(*_BASKETS), _BASKETS, "left_semi"
    )
    own_items = materialize(overlap_items.select(basket, "item").distinct())

    sizes = [
        overlaps.select(basket, pair_count(F.col("count")).alias("n_overlap_pairs")),
        own_items.select("id", F.lit(1).alias("n_items")),
    ]
    use_own_list = (pair_count(F.col("n_items")) < F.col("n_overlap_pairs")).alias(
        "lists_own"
    )
    strategy = materialize(sum_by_key(sizes, ["id"]).select("id", use_own_list))
    selected = join_endpoints(overlaps.toDF(*ENDS, "count"), strategy).filter(
        ~(F.col("src_lists_own") & F.col("dst_lists_own"))
    )
    own_lists = salted_join(
        own_items, strategy.filter("lists_own").select("id"), "id", "left_semi"
    )
    overlap_lists = salted_join(
        shared, selected.select(*ENDS).toDF(*_BASKETS), _BASKETS, "left_semi"
    )
    return overlap_lists.unionByName(
        own_lists.select("id", "id", "item").toDF(*_BASKETS, "item")
    )


def _with_size(rows: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Add the basket size or item frequency, dropping keys of size 1, which are on no cycle."""
    size_col = f"{key}_size"
    sizes = (
        entries.groupBy(key)
        .agg(F.count("*").alias(size_col))
        .filter(F.col(size_col) >= 2)
    )
    return salted_join(rows, sizes, key, "inner", hot_keys(entries, key))


def _paths(graph: DataFrame, is_corner: Column, corner: str, via: str) -> DataFrame:
    """Return ``(corner, opposite, via)``: two-hop paths starting at their highest-degree vertex."""

    def degree_key(name: str) -> Column:
        return F.struct(F.col(f"{corner}_size").alias("size"), corner).alias(name)

    starts = graph.filter(is_corner).select(via, degree_key("start"))
    return (
        salted_join(graph.select(via, degree_key("end")), starts, via, "inner")
        .filter(F.col("end") < F.col("start"))
        .select(
            F.col("start")[corner].alias("corner"),
            F.col("end")[corner].alias("opposite"),
            via,
        )
    )
