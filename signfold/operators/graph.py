"""Projections, degrees and neighbourhoods of an edge table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.counts import half, total
from signfold.functions.ranks import (
    DEFAULT_SEED,
    DEFAULT_WIDTH,
    RankFunction,
    rank_bucket,
    md5_rank,
)
from signfold.functions.signs import (
    DEFAULT_WEIGHT,
    is_strictly_positive,
    is_positive,
    sign_of,
)
from signfold.plans.combine import sum_by_key
from signfold.plans.limits import resident_parts
from signfold.plans.packed import packed_distinct
from signfold.plans.skew import HotKeys, hot_keys, salted_join

ENDS = ("src", "dst")


def clean_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint and fill in missing weights. Other columns pass through."""
    return _drop_null_endpoints(edges).withColumn("weight", _weight_or_default(edges))


def sign_edges(edges: DataFrame) -> DataFrame:
    """Add ``sign``: 1 for a non-negative weight, otherwise -1 (including NaN)."""
    return clean_edges(edges).withColumn("sign", sign_of(F.col("weight")))


def canonical_edges(edges: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keep_cols, src, dst)`` with ``src <= dst``, without deduplicating."""
    return _drop_null_endpoints(edges).select(
        *keep_cols, F.least(*ENDS).alias("src"), F.greatest(*ENDS).alias("dst")
    )


def simple_pairs(
    edges: DataFrame, by: Sequence[str] = (), *, keep_loops: bool = False
) -> DataFrame:
    """Build the simple graph by deduplicating undirected edges within each ``by`` group."""
    return canonical_edges(
        edges if keep_loops else drop_self_loops(edges), by
    ).distinct()


def packed_simple_pairs(edges: DataFrame) -> DataFrame:
    """Return ungrouped `simple_pairs`, packing rows to trade CPU for a much smaller shuffle."""
    return _deduplicate_packed(canonical_edges(drop_self_loops(edges)))


def packed_graph_vertices(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return `graph_vertices` using the same packed shuffle as `packed_simple_pairs`."""
    return _deduplicate_packed(vertex_occurrences(edges, vertices))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different vertices."""
    return edges.filter(F.col("src") != F.col("dst"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit every edge and its reverse in a single scan. Self-loops are emitted once."""
    src, dst = F.col("src"), F.col("dst")
    forward = F.struct(src, dst)
    backward = F.struct(dst.alias("src"), src.alias("dst"))
    directions = F.when(src == dst, F.array(forward)).otherwise(
        F.array(forward, backward)
    )
    other_cols = [name for name in edges.columns if name not in ENDS]
    return edges.select(F.inline(directions), *other_cols)


def edge_endpoints(edges: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two ``(*keep_cols, id)`` rows, one per endpoint."""
    return _drop_null_endpoints(edges).select(
        *keep_cols, F.explode(F.array(*ENDS)).alias("id")
    )


def graph_vertices(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return the distinct edge endpoints as ``id``, together with any isolated ``vertices``."""
    return vertex_occurrences(edges, vertices).distinct()


def vertex_occurrences(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return one row per vertex occurrence: `graph_vertices` without deduplication."""
    ids = edge_endpoints(edges)
    return ids if vertices is None else ids.unionByName(_vertex_ids(vertices))


def vertex_degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return ``(id, degree)`` per vertex. A self-loop adds 2; isolated vertices have degree 0."""
    dfs = [edge_endpoints(edges).withColumn("degree", F.lit(1))]
    if vertices is not None:
        dfs.append(_vertex_ids(vertices))
    return sum_by_key(dfs, ["id"])


def rank_vertices(
    vertices: DataFrame,
    seed: int = DEFAULT_SEED,
    width: float = DEFAULT_WIDTH,
    rank: RankFunction = md5_rank,
) -> DataFrame:
    """Return ``(id, rank, bucket)`` with a deterministic pseudo-random rank for each vertex."""
    ranked = _vertex_ids(vertices).withColumn("rank", rank(F.col("id"), seed))
    return ranked.withColumn("bucket", rank_bucket(F.col("rank"), width))


def positive_neighbors(
    edges: DataFrame, seeds: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, neighbor)`` for each seed's neighbours over strictly positive edges.

    Direction, duplicates and self-loops are ignored. If ``among`` is given, neighbours are
    restricted to those vertices.
    """
    hubs = find_hubs(edges)
    adjacency = symmetrize_edges(strictly_positive_edges(edges)).toDF("id", "neighbor")
    neighbors = salted_join(adjacency, _vertex_ids(seeds), "id", "left_semi", hubs)
    if among is not None:
        allowed_ids = _vertex_ids(among).toDF("neighbor")
        neighbors = salted_join(neighbors, allowed_ids, "neighbor", "left_semi", hubs)
    return neighbors.select("id", "neighbor").distinct()


def strictly_positive_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for edges with weight above zero, excluding self-loops."""
    return (
        drop_self_loops(clean_edges(edges))
        .filter(is_strictly_positive(F.col("weight")))
        .select(*ENDS)
    )


def sign_counts() -> list[Column]:
    """Build the ``n_pos`` and ``n_neg`` aggregate expressions over a ``weight`` column."""
    positive = is_positive(F.col("weight"))
    return [F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg")]


def net_signed_pairs(edges: DataFrame) -> DataFrame:
    """Aggregate edge signs per pair of distinct vertices into ``(src, dst, n_pos, n_neg, sign)``.

    ``sign`` is the majority sign across both directions, or 0 on a tie.
    """
    undirected_edges = canonical_edges(drop_self_loops(clean_edges(edges)), ["weight"])
    majority_sign = F.signum(F.col("n_pos") - F.col("n_neg")).cast("tinyint")
    return (
        undirected_edges.groupBy(*ENDS)
        .agg(*sign_counts())
        .withColumn("sign", majority_sign)
    )


def majority_signed_pairs(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, sign)`` with each pair's majority sign, dropping ties."""
    return net_signed_pairs(edges).filter(F.col("sign") != 0).select(*ENDS, "sign")


def graph_size(edges: DataFrame) -> DataFrame:
    """Return one row, ``(n_vertices, n_edges)``. Duplicates and self-loops count as edges."""
    return vertex_degrees(edges).agg(
        F.count("*").alias("n_vertices"), half(total("degree")).alias("n_edges")
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a one-row profile counting the special cases that the algorithms handle differently.

    ``n_skipped`` counts rows with a null endpoint; all other metrics exclude those rows.
    ``n_positive``, ``n_zero``, ``n_negative`` and ``n_nan`` break down ``n_edges`` by weight.
    ``n_pairs`` counts adjacent pairs of distinct vertices, and ``n_mutual_pairs`` those with edges
    in both directions.
    """
    src = F.col("src")
    dst = F.col("dst")
    weight = F.col("weight")
    is_valid = _has_both_endpoints()
    normalized = edges.select(
        *[F.when(is_valid, F.col(end).cast("bigint")).alias(end) for end in ENDS],
        _weight_or_default(edges).alias("weight"),
    )
    categories = {
        "n_skipped": src.isNull(),
        "n_positive": is_strictly_positive(weight),
        "n_zero": weight == 0,
        "n_negative": weight < 0,
        "n_nan": F.isnan(weight),
    }
    category = F.coalesce(
        *[F.when(cond, code) for code, cond in enumerate(categories.values())]
    )
    # Key each row by its pair, by each endpoint and by its category, so all metrics share one scan
    # and one shuffle, and pairs do not need a counter for every category.
    keys_expr = """stack(4,
        least(src, dst), greatest(src, dst), src, NULL, dst, NULL, NULL, kind
    ) AS (low, high)"""
    direction_bit = F.when(src < dst, 1).when(src > dst, 2).otherwise(0)
    counts_by_key = (
        normalized.withColumn("kind", category.cast("bigint"))
        .selectExpr("*", keys_expr)
        .groupBy("low", "high")
        .agg(
            F.count("*").alias("n_rows"), (F.bit_or(direction_bit) == 3).alias("mutual")
        )
    )
    low = F.col("low")
    high = F.col("high")
    n_rows = F.col("n_rows")
    n_skipped, *weight_counts = (
        total(F.when(low.isNull() & (high == code), n_rows)).alias(name)
        for code, name in enumerate(categories)
    )
    return counts_by_key.agg(
        n_skipped,
        total(F.when(low <= high, n_rows)).alias("n_edges"),
        F.count_if(low.isNotNull() & high.isNull()).alias("n_vertices"),
        total(F.when(low == high, n_rows)).alias("n_loops"),
        *weight_counts,
        F.count_if(low < high).alias("n_pairs"),
        F.count_if((low < high) & F.col("mutual")).alias("n_mutual_pairs"),
    )


def find_hubs(edges: DataFrame) -> HotKeys:
    """Find hot keys for joins on either endpoint: vertices with too many edges for one task."""
    return hot_keys(edges, *ENDS)


def join_endpoints(
    edges: DataFrame, table: DataFrame, how: str = "left", hubs: HotKeys | None = None
) -> DataFrame:
    """Join a table with one row per ``id`` to both edge endpoints, salting hubs to avoid skew.

    Every other column ``x`` of the table is added as ``src_x`` and ``dst_x``. Pass ``hubs`` from
    `find_hubs` on the underlying table if ``edges`` is expensive to recompute.
    """
    if hubs is None:
        hubs = find_hubs(edges)
    for end in ENDS:
        col_names = [end if name == "id" else f"{end}_{name}" for name in table.columns]
        edges = salted_join(
            edges, table.toDF(*col_names), end, how, hubs, keep_lane=end == "src"
        )
    return edges


def _deduplicate_packed(rows: DataFrame) -> DataFrame:
    return packed_distinct(rows, resident_parts(rows))


def _weight_or_default(edges: DataFrame) -> Column:
    raw_weight = F.col("weight") if "weight" in edges.columns else F.lit(None)
    return F.coalesce(raw_weight.cast("double"), F.lit(DEFAULT_WEIGHT))


def _has_both_endpoints() -> Column:
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def _drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Cast endpoints to ``bigint`` and drop rows where either is null."""
    if any(data_type != "bigint" for name, data_type in edges.dtypes if name in ENDS):
        edges = edges.withColumns({end: F.col(end).cast("bigint") for end in ENDS})
    return edges.filter(_has_both_endpoints())


def _vertex_ids(vertices: DataFrame) -> DataFrame:
    return vertices.filter(F.col("id").isNotNull()).select("id")
