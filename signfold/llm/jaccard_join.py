"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

1. Documents with identical shingles are deduplicated into one set, however many there are.
2. The `chosen_path` search generates candidate sets using only their sketches.
3. Candidates are partitioned into blocks of bounded size, co-locating likely matches.
4. A group that spans several blocks is compared with one representative set, its centre. Sets
   within half the maximum distance of the centre form a core: by the triangle inequality they are
   all linked to each other, so their links are counted without further comparisons.
5. Every other pair of blocks that contains a candidate pair is a tile, which is compared exactly
   using the texts. Each pair of sets is handled by only one tile or core, so each of those can emit
   counts and a spanning forest instead of its pairs.

As a result, there are no false positives, no task holds more than two blocks, and a tight cluster
of near-duplicates takes linear work. Link counts are exact, so sets outside a core are still compared
with all their candidates, across many tasks. Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.llm.arrays import list_array, row_sums
from signfold.llm.batches import Columns, map_slices, with_arrow_udf_columns
from signfold.llm.chosen_path import SearchPlan, find_candidates
from signfold.llm.columns import hint_shuffle_hash, row_key, sanitize_text
from signfold.llm.shingles import minhash_signatures, shingle_hashes, pack_sketches
from signfold.llm.tiles import count_links, find_cores, list_pairs
from signfold.operators.components import connected_components
from signfold.operators.graph import ENDS, symmetrize_edges, join_endpoints
from signfold.plans.limits import compact_small_partitions
from signfold.plans.scratch import (
    materialize,
    materialize_compact,
    materialize_with_count,
    release,
    scratch_scope,
)
from signfold.plans.skew import salted_join

_MAX_SETS_PER_BLOCK = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join of ``(doc_id, text)`` documents on the Jaccard similarity of their shingles.

    Text is lowercased and split on whitespace. A text with fewer than ``n_words`` words is a single
    shingle, so it only matches texts with the same words. Null and empty texts are duplicates of
    each other. Every row is a document, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces empty results.

    Attributes:
        n_words: Number of words per shingle.
        search: Similarity threshold and candidate search settings.
        block_bytes: Target size of the text in each block, in bytes.
    """

    n_words: int = 5
    search: SearchPlan = SearchPlan()
    block_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.n_words < 1 or self.block_bytes < 1:
            raise ValueError(
                "a shingle has at least one word, and a block at least one byte"
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id, n_links, class_size)`` for every row.

        A class is a connected component, identified by its smallest id. ``n_links`` counts the
        other rows that meet the similarity threshold with this one, including exact duplicates.
        """
        return self._classify(documents).select(
            "doc_id", "class_id", "n_links", "class_size"
        )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return ``(left_id, right_id, similarity)`` per linked pair, for corpora with few matches.

        Documents with the same shingles appear once, under their smallest id.
        """
        rows, sets = self._sketch(documents)
        release(rows)
        schema = "left_id bigint, right_id bigint, similarity double"
        with scratch_scope() as scope:
            pairs, buckets = find_candidates(sets, self.search)
            blocks = self._deal_blocks(_assign_candidate_groups(sets, pairs, buckets))
            tiles = _build_tiles(
                _fetch_texts(documents, blocks), _assign_tiles(blocks, pairs, buckets)
            )
            return self._compare(scope.keep(tiles), list_pairs, schema)

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per class with its original columns.

        Keeps the smallest id, with nulls last, and breaks ties by a hash of the text. Among rows
        with the same id and text, an arbitrary one is kept.
        """
        retained_keys = (
            self._classify(documents)
            .filter(F.col("row_key") == F.col("keeper_key"))
            .groupBy("row_key")
            .agg((F.count("*") > 1).alias("is_repeated"))
        )
        retained_keys = materialize_compact(retained_keys)

        def get_rows(keys: DataFrame) -> DataFrame:
            join_condition = row_key(documents) == keys["row_key"]
            return documents.join(hint_shuffle_hash(keys), join_condition, "left_semi")

        unique_rows = get_rows(retained_keys.filter("NOT is_repeated"))
        dup_keys = retained_keys.filter("is_repeated")
        if dup_keys.isEmpty():
            return unique_rows
        return unique_rows.union(get_rows(dup_keys).dropDuplicates(["doc_id", "text"]))

    def _classify(self, documents: DataFrame) -> DataFrame:
        rows, sets = self._sketch(documents)
        with scratch_scope() as scope:
            forests = scope.keep(
                materialize_compact(self._report_links(documents, sets))
            )
        members = materialize_compact(
            sets.join(_merge_forests(forests), "set_key", "left").select(
                "set_key",
                "first",
                "n_rows",
                F.coalesce("root", "set_key").alias("root"),
                (F.col("n_rows") - 1 + F.zeroifnull("n_linked")).alias("n_links"),
            )
        )
        release(sets)
        components = members.groupBy("root").agg(
            F.min("first").alias("keeper"), F.sum("n_rows").alias("class_size")
        )
        set_classes = salted_join(
            members, materialize_compact(components), "root"
        ).select(
            "set_key",
            F.col("keeper.doc_id").alias("class_id"),
            F.col("keeper.row_key").alias("keeper_key"),
            "n_links",
            "class_size",
        )
        return salted_join(
            rows.select("doc_id", "row_key", "set_key"), set_classes, "set_key"
        )

    def _sketch(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize and return the sketches per row and per distinct shingle set."""
        texts = documents.select(
            F.col("doc_id").cast("bigint"),
            row_key(documents).alias("row_key"),
            F.zeroifnull(F.octet_length("text")).alias("n_bytes"),
            "text",
        )
        schema = "set_key bigint, tokens array<int>, sketch array<bigint>"
        sketched = with_arrow_udf_columns(
            texts, partial(_sketch_texts, self), [sanitize_text()], schema
        )
        rows = materialize(sketched.drop("text"))
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row_key"
        )
        sets = rows.groupBy("set_key").agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("n_rows"),
            F.max("n_bytes").alias("n_bytes"),
            *[F.any_value(name).alias(name) for name in ("tokens", "sketch")],
        )
        return rows, materialize_compact(sets)

    def _report_links(self, documents: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``(set_key, root, n_linked)`` for each tile and core that a set belongs to."""
        pairs, buckets = find_candidates(sets, self.search)
        blocks = self._deal_blocks(_assign_candidate_groups(sets, pairs, buckets))
        texts = _fetch_texts(documents, blocks)
        blocks = self._set_cores_apart(blocks, buckets, texts)

        tiles = _build_tiles(texts, _assign_tiles(blocks, pairs, buckets))
        schema = "set_key bigint, root bigint, n_linked bigint"
        return self._compare(tiles, count_links, schema).union(_core_links(blocks))

    def _compare(
        self, groups: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        return map_slices(
            groups, partial(compare_fn, self.n_words, self.search.threshold), schema
        )

    def _deal_blocks(self, candidates: DataFrame) -> DataFrame:
        """Hash-partition each ``home`` group into ``n_blocks``, assigning each set a ``block``."""
        candidates = materialize_compact(candidates)
        block_fraction = F.greatest(
            F.col("n_bytes") / self.block_bytes, F.lit(1 / _MAX_SETS_PER_BLOCK)
        )
        sizes = materialize_compact(
            candidates.groupBy("home").agg(
                F.ceil(F.sum(block_fraction)).alias("n_blocks")
            )
        )
        block = F.xxhash64("home", F.pmod("set_key", "n_blocks"))
        return materialize_compact(
            salted_join(candidates, sizes, "home").withColumn("block", block)
        )

    def _set_cores_apart(
        self, blocks: DataFrame, buckets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Set ``core`` to the centre's key for core members, and move each core to its own blocks."""
        large_groups = blocks.filter(F.col("n_blocks") > 1)
        # The set that the search most often left in a dense bucket has the fewest unique shingles.
        scores = buckets.groupBy("set_key").agg(F.sum("size").alias("company"))
        centre_key = F.max(F.struct("company", "set_key"))["set_key"].alias("set_key")
        centres, n_centres = materialize_with_count(
            compact_small_partitions(
                large_groups.join(scores, "set_key", "left")
                .groupBy("home")
                .agg(centre_key)
            )
        )
        if not n_centres:
            return blocks

        centres = texts.join(hint_shuffle_hash(centres), "set_key")
        block_centres = salted_join(
            large_groups.select("home", "block").distinct(), centres, "home"
        )
        members = texts.join(
            hint_shuffle_hash(large_groups.select("set_key", "home", "block")),
            "set_key",
        )
        blocks_with_centres = (
            block_centres.withColumn("is_centre", F.lit(True))
            .unionByName(members.withColumn("is_centre", F.lit(False)))
            .groupBy("block")
            .agg(
                F.collect_list(F.struct("set_key", "is_centre", "text")).alias(
                    "members"
                )
            )
        )
        cores = self._compare(
            blocks_with_centres, find_cores, "set_key bigint, core bigint"
        )
        with_cores = blocks.drop("core", "block", "n_blocks").join(
            cores, "set_key", "left"
        )
        return self._deal_blocks(
            with_cores.withColumn("home", F.xxhash64("home", "core"))
        )


def _assign_candidate_groups(
    sets: DataFrame, pairs: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the candidate sets with their group key, ``home``, and a null ``core``."""
    return (
        _choose_block_groups(pairs, buckets)
        .join(sets, "set_key")
        .select("set_key", "home", "first.doc_id", "first.row_key", "n_rows", "n_bytes")
        .withColumn("core", F.lit(None).cast("bigint"))
    )


def _fetch_texts(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Materialize one ``text`` for each candidate ``set_key``."""
    texts = documents.select(row_key(documents).alias("row_key"), "text")
    matched = texts.join(
        hint_shuffle_hash(blocks.select("row_key", "set_key")), "row_key"
    ).distinct()
    return materialize_compact(matched.select("set_key", sanitize_text().alias("text")))


def _assign_tiles(blocks: DataFrame, pairs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each candidate set to every ``(low, high)`` tile that includes its block."""
    block_lookup = blocks.select(F.col("set_key").alias("id"), "core", "block")
    block_cols = ("src_block", "dst_block")
    needs_comparison = F.coalesce(F.col("src_core") != F.col("dst_core"), F.lit(True))

    block_pairs = (
        join_endpoints(pairs, block_lookup).filter(needs_comparison).select(*block_cols)
    )

    # Join each block to its bucket's distinct cores first, so blocks of one core are never paired.
    bucket_blocks = materialize_compact(
        buckets.join(blocks, "set_key").select("path", "core", "block").distinct()
    )
    join_key = F.struct("path", "core").alias("party")
    bucket_cores = bucket_blocks.select(
        "path", join_key, F.col("core").alias("dst_core")
    ).distinct()
    bucket_block_pairs = (
        bucket_blocks.toDF("path", "src_core", "src_block")
        .join(bucket_cores, "path")
        .filter(needs_comparison)
        .join(
            bucket_blocks.select(join_key, F.col("block").alias("dst_block")), "party"
        )
    )
    tile_blocks = (
        block_pairs.union(bucket_block_pairs.select(*block_cols))
        .select(
            F.least(*block_cols).alias("low"), F.greatest(*block_cols).alias("high")
        )
        .distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    )
    assignments = blocks.select("block", "set_key", "doc_id", "n_rows").join(
        tile_blocks, "block"
    )
    return materialize_compact(assignments)


def _build_tiles(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build one row per tile, with the texts of its one or two blocks as ``members``."""
    member = F.struct(
        "set_key",
        "doc_id",
        "n_rows",
        (F.col("block") == F.col("low")).alias("is_left"),
        (F.col("block") == F.col("high")).alias("is_right"),
        "text",
    )
    tiles = texts.join(hint_shuffle_hash(assignments), "set_key").groupBy("low", "high")
    return tiles.agg(F.collect_list(member).alias("members")).select("members")


def _core_links(blocks: DataFrame) -> DataFrame:
    """Return ``(set_key, root, n_linked)``, linking each set to the rows of the rest of its core."""
    members = blocks.filter(F.col("core").isNotNull()).select(
        "set_key", "core", "n_rows"
    )
    sizes = members.groupBy("core").agg(F.sum("n_rows").alias("size"))
    return salted_join(members, sizes, "core").select(
        "set_key",
        F.col("core").alias("root"),
        (F.col("size") - F.col("n_rows")).alias("n_linked"),
    )


def _choose_block_groups(pairs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return ``(set_key, home)``, where the group key ``home`` co-locates most candidate pairs.

    A block is replicated to each of its tiles, so a few full blocks cost far less than many small
    ones. Search runs find one cluster as many overlapping buckets, so each is assigned to the largest
    bucket it overlaps. A paired set takes its neighbours' group, or else the largest key in its pairs.
    """
    max_priority = F.max("pull").alias("pull")
    largest = buckets.groupBy("set_key").agg(
        F.max(F.struct("size", "path")).alias("pull")
    )
    targets = materialize_compact(
        buckets.join(largest, "set_key").groupBy("path").agg(max_priority)
    )
    by_bucket = (
        salted_join(buckets, targets, "path").groupBy("set_key").agg(max_priority)
    )

    fallback = F.struct(
        F.lit(0).cast("bigint").alias("size"), F.greatest(*ENDS).alias("path")
    )
    dst_priorities = by_bucket.toDF("dst", "pull")
    by_pair = salted_join(symmetrize_edges(pairs), dst_priorities, "dst").select(
        F.col("src").alias("set_key"), F.coalesce("pull", fallback).alias("pull")
    )
    return (
        by_bucket.union(by_pair)
        .groupBy("set_key")
        .agg(F.max("pull")["path"].alias("home"))
    )


def _sketch_texts(join: JaccardJoin, texts: pa.Array) -> Columns:
    shingles, offsets = shingle_hashes(texts, join.n_words)
    signatures = minhash_signatures(shingles, offsets, join.search.seed)
    list_columns = [
        list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
        for matrix in (signatures, pack_sketches(signatures))
    ]
    return [row_sums(shingles, offsets, np.uint64).view(np.int64), *list_columns]


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge the materialized spanning forests into one ``(set_key, root, n_linked)`` row per set."""
    linked = materialize_compact(
        forests.groupBy("set_key").agg(
            F.min("root").alias("root"), F.sum("n_linked").alias("n_linked")
        )
    )
    cross_tree_edges = (
        forests.select("set_key", F.col("root").alias("src"))
        .join(linked.select("set_key", F.col("root").alias("dst")), "set_key")
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    edges, n_edges = materialize_with_count(compact_small_partitions(cross_tree_edges))
    if n_edges:
        merged = salted_join(
            linked, connected_components(edges).toDF("root", "lowest"), "root"
        )
        linked = merged.withColumn("root", F.coalesce("lowest", "root"))
    release(forests, edges)
    return linked.select("set_key", "root", "n_linked")
