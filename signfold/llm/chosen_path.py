"""Candidate search for the chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all sets in one bucket. An oversized bucket samples 1 / threshold token positions
on average, and is split by the token at each position. Two sets at the threshold therefore share
one child bucket on average, while less similar sets are quickly separated. Small buckets are
searched by brute force, and runs are repeated until the target recall is reached.

A bucket is identified by a hash of its path, which also seeds its sampling. Each set can therefore
compute its buckets independently, and all runs share the same few shuffles of narrow rows.

Splitting a bucket of near-duplicates would only replicate it, so splitting stops once all but a few
outliers are similar to the bucket's representative set. The similar sets are returned as a dense
cluster (``is_crowd``), and the outliers (``is_stray``) are compared with every member by brute
force, so no pair in the bucket is missed.
"""

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.ranks import DEFAULT_SEED, hash_uniform
from signfold.llm.shingles import N_SKETCH_WORDS, N_TOKENS
from signfold.plans.combine import union_all
from signfold.plans.limits import compact_small_partitions
from signfold.plans.scratch import (
    materialize,
    materialize_compact,
    materialize_with_metrics,
    release,
)
from signfold.plans.skew import hot_keys, salted_join

_MEMBER_COLUMNS = ("path", "size", "set_key")
_EVEN_BITS_MASK = 0x5555555555555555
# The share of the false negative budget allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.01


@dataclass(frozen=True)
class SearchPlan:
    """Parameters of the candidate search.

    Attributes:
        threshold: Minimum Jaccard similarity of a matching pair, from 0.3 to 1.
        recall: Probability of finding a pair that is exactly at the threshold and has to traverse
            all levels. Every other matching pair is more likely to be found.
        small_bucket: Maximum number of sets in a bucket that is searched by brute force.
        max_depth: Maximum split depth. A bucket that is still large at this depth holds highly
            similar sets that further splits would not separate, so it is returned whole.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 32
    max_depth: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold is from 0.3 to 1, and the recall between 0 and 1"
            )
        if self.small_bucket < 2 or self.max_depth < 1:
            raise ValueError(
                "a small bucket has room for two sets, and the depth is at least 1"
            )

    @cached_property
    def max_mismatches(self) -> int:
        """Maximum number of positions in which the sketches of a candidate pair may differ."""
        # Different tokens still collide on two given bits a quarter of the time.
        cdf = np.cumsum(_binomial_pmf(0.75 * (1 - self.threshold)))
        return int(
            np.searchsorted(cdf, 1 - _SKETCH_FALSE_NEGATIVE_SHARE * (1 - self.recall))
        )

    @cached_property
    def n_runs(self) -> int:
        """Minimum number of independent runs needed to reach the target recall."""
        match_rate = np.arange(N_TOKENS + 1) / N_TOKENS
        p_extra_child, n_children = math.modf(1 / self.threshold)
        survival = np.ones(N_TOKENS + 1)
        for _ in range(self.max_depth):
            p_miss = 1 - match_rate * survival
            survival = 1 - p_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_miss
            )
        max_miss_rate = (1 - _SKETCH_FALSE_NEGATIVE_SHARE) * (1 - self.recall)
        pmf = _binomial_pmf(self.threshold)
        return next(
            n for n in itertools.count(1) if pmf @ (1 - survival) ** n <= max_miss_rate
        )

    @cached_property
    def crowd_mismatches(self) -> float:
        """Maximum sketch distance of sets expected to share a bucket at full depth in some run."""
        similarity = self.threshold * self.n_runs ** (-1 / self.max_depth)
        return N_TOKENS * 0.75 * (1 - similarity)


def find_candidates(sets: DataFrame, plan: SearchPlan) -> tuple[DataFrame, DataFrame]:
    """Find candidate matches in a materialized table of distinct ``(set_key, tokens, sketch)``.

    Returns:
        Two materialized tables: the brute-force pairs ``(src, dst)`` with similar sketches, and the
        members ``(path, size, set_key)`` of dense clusters and of buckets that remained oversized.
    """
    runs = F.explode(F.sequence(F.lit(1), F.lit(plan.n_runs))).alias("run")
    roots = sets.select("set_key", "tokens", runs)
    roots = roots.select(
        "set_key", "tokens", F.xxhash64(F.lit(plan.seed), "run").alias("path")
    )
    is_large = F.col("size") > plan.small_bucket
    needs_split = is_large & ~F.col("is_crowd")

    # The first split puts most sets in singleton buckets, so carry only their keys through it.
    children = materialize(_split_buckets(roots, plan).select("path", "set_key"))
    non_singletons = compact_small_partitions(_drop_singleton_buckets(children))
    members, metrics = materialize_with_metrics(
        non_singletons, n_mixed=F.count_if(is_large)
    )
    release(children)
    levels = [members]
    classified_levels = []
    frontier = members.filter(is_large)
    set_details = None

    if metrics["n_mixed"] and plan.max_depth > 1:
        collision_counts = frontier.groupBy("set_key").agg(
            F.sum("size").alias("company")
        )
        set_details = materialize_compact(
            sets.select("set_key", "tokens", "sketch").join(collision_counts, "set_key")
        )
        # Expand level by level, so that a set follows a path only while its bucket is large.
        for depth in range(1, plan.max_depth + 1):
            enriched = frontier.select("path", "set_key").join(set_details, "set_key")
            children = enriched if depth == 1 else _split_buckets(enriched, plan)
            children = materialize_compact(
                children.select("path", "set_key", "company", "sketch")
            )
            if depth == plan.max_depth:
                members = materialize_compact(
                    _drop_singleton_buckets(children.select("path", "set_key"))
                )
                frontier = members.filter(is_large)
            else:
                classified = compact_small_partitions(_classify_buckets(children, plan))
                members, metrics = materialize_with_metrics(
                    classified, n_mixed=F.count_if(needs_split)
                )
                classified_levels.append(members)
                frontier = members.filter(needs_split)
            release(children)
            levels.append(members)
            if not metrics["n_mixed"]:
                break

    small_buckets = union_all(
        level.select(*_MEMBER_COLUMNS) for level in levels
    ).filter(~is_large)
    candidates = _brute_force_pairs(small_buckets, sets, plan)
    unsplit = frontier.select(*_MEMBER_COLUMNS)
    if classified_levels:
        dense_buckets = union_all(classified_levels).filter("is_crowd")
        candidates = candidates.union(_outlier_pairs(dense_buckets, set_details, plan))
        unsplit = unsplit.union(
            dense_buckets.filter(~F.col("is_stray")).select(*_MEMBER_COLUMNS)
        )
    pairs = materialize_compact(candidates.distinct())
    clusters = materialize(unsplit)
    release(set_details, *levels)
    return pairs, clusters


def _classify_buckets(children: DataFrame, plan: SearchPlan) -> DataFrame:
    """Like `_drop_singleton_buckets`, but also flag dense clusters and their outliers.

    ``is_crowd`` is computed on one row per bucket and joined back to the members with the size.
    ``is_stray`` marks the outliers within a dense cluster.
    """
    hot_paths = hot_keys(children, "path")
    size = F.col("size")
    # The set with the most collisions in the first split has the fewest unique shingles.
    centre = F.max_by("sketch", F.struct("company", "set_key")).alias("centre")
    buckets = (
        children.groupBy("path")
        .agg(F.count("*").alias("size"), centre)
        .filter(size > 1)
    )

    is_outlier = (
        _count_sketch_mismatches(F.col("sketch"), F.col("centre"))
        > plan.crowd_mismatches
    )
    large_buckets = buckets.filter(size > plan.small_bucket)
    outliers = salted_join(children, large_buckets, "path", "inner", hot_paths).filter(
        is_outlier
    )
    outlier_counts = outliers.groupBy("path").agg(F.count("*").alias("n_strays"))

    n_outliers = F.zeroifnull("n_strays")
    is_dense = (n_outliers <= plan.small_bucket) & (
        size - n_outliers > plan.small_bucket
    )
    classified = buckets.join(outlier_counts, "path", "left").withColumn(
        "is_crowd", is_dense
    )
    return salted_join(children, classified, "path", "inner", hot_paths).select(
        *_MEMBER_COLUMNS, "is_crowd", (F.col("is_crowd") & is_outlier).alias("is_stray")
    )


def _outlier_pairs(
    members: DataFrame, set_details: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Return ``(src, dst)`` for each outlier and the members of its bucket with similar sketches."""
    sketches = members.join(set_details.select("set_key", "sketch"), "set_key")
    outliers = sketches.filter("is_stray").selectExpr(
        "path", "set_key AS stray", "sketch AS other"
    )
    joined = salted_join(sketches, outliers, "path", "inner", hot_keys(members, "path"))
    is_similar = (
        _count_sketch_mismatches(F.col("sketch"), F.col("other")) <= plan.max_mismatches
    )
    pairs = joined.filter((F.col("set_key") != F.col("stray")) & is_similar)
    return pairs.selectExpr(
        "least(set_key, stray) AS src", "greatest(set_key, stray) AS dst"
    )


def _split_buckets(members: DataFrame, plan: SearchPlan) -> DataFrame:
    """Explode each member into one row per child bucket, with that bucket's ``path``."""
    path, branch = F.col("path"), F.col("branch")
    n_children = F.floor(1 / plan.threshold + hash_uniform(plan.seed, "path")).cast(
        "int"
    )
    token = F.get("tokens", F.pmod(F.hash(path, branch), F.lit(N_TOKENS)))
    branches = members.withColumn("branch", F.explode(F.sequence(F.lit(1), n_children)))
    return branches.withColumn("path", F.xxhash64(path, branch, token))


def _drop_singleton_buckets(children: DataFrame) -> DataFrame:
    """Return ``(path, set_key, size)`` for the buckets that contain more than one set."""
    buckets = (
        children.groupBy("path")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return salted_join(children, buckets, "path", "inner")


def _brute_force_pairs(
    small_buckets: DataFrame, sets: DataFrame, plan: SearchPlan
) -> DataFrame:
    sketches = small_buckets.join(sets.select("set_key", "sketch"), "set_key")
    left, right = (
        sketches.select("path", "set_key", "sketch").toDF(
            "path", side, f"{side}_sketch"
        )
        for side in ("src", "dst")
    )
    is_similar = (
        _count_sketch_mismatches(F.col("src_sketch"), F.col("dst_sketch"))
        <= plan.max_mismatches
    )
    pairs = left.join(right, "path").filter((F.col("src") < F.col("dst")) & is_similar)
    return pairs.select("src", "dst")


def _count_sketch_mismatches(left: Column, right: Column) -> Column:
    differences = [left[word].bitwiseXOR(right[word]) for word in range(N_SKETCH_WORDS)]
    return sum(
        F.bit_count(
            bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(_EVEN_BITS_MASK)
        )
        for bits in differences
    )


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for `N_TOKENS` trials with success probability ``p``."""
    return np.array(
        [
            math.comb(N_TOKENS, k) * p**k * (1 - p) ** (N_TOKENS - k)
            for k in range(N_TOKENS + 1)
        ],
        float,
    )
