"""Tests that the Chosen Path search splits only buckets that are still oversized."""

import numpy as np

from signfold.llm.chosen_path import SearchPlan, find_candidates
from signfold.llm.shingles import N_SKETCH_WORDS, N_TOKENS, pack_sketches
from signfold.plans.scratch import materialize
from tests.support import make_df, recorded_writes, rows


def test_dense_bucket_is_split_one_level_at_a_time(spark):
    tokens = {key: 0 for key in range(5)} | {10: 1, 11: 1, 20: 2}
    records = [
        (key, [token] * N_TOKENS, [token] * N_SKETCH_WORDS)
        for key, token in tokens.items()
    ]
    schema = "set_key bigint, tokens array<int>, sketch array<bigint>"
    sets_df = materialize(make_df(spark, records, schema))
    with recorded_writes() as writes:
        pairs_df, dense_buckets_df = find_candidates(
            sets_df, SearchPlan(small_bucket=4, max_depth=4)
        )

    assert rows(pairs_df) == [(10, 11)]
    assert rows(dense_buckets_df.select("set_key", "size").distinct()) == [
        (key, 5) for key in range(5)
    ]
    # The runs and one level are each exploded twice: to count buckets and to list their members.
    assert max(plan.count(") Generate") for *_, plan in writes) <= 4


def materialize_token_sets(spark, tokens):
    records = zip(range(len(tokens)), tokens.tolist(), pack_sketches(tokens).tolist())
    schema = "set_key bigint, tokens array<int>, sketch array<bigint>"
    return materialize(make_df(spark, records, schema))


def test_near_duplicates_exit_search_after_one_split(spark):
    tokens = np.eye(40, N_TOKENS, dtype=np.int32)
    with recorded_writes() as writes:
        _, dense_buckets_df = find_candidates(
            materialize_token_sets(spark, tokens), SearchPlan()
        )

    assert rows(dense_buckets_df.select("set_key").distinct()) == [
        (key,) for key in range(40)
    ]
    assert sum(n_rows > 0 for _, n_rows, plan in writes if "branch#" in plan) == 1


def test_outlier_is_paired_with_similar_dense_bucket_member(spark, tiny_tasks):
    tokens = np.eye(42, N_TOKENS, dtype=np.int32)
    tokens[40, -36:] = tokens[41, -54:] = 2
    pairs_df, dense_buckets_df = find_candidates(
        materialize_token_sets(spark, tokens), SearchPlan()
    )

    assert rows(pairs_df) == [(40, 41)]
    assert rows(dense_buckets_df.select("set_key").distinct()) == [
        (key,) for key in range(41)
    ]


def test_members_get_bucket_size_and_density_flag_in_one_pass(spark):
    # Identical tokens keep these sets in one bucket at every level, while dissimilar sketches
    # prevent that bucket from being classified as dense.
    sketches = pack_sketches(np.random.default_rng(0).integers(4, size=(12, N_TOKENS)))
    records = [
        (key, [0] * N_TOKENS, sketch) for key, sketch in enumerate(sketches.tolist())
    ]
    schema = "set_key bigint, tokens array<int>, sketch array<bigint>"
    sets_df = materialize(make_df(spark, records, schema))
    with recorded_writes() as writes:
        _, dense_buckets_df = find_candidates(
            sets_df, SearchPlan(small_bucket=4, max_depth=4)
        )

    assert rows(dense_buckets_df.select("set_key", "size").distinct()) == [
        (key, 12) for key in range(12)
    ]
    split_indices = [
        index for index, (*_, plan) in enumerate(writes) if "branch#" in plan
    ]
    # After the first level, only one membership table is written between consecutive splits.
    assert np.diff(split_indices[1:]).tolist() == [2, 2]
