"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signfold.llm.chosen_path import SearchPlan
from signfold.llm.jaccard_join import JaccardJoin
from signfold.llm.shingles import jaccard_similarities
from signfold.llm.tiles import count_links, find_cores
from tests.llm.corpus import (
    EDGE_CASE_TEXT,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.support import LARGEST_ID, SMALLEST_ID, recorded_writes


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}


def expected_similar_pairs(documents):
    """Return ``{(i, j): similarity}`` for indices ``i < j`` with Jaccard similarity >= 0.8."""
    shingle_sets = [shingles(text) for _, text in documents]
    return {
        (i, j): similarity
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if min(len(a), len(b)) >= 0.79 * max(len(a), len(b))
        and (similarity := (n_shared := len(a & b)) / (len(a) + len(b) - n_shared))
        >= 0.8
    }


def expected_classes(documents):
    edges = expected_similar_pairs(documents)
    components = [{k} for k in range(len(documents))]
    for i, j in edges:
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    degrees = Counter(itertools.chain(*edges))
    ids = [doc_id for doc_id, _ in documents]
    return Counter(
        (
            ids[k],
            min({ids[m] for m in members} - {None}, default=None),
            degrees[k],
            len(members),
        )
        for k, members in enumerate(components)
    )


def make_near_duplicate(text, n_words, seed):
    """Build a synthetic near-duplicate by replacing ``n_words`` randomly chosen words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_words):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXT, EDGE_CASE_TEXT, st.sampled_from(["", " ", "  ", " \n\t"]))
def test_similarity_within_tile_is_exact(prefix, suffix, padding):
    texts = [text.replace("Σ", "σ") for text in (prefix + suffix, prefix + padding)]
    left, right = map(shingles, texts)
    is_left = np.array([True, False])
    expected = len(left & right) / len(left | right)
    assert jaccard_similarities(pa.array(texts), is_left, ~is_left, 5).tolist() == [
        [expected]
    ]


def sliding_window_texts(starts, n_words):
    """Build sliding windows over one synthetic word sequence, so only nearby texts are similar."""
    return [
        " ".join(f"w{k}" for k in range(start, start + n_words)) for start in starts
    ]


def collect_report_rows(report_fn, members):
    batches = iter([pa.record_batch({"members": [members]})])
    return [row for columns in report_fn(5, 0.8, batches) for row in zip(*columns)]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.booleans(), min_size=1), st.booleans())
def test_tile_reports_link_counts_and_connected_components(is_left, is_self_join):
    keys = list(is_left)
    documents = list(zip(keys, sliding_window_texts(keys, 40)))
    members = [
        {
            "set_key": key,
            "n_rows": key + 1,
            "is_left": is_self_join or is_left[key],
            "is_right": is_self_join or not is_left[key],
            "text": text,
        }
        for key, text in documents
    ]

    n_linked, components = Counter(), {key: {key} for key in keys}
    for src, dst in ((keys[i], keys[j]) for i, j in expected_similar_pairs(documents)):
        if is_self_join or is_left[src] != is_left[dst]:
            n_linked.update({src: dst + 1, dst: src + 1})
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    expected = [
        (key, min(components[key]), n_linked[key]) for key in keys if n_linked[key]
    ]
    assert collect_report_rows(count_links, members) == expected


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, unique=True), st.integers(5, 120))
def test_core_members_form_a_clique(starts, n_words):
    texts = dict(zip(starts, sliding_window_texts(starts, n_words)))
    members = [
        {"set_key": key, "is_centre": False, "text": text}
        for key, text in texts.items()
    ]
    core_rows = collect_report_rows(
        find_cores, [*members, members[0] | {"is_centre": True}]
    )

    core = [(key, texts[key]) for key, _ in core_rows]
    assert (starts[0], starts[0]) in core_rows
    assert len(expected_similar_pairs(core)) == len(core) * (len(core) - 1) // 2


def test_clusters_dense_groups_chains_duplicates_and_edge_case_rows(spark, tiny_tasks):
    dense_group = [
        make_near_duplicate(generate_text(1, 200), seed % 4, seed) for seed in range(90)
    ]
    words = generate_text(2, 700).split()
    chain = [" ".join(words[start : start + 150]) for start in range(0, 500, 10)]
    shared_passage = [
        f"{generate_text(3, 60)} {generate_text(seed, 30)}" for seed in range(100, 160)
    ]
    duplicates = [generate_text(4, 50)] * 60 + [
        generate_text(4, 50).upper(),
        "two words",
        "Two\nwords",
        "two",
    ]
    texts = (
        dense_group
        + chain
        + shared_passage
        + duplicates
        + [make_near_duplicate(generate_text(10, 50_000), 500, 0)]
    )
    documents = [
        *enumerate(texts, start=100),
        *edge_case_documents(),
        (101, dense_group[1]),
        (None, chain[3]),
    ]

    join = JaccardJoin(
        search=SearchPlan(recall=0.99999, small_bucket=8), block_bytes=30_000
    )
    clusters_df = join.classes(with_clashes(make_documents_df(spark, documents)))

    assert Counter(map(tuple, clusters_df.collect())) == expected_classes(documents)


def test_clique_is_counted_without_pairwise_comparison(spark):
    clique = [f"{generate_text(1, 200)} ending{k}" for k in range(300)]
    outliers = [
        make_near_duplicate(generate_text(1, 200), 4, seed) for seed in range(3)
    ]
    documents = [*enumerate(clique + outliers), (None, clique[0]), (0, clique[0])]
    join = JaccardJoin(search=SearchPlan(small_bucket=8), block_bytes=12_000)
    with recorded_writes() as writes:
        clusters_df = join.classes(make_documents_df(spark, documents))

    assert Counter(map(tuple, clusters_df.collect())) == expected_classes(documents)
    # The clique spans about 30 blocks. Pairing the blocks would assign each text to 30 tiles.
    (n_tile_assignments,) = [n for _, n, plan in writes if "AS low#" in plan]
    assert n_tile_assignments < 3 * len(documents)


def test_meets_target_recall_at_similarity_threshold(spark):
    documents = []
    for seed in range(300):
        words = [f"w{seed}n{k}" for k in range(104)]
        # 80 of 100 shingles are shared for even seeds, and 79 for odd ones.
        documents += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[20 + seed % 2 :])),
        ]

    join = JaccardJoin(search=SearchPlan(recall=0.9, max_depth=1))
    pairs_df = join.pairs(make_documents_df(spark, documents))
    actual = {row[:2]: row.similarity for row in pairs_df.collect()}

    expected = expected_similar_pairs(documents)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.9 * len(expected) == 135


def test_run_count_increases_with_recall_and_depth():
    plans = [SearchPlan(recall=0.9, max_depth=1), SearchPlan(recall=0.9), SearchPlan()]
    assert plans[0].n_runs < plans[1].n_runs < plans[2].n_runs
    assert SearchPlan(threshold=1.0).n_runs == 1


def test_keeps_one_row_per_cluster(spark):
    extra_records = [
        (0, make_near_duplicate(generate_text(6, 60), 1, 1)),
        (50, generate_text(9, 30)),
        (None, "alone"),
        (None, "alone"),
    ]
    documents_df = with_clashes(
        make_documents_df(spark, edge_case_documents() + extra_records)
    )
    deduplicated_df = JaccardJoin().drop_near_copies(documents_df)

    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [None, SMALLEST_ID, 0, 1, 4, 5, 7, 7, 50, LARGEST_ID]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("values", [{"threshold": 0}, {"recall": 1}, {"max_depth": 0}])
def test_rejects_invalid_search_plan(values):
    with pytest.raises(ValueError):
        SearchPlan(**values)
