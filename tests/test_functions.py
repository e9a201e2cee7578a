"""Tests for rank functions, count expressions and line parsing."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signfold.functions.counts import pair_count
from signfold.functions.ranks import md5_rank, murmur_rank
from signfold.operators.graph import rank_vertices
from signfold.sources.text import parse_lines
from tests import brute_force
from tests.support import (
    LARGEST_ID,
    SMALLEST_ID,
    collect_as_dict,
    make_df,
    make_ids_df,
    edge_case_ids,
    collect_single_row,
    rows,
)


def test_default_ranks_and_buckets(spark):
    ranked_rows = rows(rank_vertices(make_ids_df(spark, range(1, 7))))
    expected = [0.347867, 0.468102, 0.247181, 0.621084, 0.234018, 0.243967]
    assert [rank for _, rank, _ in ranked_rows] == pytest.approx(expected, abs=1e-6)
    assert [bucket for _, _, bucket in ranked_rows] == [2, 3, 1, 4, 1, 1]


@pytest.mark.parametrize(
    ("seed", "vertex", "hashed"),
    [(42, 1, 1388845178), (42, 10, 1114963089), (43, -7, 1683389488)],
)
def test_murmur_rank_matches_known_hashes(spark, seed, vertex, hashed):
    rank_df = make_ids_df(spark, [vertex]).select(murmur_rank(F.col("id"), seed))
    assert collect_single_row(rank_df) == (hashed / (2**31 - 1),)


@pytest.mark.parametrize("seed", [0, 42, SMALLEST_ID])
def test_ranks_match_brute_force_for_all_id_lengths(spark, seed):
    ids = {*edge_case_ids(500), *(10**exponent for exponent in range(19))}
    id_col = F.col("id")
    ranks_df = make_ids_df(spark, ids).select(
        id_col, md5_rank(id_col, seed), murmur_rank(id_col, seed)
    )
    assert rows(ranks_df) == [
        (v, brute_force.md5_rank(v, seed), brute_force.murmur_rank(v, seed))
        for v in sorted(ids)
    ]


def test_pair_count_is_exact_up_to_int64_limit(spark):
    sizes = [0, 1, 2, 3, 10, 2**32 - 1, 2**32]
    counts_df = make_ids_df(spark, sizes).select("id", pair_count(F.col("id")))
    assert collect_as_dict(counts_df) == {
        size: size * (size - 1) // 2 for size in sizes
    }


def reference_parse_line(line):
    fields = [field.strip(" \t\r") for field in line.split(",")] + ["", ""]
    if not line.strip(" \t\r"):
        return "blank"
    for field in fields[:2]:
        if (
            not re.fullmatch("[+-]?[0-9]+", field)
            or not SMALLEST_ID <= int(field) <= LARGEST_ID
        ):
            return "bad_ids"
    try:
        return int(fields[0]), int(fields[1]), float(fields[2] or 1)
    except ValueError:
        return "bad_weight"


FIELDS = st.one_of(
    st.integers(-(2**64), 2**64).map(str), st.text("019+-.eE \t", max_size=6)
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    lines=st.lists(st.lists(FIELDS, max_size=5).map(",".join), min_size=40, max_size=80)
)
def test_parse_lines_matches_python_reference(spark, lines):
    parsed_df = parse_lines(
        make_df(spark, [(line,) for line in lines], "line string"), weighted=True
    )
    for row in parsed_df.collect():
        assert (row.problem or (row.src, row.dst, row.weight)) == reference_parse_line(
            row.line
        )
