"""Tests that byte-level BPE matches tiktoken's token ids and decodes back to the original text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signfold.llm import bpe
from signfold.llm.arrays import string_hashes
from signfold.llm.perfect_hash import PerfectHash
from signfold.llm.pieces import PieceCache
from tests.llm.corpus import (
    EDGE_CASE_TEXT,
    make_documents_df,
    edge_case_documents,
    with_clashes,
)
from tests.support import collect_as_dict, make_df


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=4))
def test_codec_matches_tiktoken(codec, library_encode, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library_encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 5000])
def test_perfect_hash_is_minimal(n_keys):
    keys = string_hashes(pa.array([f"key {k}" * (k % 9 + 1) for k in range(n_keys)]))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(n_keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="twice"):
        PerfectHash(np.array([5, 5], np.uint64))


def test_merges_only_out_of_vocabulary_pretokens(ranks):
    fresh_codec = bpe.Codec(ranks)
    fresh_codec.encode(pa.array(["the house of xqzzy"]))
    assert list(fresh_codec._merged) == [b" xqzzy"]


def test_full_cache_evicts_newest_pieces(monkeypatch):
    monkeypatch.setattr("signfold.llm.pieces.MAX_CACHED_PIECES", 8)
    cache = PieceCache(list)
    for start in range(0, 100, 5):
        pieces = [bytes([k]) for k in range(start, start + 5)]
        assert cache.packed_ids(pa.array(pieces)).to_pylist() == pieces
    assert len(cache) <= 8
    assert b"\0" in cache


def test_edge_case_documents_round_trip(spark, ranks_path, library_encode):
    documents = with_clashes(make_documents_df(spark, edge_case_documents()))
    encoded = bpe.encode(documents, ranks_path)
    result = bpe.decode(encoded, ranks_path).collect()

    assert encoded.columns == documents.columns
    assert len(result) == len(edge_case_documents())
    for row in result:
        assert row.ids == library_encode(row.text)
        assert row.n_tokens == len(row.ids)
        assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark, ranks_path):
    rows = enumerate([[], None, [64, None], [64, -1], [10**6], [64, 65]])
    decoded = bpe.decode(
        make_df(spark, rows, "k int, ids array<int>").coalesce(1), ranks_path
    )
    expected = dict(enumerate([b"", None, None, None, None, b"ab"]))
    assert collect_as_dict(decoded.select("k", "decoded")) == expected


def test_empty_input(spark, ranks_path):
    assert (
        bpe.encode(make_documents_df(spark, []), ranks_path, round_trip=True).collect()
        == []
    )
