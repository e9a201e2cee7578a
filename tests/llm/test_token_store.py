"""Token ids round-trip through the token store, for both full and partial reads."""

import itertools
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signfold.llm.grammar import Grammar
from signfold.llm.tables import WORD_BPE_TOKENIZER, vocabulary_path
from signfold.llm.token_store import LibraryEncoder, read_tokens, write_tokens
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXT,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)

EOS_TOKEN_ID = 2


def whole_text_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path(WORD_BPE_TOKENIZER)


@pytest.fixture(scope="module", params=[WORD_BPE_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return LibraryEncoder(Path(path).read_bytes()), whole_text_encoder(path)


@pytest.fixture(scope="module")
def documents():
    return edge_case_documents() + [(200 - k, generate_text(k, 80)) for k in range(60)]


@pytest.fixture(scope="module")
def store(spark, documents, tokenizer_path, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store [1]")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        documents_df = with_clashes(make_documents_df(spark, documents))
        write_tokens(documents_df, path, tokenizer_path, EOS_TOKEN_ID, shard_tokens=700)
    return path


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=200), st.data())
def test_grammar_round_trips_any_span(ids, data):
    grammar = Grammar.compress(np.array(ids, np.int32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_most_frequent_pair_becomes_rule():
    grammar = Grammar.compress(np.array([1, 2, 0, 1, 2, 3, 1, 2, 4, 1, 2]))
    assert grammar.sequence.tolist() == [5, 0, 5, 3, 5, 4, 5]
    assert [*grammar.left, *grammar.right, *grammar.lengths] == [1, 2, 2]


def test_nested_rules_compress_repeated_passages_and_runs():
    rng = np.random.default_rng(0)
    noise = rng.integers(50_000, size=5_000)
    passage = rng.integers(50_000, size=300)
    ids = np.concatenate(
        [noise, np.tile(passage, 100), np.zeros(30_000, int), noise[::-1]]
    )
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) < 2 * len(noise) + 500
    for start in (0, 1023, 4_990, 20_000, 64_990, len(ids) - 50):
        assert (grammar.extract(start, start + 50) == ids[start : start + 50]).all()


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=3))
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.cuts_words
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_split_sensitive_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    encoder = LibraryEncoder(tokenizer.to_str().encode())
    texts = ["", "one, two.", "", "three", ""]
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(t).ids for t in texts
    ]


def test_edge_case_documents_round_trip_in_order(
    spark, store, documents, tokenizer_path
):
    reference_encode = whole_text_encoder(tokenizer_path)
    stored_rows = sorted(read_tokens(spark, store).collect(), key=lambda row: row.start)

    expected = Counter(
        (doc_id, (*reference_encode(text), EOS_TOKEN_ID)) for doc_id, text in documents
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    assert [row.n_tokens for row in stored_rows] == [
        len(row.ids) for row in stored_rows
    ]
    expected_offsets = itertools.accumulate(
        [row.n_tokens for row in stored_rows[:-1]], initial=0
    )
    assert [row.start for row in stored_rows] == list(expected_offsets)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)


def test_doc_id_range_read_uses_predicate_pushdown(spark, store):
    range_df = read_tokens(spark, store, (150, 157), packed=True)
    expected_df = read_tokens(spark, store).filter("doc_id BETWEEN 150 AND 157")
    assert support.rows(range_df) == [
        (*row[:3], np.array(row[3], "<u4").tobytes())
        for row in support.rows(expected_df)
    ]
    assert "GreaterThanOrEqual(last_id,150)" in support.get_physical_plan(range_df)


def test_existing_store_is_not_overwritten(spark, store, tokenizer_path):
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, []), store, tokenizer_path, EOS_TOKEN_ID)


def test_empty_input_writes_empty_store(spark, tokenizer_path, tmp_path):
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    assert read_tokens(spark, str(tmp_path / "store")).collect() == []
