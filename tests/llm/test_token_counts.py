"""Tests that incrementally updated token counts match a full recount of the edited text."""

from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signfold.llm.token_counts import (
    EDITS,
    LEAF_CHARS,
    TokenTree,
    apply_edits,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXT,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashes,
)
from tests.support import make_df


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXT, st.integers(1, 6), st.data())
def test_tree_totals_match_recount_after_arbitrary_edits(
    library_encode, text, leaf_chars, data
):
    def count_chunk_tokens(chunk):
        return len(library_encode(chunk))

    with mock.patch("signfold.llm.token_counts.LEAF_CHARS", leaf_chars):
        tree = TokenTree.of(text, count_chunk_tokens)
        for _ in range(4):
            assert (tree.chars[1], tree.n_tokens) == (
                len(text),
                count_chunk_tokens(text),
            )
            start = data.draw(st.integers(0, len(text)))
            stop = data.draw(st.integers(start, len(text)))
            text, _ = tree.edit(
                text, start, stop, data.draw(EDGE_CASE_TEXT), count_chunk_tokens
            )
    assert tree.n_tokens == count_chunk_tokens(text)


def test_edit_reencodes_only_surrounding_text(library_encode):
    encoded_chunks = []

    def count_chunk_tokens(chunk):
        encoded_chunks.append(chunk)
        return len(library_encode(chunk))

    for text in (generate_text(1, 20_000), "没有空格的句子，还有一句。" * 5_000):
        tree = TokenTree.of(text, count_chunk_tokens)
        encoded_chunks.clear()
        edited_text, n_encoded_chars = tree.edit(
            text, 30_000, 30_010, "'s new", count_chunk_tokens
        )
        assert sum(map(len, encoded_chunks)) == n_encoded_chars < 3 * LEAF_CHARS
        assert tree.n_tokens == len(library_encode(edited_text))


def test_applies_edits_twice_to_edge_case_rows(spark, ranks_path, library_encode):
    edits = F.expr("array((3, 2, \"'ll \"), (0, 0, repeat('long insertion ', 200)))")
    counted_df = count_tokens(
        with_clashes(make_documents_df(spark, edge_case_documents())), ranks_path
    )
    with_edits_df = counted_df.withColumns(
        {"edits": edits, "old": F.struct("text", "n_tokens")}
    )
    result = apply_edits(apply_edits(with_edits_df, ranks_path), ranks_path).collect()

    assert len(result) == len(edge_case_documents())
    for row in result:
        expected = row.old.text or ""
        assert row.old.n_tokens == len(library_encode(expected))
        for _ in range(2):
            expected = "long insertion " * 200 + expected[:3] + "'ll " + expected[5:]
        assert (row.text, row.n_tokens) == (expected, len(library_encode(expected)))
        assert row.reencoded_chars < 4_000


def test_handles_nulls_and_out_of_bounds_spans(spark, ranks_path, library_encode):
    def make_edit(start, n_deleted, inserted):
        return {"start": start, "n_deleted": n_deleted, "inserted": inserted}

    cases = [
        (None, "one two"),
        ([None, make_edit(None, 3, "x")], "one two"),
        ([make_edit(3, None, ",")], "one, two"),
        ([make_edit(3, 99, None)], "one"),
        ([make_edit(-2, 4, "")], "e two"),
        ([make_edit(99, -1, "!")], "one two!"),
        ([make_edit(0, 7, ""), make_edit(0, 0, "anew")], "anew"),
    ]
    cases_df = make_df(spark, cases, f"edits {EDITS}, expected string")
    uncounted_df = cases_df.withColumns(
        {"text": F.lit("one two"), "token_tree": F.lit(None)}
    )
    for row in apply_edits(uncounted_df, ranks_path).collect():
        assert (row.text, row.n_tokens) == (
            row.expected,
            len(library_encode(row.expected)),
        )


def test_empty_input(spark, ranks_path):
    counted_df = count_tokens(make_documents_df(spark, []), ranks_path)
    assert (
        apply_edits(counted_df.withColumn("edits", F.lit(None)), ranks_path).collect()
        == []
    )
