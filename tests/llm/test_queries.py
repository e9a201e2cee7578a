"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from signfold.llm import queries
from signfold.llm.mixing import SMOOTHING_EXPONENT
from signfold.llm.tables import WORD_BPE_TOKENIZER, vocabulary_path
from tests.llm.test_jaccard_join import expected_classes
from tests.llm.test_token_store import whole_text_encoder
from tests.support import row_multiset, rows


@pytest.fixture(scope="module")
def documents(medium_tables):
    table = pq.read_table(f"{medium_tables}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row for row in table.to_pylist()}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_stored_token_ids(spark, medium_tables, documents):
    encode = whole_text_encoder(vocabulary_path(WORD_BPE_TOKENIZER))
    expected, offset = [], 0
    for doc_id, document in documents.items():
        ids = np.array([*encode(document["text"]), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(queries.stored_token_ids(spark, medium_tables)) == expected


def test_encoded_documents(spark, medium_tables, documents, library_encode):
    encoded = [
        (doc_id, row["text"], library_encode(row["text"]))
        for doc_id, row in documents.items()
    ]
    assert rows(queries.encoded_documents(spark, medium_tables)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]


def test_document_languages(spark, medium_tables, documents):
    result = queries.document_languages(spark, medium_tables).collect()
    held_out_rows = [row for row in result if row.held_out]
    assert sorted(row[:2] for row in result) == [
        (doc_id, is_held_out(doc_id)) for doc_id in documents
    ]
    assert (
        np.mean(
            [row.lang_pred == documents[row.doc_id]["lang"] for row in held_out_rows]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in held_out_rows]) <= 0.06


def test_document_quality(spark, medium_tables, documents):
    result = {
        row.doc_id: row
        for row in queries.document_quality(spark, medium_tables).collect()
    }
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    held_out_labels = [label for label in labels if is_held_out(label["doc_id"])]
    assert result.keys() == documents.keys()
    assert (
        np.mean(
            [
                result[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        >= 0.97
    )


def test_near_duplicates(spark, medium_tables, documents):
    expected = expected_classes(
        [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    assert Counter(rows(queries.near_duplicates(spark, medium_tables))) == expected


def test_exact_duplicates(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    actual = queries.exact_duplicates(spark, medium_tables).toArrow()
    assert actual.column_names == expected.column_names
    assert row_multiset(actual) == row_multiset(expected)


def test_mixing_rates(spark, medium_tables, documents):
    tokens_before, tokens_after = Counter(), Counter()
    for row in queries.mixing_rates(spark, medium_tables).collect():
        document = documents[row.doc_id]
        tokens_before[document["lang"]] += len(document["text"].split())
        tokens_after[document["lang"]] += row.rate * row.n_tokens
    smoothed_weights = Counter(
        {language: n**SMOOTHING_EXPONENT for language, n in tokens_before.items()}
    )
    for language, weight in smoothed_weights.items():
        target_tokens = weight / smoothed_weights.total() * tokens_before.total()
        assert tokens_after[language] == pytest.approx(target_tokens, rel=0.02)
