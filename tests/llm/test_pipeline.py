"""End-to-end test that each corpus pipeline stage takes effect and tolerates edge-case rows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import run
from tests.llm.test_jaccard_join import expected_similar_pairs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_output_is_filtered_deduplicated_rebalanced_and_tokenized(
    spark, small_tables, library_encode
):
    documents, labels = (
        {
            row["doc_id"]: row
            for row in pq.read_table(f"{small_tables}/{name}.parquet").to_pylist()
        }
        for name in ("documents", "labels")
    )
    result = run(spark, small_tables).collect()

    assert len(documents) / 3 < len(result) == len({row.doc_id for row in result})
    assert all(
        row.ids == library_encode(documents[row.doc_id]["text"]) for row in result
    )
    assert all(
        labels[row.doc_id]["quality"] == 1 for row in result if row.doc_id in labels
    )
    assert not expected_similar_pairs(
        [(row.doc_id, documents[row.doc_id]["text"]) for row in result]
    )
    ((top_lang, n_before),) = Counter(
        row["lang"] for row in documents.values()
    ).most_common(1)
    assert sum(row.lang == top_lang for row in result) / len(result) < n_before / len(
        documents
    )
