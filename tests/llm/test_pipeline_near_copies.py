"""Tests that the pipeline's near-duplicate search classifies a large cluster once per bucket."""

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import recorded_writes, rows


def test_large_cluster_is_classified_per_bucket_and_deduplicated(spark, tmp_path):
    # Synthetic near-duplicates plus two unrelated texts.
    texts = [f"{generate_text(1, 200)} ending{k}" for k in range(50)] + [
        generate_text(2, 200),
        generate_text(3, 200),
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    with recorded_writes() as writes:
        deduplicated_df = corpus_pipeline.drop_near_copies(
            spark, documents_df, str(tmp_path)
        )

    assert rows(deduplicated_df.select("doc_id")) == [(0,), (50,), (51,)]
    (classification_plan,) = [plan for *_, plan in writes if "AS is_crowd#" in plan]
    # The only left join adds the outlier count to each bucket. Member rows are never left-joined.
    assert classification_plan.count("Join type: LeftOuter") == 1
