"""Corpus preprocessing pipeline: quality filtering, deduplication, domain mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` whose result is materialized as
Parquet, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from signfold.llm import bpe
from signfold.llm.exact_dedup import deduplicate
from signfold.llm.jaccard_join import JaccardJoin
from signfold.llm.mixing import apply_mixture, fit_mixture
from signfold.llm.quality import filter_quality_documents
from signfold.llm.queries import domain_classifier, quality_classifier
from signfold.llm.tables import BYTE_BPE_RANKS, read_documents, vocabulary_path
from signfold.plans.scratch import materialize, release, scratch_scope
from signfold.session import build_session
from signfold.sources.sinks import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a classifier trained on ``data_dir`` labels.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return filter_quality_documents(docs, quality_classifier(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return deduplicate(docs).kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest non-null id in each group."""
    return JaccardJoin().drop_near_copies(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample overrepresented languages. Never upsample, as that would reintroduce duplicates.

    Rows are classified by text, so ``lang`` may be null. If it is always null, all rows are kept.
    """
    return apply_mixture(docs, fit_mixture(docs, domain_classifier(docs), max_rate=1.0))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    return bpe.encode(docs, vocabulary_path(BYTE_BPE_RANKS)).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mixing", mix_domains),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for _, stage in PIPELINE_STAGES:
        with scratch_scope() as scope:
            result = scope.keep(materialize(stage(spark, docs, data_dir)))
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the Parquet folder to write")
    args = parser.parse_args()
    write_table(run(build_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
