"""Predefined ``(spark, data_dir) -> DataFrame`` queries over a corpus directory.

They read ``documents`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``quality``).
Any intermediate output is written to the application's scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signfold.llm import bpe
from signfold.llm.domains import DomainClassifier, fit_domain_classifier
from signfold.llm.exact_dedup import deduplicate
from signfold.llm.jaccard_join import JaccardJoin
from signfold.llm.language_id import fit_language_identifier, identify_languages
from signfold.llm.mixing import fit_mixture
from signfold.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from signfold.llm.sampling import bounded_sample, held_out
from signfold.llm.tables import (
    BYTE_BPE_RANKS,
    WORD_BPE_TOKENIZER,
    read_documents,
    read_table,
    vocabulary_path,
)
from signfold.llm.token_store import read_tokens, write_tokens
from signfold.plans.scratch import scratch_path

END_OF_DOCUMENT = 2
MAX_DOMAIN_EXAMPLES = 20_000

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and checksum each document."""
    path = scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_tokens(documents, path, vocabulary_path(WORD_BPE_TOKENIZER), END_OF_DOCUMENT)
    tokens_df = read_tokens(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    documents = read_documents(spark, data_dir)
    identifier = fit_language_identifier(documents.filter(~held_out()))
    return identify_languages(documents, identifier).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the training split."""
    scored_df = score_quality(
        read_documents(spark, data_dir), quality_classifier(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard 0.8 on 5-word shingles)."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which row is kept when deduplicating on exact text."""
    dedup_df = deduplicate(read_table(spark, data_dir, "documents")).result()
    return dedup_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level token ids and round-tripped text."""
    documents = read_documents(spark, data_dir)
    return bpe.encode(
        documents, vocabulary_path(BYTE_BPE_RANKS), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that increase the token share of small domains."""
    documents = read_documents(spark, data_dir)
    return fit_mixture(documents, domain_classifier(documents)).rates.drop("row_key")


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def domain_classifier(
    documents: DataFrame,
    label_col: str = "lang",
    max_examples: int = MAX_DOMAIN_EXAMPLES,
) -> DomainClassifier:
    """Fit a domain classifier on up to ``max_examples`` documents with a non-null ``label_col``."""
    labelled_df = documents.filter(F.col(label_col).isNotNull())
    return fit_domain_classifier(bounded_sample(labelled_df, max_examples), label_col)
