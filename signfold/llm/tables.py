"""Helpers for reading corpus tables and locating vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from signfold.plans.limits import estimate_input_bytes

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across cores if it is one file that may be unsplittable."""
    documents = read_table(spark, data_dir, "documents")
    input_bytes = estimate_input_bytes(documents)
    n_partitions = min(
        input_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if (
        n_partitions > 1
        and input_bytes <= _ROW_GROUP_BYTES
        and len(documents.inputFiles()) == 1
    ):
        return documents.repartition(n_partitions)
    return documents


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not tokenizer_dir:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return str(Path(tokenizer_dir) / name)
