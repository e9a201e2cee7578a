"""Deterministic sampling and train/test splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.functions.ranks import DEFAULT_SEED, hash_uniform

_N_FOLDS = 4
_TEST_FOLD = 2


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held out from all training. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % _N_FOLDS).eqNullSafe(_TEST_FOLD)


def bounded_sample(df: DataFrame, max_rows: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id`` hash, or return all rows if within the limit.

    Only the ids are scanned to find the hash threshold, and the sampled rows are not shuffled.
    """
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    sample_key = hash_uniform(seed, "doc_id")
    candidates_df = df.filter(sample_key < 2 * max_rows / n_rows)
    lowest_keys_df = (
        candidates_df.select(sample_key.alias("draw"))
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    n_keys, threshold = lowest_keys_df.agg(F.count("*"), F.max("draw")).first()
    return (
        candidates_df
        if n_keys <= max_rows
        else candidates_df.filter(sample_key < threshold)
    )
