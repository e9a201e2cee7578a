"""Deterministic pseudo-random vertex ranks and rank bucketing.

A rank is a hash of the string ``seed:id``. It does not depend on partitioning or row order, so
ranks are reproducible across task retries and Spark clusters.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RankFunction = Callable[[Column, int], Column]

DEFAULT_SEED = 42
DEFAULT_TRIALS = 5
DEFAULT_WIDTH = 2 / 13

_MD5_DIGITS = 13

# 32-bit MurmurHash3 constants, and the seed that Scala uses for string hashing.
_MURMUR_START = 0xF7CA7FD2
_MURMUR_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_MURMUR_STATE_OFFSET = 0xE6546B64
_MURMUR_FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)

_LOW_31_BITS = 0x7FFFFFFF


def md5_rank(vertex: Column, seed: int) -> Column:
    """Return a rank in [0, 1) from the first 52 bits of an MD5, reproducible in any SQL engine."""
    hex_prefix = F.substring(F.md5(_rank_hash_input(vertex, seed)), 1, _MD5_DIGITS)
    return F.conv(hex_prefix, 16, 10).cast("bigint") / float(16**_MD5_DIGITS)


def murmur_rank(vertex: Column, seed: int) -> Column:
    """Return a rank in [0, 1] from the low 31 bits of a character-based MurmurHash3.

    The file-based jobs use this so their labels match those of JVM programs with the same ranking.
    """
    hashed = _murmur3_of_characters(_rank_hash_input(vertex, seed))
    return hashed.bitwiseAND(_LOW_31_BITS) / float(_LOW_31_BITS)


def hash_uniform(seed: int, *columns: str) -> Column:
    """Hash columns to a uniform pseudo-random value in [0, 1] that is stable across retries."""
    return F.xxhash64(F.lit(seed), *columns) / 2.0**64 + 0.5


def rank_bucket(rank: Column, width: float) -> Column:
    """Return the zero-based bucket index of a rank for the given bucket width."""
    _check_width(width)
    return F.floor(rank / width).cast("int")


def bucket_count(width: float) -> int:
    """Return the number of buckets of the given width needed to cover the rank range."""
    _check_width(width)
    return math.ceil(1 / width)


def trial_seeds(seed: int, trials: int) -> range:
    """Return consecutive seeds starting at ``seed``, one per trial."""
    if trials < 1:
        raise ValueError(f"at least one trial is needed, got {trials}")
    return range(seed, seed + trials)


def _check_width(width: float) -> None:
    if not 0 < width < math.inf:
        raise ValueError(f"the bucket width must be a positive number, got {width}")


def _rank_hash_input(vertex: Column, seed: int) -> Column:
    return F.concat(F.lit(f"{seed}:"), vertex.cast("string"))


def _murmur3_of_characters(text: Column) -> Column:
    """Compute the unsigned MurmurHash3 of ASCII text.

    Each block holds two characters, and a leftover final character forms the tail.

    Spark's ``hash`` operates on bytes with a fixed seed, and looping over the blocks in SQL is
    interpreted row by row, which is many times slower than vectorized hashing with NumPy.
    """

    # Nested so that the UDF is pickled by value and executors do not need this package installed.
    @F.pandas_udf("bigint")
    def murmur3(texts: pd.Series) -> pd.Series:
        def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
            return words << bits | words >> (32 - bits)

        padded = texts.to_numpy().astype(bytes)
        lengths = np.char.str_len(padded).astype(np.uint32)
        char_codes = (
            padded.view(np.uint8).reshape(-1, padded.itemsize).T.astype(np.uint32)
        )
        state = np.full(len(padded), _MURMUR_START, np.uint32)
        # Shorter strings are zero-padded, and an all-zero block leaves the state unchanged.
        for first, second in itertools.zip_longest(
            char_codes[::2], char_codes[1::2], fillvalue=0
        ):
            block = np.where(second > 0, first << 16 | second, first)
            state ^= (
                rotate_left(block * _MURMUR_BLOCK_FACTORS[0], 15)
                * _MURMUR_BLOCK_FACTORS[1]
            )
            state = np.where(
                second > 0, rotate_left(state, 13) * 5 + _MURMUR_STATE_OFFSET, state
            )
        state ^= lengths
        state = (state ^ state >> 16) * _MURMUR_FINAL_FACTORS[0]
        state = (state ^ state >> 13) * _MURMUR_FINAL_FACTORS[1]
        return pd.Series(state ^ state >> 16, dtype=np.int64)

    return murmur3(text)
