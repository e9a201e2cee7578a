"""Passage splitting and fixed-length feature extraction."""

import string

import numpy as np
import pyarrow as pa

from signfold.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    row_indices,
    split_words,
    string_bytes,
    string_hashes,
)

PASSAGE_BYTES = 512

# ASCII character classes. Two extra classes cover the remaining ASCII and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".!?",
    ",;:'-",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (k for k, chars in enumerate(_CHAR_CLASSES) if chr(value) in chars),
            len(_CHAR_CLASSES),
        )
        for value in range(128)
    ]
    + [len(_CHAR_CLASSES) + 1] * 128,
    np.uint8,
)
_N_WORD_LENGTHS = 16
_N_WORD_BUCKETS = 128
_WORD_HASH_BITS = 40


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into evenly sized passages of at most about `PASSAGE_BYTES` bytes.

    Returns the passages and the offset of each text's first passage. Passages cover the whole text
    and end on UTF-8 character boundaries. An empty text yields one empty passage.
    """
    data, offsets = string_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    passage_offsets = lengths_to_offsets(counts)
    rows = row_indices(passage_offsets)
    starts = (
        offsets[rows]
        + (np.arange(len(rows)) - passage_offsets[rows]) * sizes[rows] // counts[rows]
    )
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    while (is_misaligned := is_continuation_byte[starts]).any():
        starts -= is_misaligned
    return (
        binary_array(data, np.append(starts, len(data))).view(pa.large_string()),
        passage_offsets,
    )


def passage_features(passages: pa.Array) -> np.ndarray:
    """Return one feature vector per passage.

    Features are histograms of bytes, character-class bigrams, hashed words and word lengths, plus
    word repetition rates and the passage length.
    """
    n_passages = len(passages)
    data, byte_offsets = string_bytes(passages)
    byte_rows = row_indices(byte_offsets)
    classes = _BYTE_TO_CHAR_CLASS.take(data)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[byte_offsets] = _CHAR_CLASSES.index(" ")

    words, word_offsets = split_words(passages)
    word_rows = row_indices(word_offsets)
    n_words = np.diff(word_offsets)
    hashes = (string_hashes(words) >> (64 - _WORD_HASH_BITS)).astype(np.int64)
    length_bins = np.minimum(np.diff(string_bytes(words)[1]), _N_WORD_LENGTHS) - 1

    def histogram(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(rows * n_bins + bins, minlength=n_passages * n_bins)
        counts = counts.reshape(n_passages, n_bins).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def adjacent_duplicate_rate(keys: np.ndarray) -> np.ndarray:
        n_duplicates = np.bincount(
            word_rows[1:][keys[1:] == keys[:-1]], minlength=n_passages
        )
        return n_duplicates / np.maximum(n_words, 1)

    passage_word_keys = word_rows << _WORD_HASH_BITS | hashes
    scalar_features = [
        adjacent_duplicate_rate(passage_word_keys),
        adjacent_duplicate_rate(np.sort(passage_word_keys)),
        np.diff(byte_offsets) / PASSAGE_BYTES,
    ]
    return np.hstack(
        [
            histogram(byte_rows, data, 256),
            histogram(
                byte_rows,
                prev_classes[:-1] * _N_CHAR_CLASSES + classes,
                _N_CHAR_CLASSES**2,
            ),
            histogram(word_rows, hashes % _N_WORD_BUCKETS, _N_WORD_BUCKETS),
            histogram(word_rows, length_bins, _N_WORD_LENGTHS),
            np.array(scalar_features, np.float32).T,
        ]
    )
