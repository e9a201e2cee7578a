"""Word shingling, MinHash sketches, and exact Jaccard similarity between two blocks of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signfold.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    split_words,
    string_hashes,
)

N_TOKENS = 128
# Number of 64-bit words needed to store two bits per MinHash value.
N_SKETCH_WORDS = N_TOKENS // 32

_SHINGLE_BATCH_SIZE = 32_768
_COLUMN_BATCH_SIZE = 4096


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every ``n_words``-word shingle, and each text's offset.

    Words are lowercased and split on whitespace, and duplicate shingles are kept. A text with fewer
    than ``n_words`` words, including an empty text, yields a single shingle.
    """
    words, word_offsets = split_words(pc.utf8_lower(texts))
    lengths = np.diff(word_offsets)
    pad_positions = np.repeat(word_offsets[1:], np.maximum(n_words - lengths, 0))
    word_hashes = np.insert(string_hashes(words), pad_positions, 0)
    lengths = np.maximum(lengths, n_words)

    hashes = np.zeros(len(word_hashes) - n_words + 1, np.uint64)
    for shift in range(n_words):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
    counts = lengths - n_words + 1
    return mix64(
        hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
    ), lengths_to_offsets(counts)


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Compute `N_TOKENS` 32-bit MinHash values per text, each under a different permutation.

    Two signatures match in a column with probability equal to the texts' Jaccard similarity.
    """
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=N_TOKENS, dtype=np.uint64) | 1
    )
    min_hashes = np.empty((N_TOKENS, len(offsets) - 1), np.uint64)
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _SHINGLE_BATCH_SIZE, prepend=-1)
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(offsets) - 1]):
        batch = shingles[offsets[start] : offsets[end]]
        text_starts = offsets[start:end] - offsets[start]
        permuted = np.empty_like(batch)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(batch, multiplier, out=permuted),
                text_starts,
                out=row[start:end],
            )
    return (mix64(min_hashes.T) >> 32).astype(np.uint32, order="C").view(np.int32)


def pack_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the two low bits of each MinHash value into `N_SKETCH_WORDS` integers per text."""
    bits = (
        (signatures & 3).astype(np.uint64).reshape(len(signatures), N_SKETCH_WORDS, -1)
    )
    return (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2).view(np.int64)


def jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, n_words: int
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the texts in the ``left`` and ``right`` masks.

    Intersection sizes are the product of two binary matrices whose columns are the shingles present
    on both sides. The similarity of a text with itself is not meaningful.
    """
    shingles, offsets = shingle_hashes(texts, n_words)
    unique_shingles, columns = np.unique(shingles, return_inverse=True)
    flat_indices = np.sort(columns * len(texts) + row_indices(offsets))
    columns, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(rows)

    is_shared = np.bincount(columns) > 1
    for side_mask in (left, right):
        is_shared &= (
            np.bincount(columns[side_mask[rows]], minlength=len(unique_shingles)) > 0
        )
    is_shared_entry = is_shared[columns]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared_entry]]
    rows = rows[is_shared_entry]

    intersection_sizes = np.zeros((left.sum(), right.sum()))
    for start in range(0, n_shared := is_shared.sum(), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        matrix = np.zeros(
            (len(texts), min(_COLUMN_BATCH_SIZE, n_shared - start)), np.float32
        )
        matrix[rows[batch], columns[batch] - start] = 1
        intersection_sizes += matrix[left] @ matrix[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
