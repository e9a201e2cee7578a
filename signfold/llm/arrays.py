"""Vectorised helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_WORD_BYTES = 8
_SHORT_STRING_BYTES = 32
_LOW_BYTES = np.array([256**count - 1 for count in range(_WORD_BYTES + 1)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in zip((30, 27), _MIX_FACTORS):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and the offsets of an Arrow string or binary array."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Short strings are vectorised, eight bytes at a time."""
    data, offsets = string_bytes(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    word_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    for pos in range(0, _SHORT_STRING_BYTES, _WORD_BYTES):
        active = np.flatnonzero(lengths > pos) if pos else slice(None)
        mask = _LOW_BYTES[np.minimum(lengths[active] - pos, _WORD_BYTES)]
        hashes[active] = mix64(
            hashes[active] ^ (word_view[starts[active] + pos] & mask)
        )
    for row in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and each text's offset into it."""
    # Arrow reads past a string with trailing whitespace, and may then emit a spurious word.
    split = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
    data, byte_offsets = string_bytes(split.values)
    non_empty = np.flatnonzero(np.diff(byte_offsets))
    words = binary_array(data, np.append(byte_offsets[non_empty], len(data)))
    return words, np.searchsorted(non_empty, split.offsets.to_numpy())
