"""Tokenization with per-piece caching, so that repeated pieces are encoded only once."""

import struct
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signfold.llm.arrays import binary_array, list_array, string_bytes

TOKEN_ID = np.dtype("<i4")
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 32


class PieceCache(dict[bytes, bytes]):
    """A bounded, lazily populated cache of packed token ids for short pieces.

    When full, it evicts the newest quarter of its entries, since frequent pieces tend to be
    inserted first.

    Args:
        encode: Returns the packed token ids of each piece in a list.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]):
        super().__init__()
        self._encode = encode

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, encoding any cache misses."""
        requested = pieces.to_numpy(False).tolist()
        packed = list(map(self.get, requested))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached = [requested[index] for index in miss_indices]
        for index, piece, ids in zip(
            miss_indices, uncached, self._encode(uncached), strict=True
        ):
            packed[index] = ids
            if len(piece) <= MAX_CACHED_PIECE_BYTES:
                self[piece] = ids
        if len(self) > MAX_CACHED_PIECES:
            for _ in range(len(self) - 3 * MAX_CACHED_PIECES // 4):
                self.popitem()
        return pa.array(packed, pa.large_binary())


class PieceTable:
    """An Arrow-backed equivalent of `PieceCache` for vectorized encoders.

    Args:
        encode: Returns the packed token ids of each piece in an array.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._pieces = self._packed = pa.array([], pa.large_binary())

    def __len__(self) -> int:
        return len(self._pieces)

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece. The pieces must be distinct."""
        pieces = pieces.cast(pa.large_binary())
        # Build the hash table on the few requested pieces and probe it with the many cached ones.
        request_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(request_indices >= 0)
        take_indices = np.full(len(pieces), -1)
        take_indices[request_indices[hit_indices]] = hit_indices
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = len(self) + np.arange(len(miss_indices))

        uncached = pieces.take(miss_indices)
        packed = self._encode(uncached)
        result = pa.concat_arrays([self._packed, packed]).take(take_indices)
        is_cacheable = pc.less_equal(pc.binary_length(uncached), MAX_CACHED_PIECE_BYTES)
        retained = slice(
            3 * MAX_CACHED_PIECES // 4 if len(self) > MAX_CACHED_PIECES else None
        )
        self._pieces = pa.concat_arrays(
            [self._pieces[retained], uncached.filter(is_cacheable)]
        )
        self._packed = pa.concat_arrays(
            [self._packed[retained], packed.filter(is_cacheable)]
        )
        return result


def pack(ids: Sequence[int]) -> bytes:
    """Serialize token ids to bytes as `TOKEN_ID` integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


def encode_pieces(
    texts: pa.Array, starts: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct piece once.

    Args:
        starts: Byte offset of each piece in the concatenated texts. Must include each text's start.
        encode: Returns the packed token ids for an array of distinct pieces.
    """
    data, offsets = string_bytes(texts)
    pieces = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    packed, packed_offsets = string_bytes(
        encode(pieces.dictionary).take(pieces.indices)
    )
    first_pieces = np.searchsorted(starts, offsets)
    return list_array(
        packed.view(TOKEN_ID), packed_offsets[first_pieces] // TOKEN_ID.itemsize
    )
