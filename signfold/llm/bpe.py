"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash over the vocabulary resolves pre-tokens that are already a single token.
The rest are merged from their bytes using a linked list and a heap of adjacent pairs, so even a
million-byte pre-token takes only O(n log n) steps. No shuffle is required.
"""

import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    string_bytes,
    string_hashes,
)
from signfold.llm.batches import Columns, with_arrow_udf_columns
from signfold.llm.columns import sanitize_text
from signfold.llm.perfect_hash import PerfectHash
from signfold.llm.pieces import TOKEN_ID, PieceCache, encode_pieces, pack
from signfold.llm.pretokens import parse_ranks, pretoken_starts


def encode(
    documents: DataFrame, ranks_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenise each full ``text``, adding the token ``ids`` and their count ``n_tokens``.

    Null or empty text produces no tokens, and special tokens are not recognised. Rows are encoded
    independently, so duplicate rows get identical results.

    Args:
        ranks_path: Path to a local ``.tiktoken`` file, which is shipped with the job.
        round_trip: Also add ``decoded``, as `decode` would, without a second Python UDF call.
    """
    rank_file = Path(ranks_path).read_bytes()

    def encode_texts(texts: pa.Array) -> Columns:
        codec = _get_codec(rank_file)
        ids = codec.encode(texts)
        return [ids, ids.value_lengths(), *([codec.decode(ids)] if round_trip else [])]

    schema = "ids array<int>, n_tokens bigint" + (
        ", decoded binary" if round_trip else ""
    )
    return with_arrow_udf_columns(documents, encode_texts, [sanitize_text()], schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``, which may not be valid UTF-8.

    The result is null if ``ids`` is null, or contains a null or an out-of-vocabulary id.
    """
    rank_file = Path(ranks_path).read_bytes()
    return with_arrow_udf_columns(
        encoded,
        lambda ids: [_get_codec(rank_file).decode(ids)],
        [F.col("ids")],
        "decoded binary",
    )


class Codec:
    """Encodes and decodes Arrow arrays with one vocabulary, given as ``{token: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

        keys = string_hashes(pa.array(list(ranks), pa.large_binary()))
        self._hash = PerfectHash(keys)
        self._id_in_slot = np.empty(len(keys), TOKEN_ID)
        self._id_in_slot[self._hash.slots(keys)] = list(ranks.values())
        self._merged = PieceCache(
            lambda pretokens: map(pack, map(self._merge, pretokens))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return encode_pieces(texts, pretoken_starts(texts), self._packed_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
        )
        data, byte_offsets = string_bytes(tokens)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown = np.flatnonzero(tokens.is_null().to_numpy(False))
        n_unknown = np.diff(np.searchsorted(unknown, offsets))
        is_decodable = ids.is_valid().to_numpy(False) & (n_unknown == 0)
        return pc.if_else(is_decodable, binary_array(data, byte_offsets[offsets]), None)

    def _packed_ids(self, pretokens: pa.Array) -> pa.Array:
        ids = self._id_in_slot[self._hash.slots(string_hashes(pretokens))]
        packed = binary_array(ids, np.arange(len(ids) + 1) * TOKEN_ID.itemsize)
        is_miss = pc.not_equal(self._tokens.take(ids), pretokens)
        merged = self._merged.packed_ids(pretokens.filter(is_miss))
        return pc.replace_with_mask(packed, is_miss, merged)

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent symbols, lowest rank first, breaking ties by leftmost position.

        Symbols are indexed by start offset; ``next_pos`` and ``prev_pos`` form a linked list.
        """
        get_rank, end = self._ranks.get, len(pretoken)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        heap = [
            (rank, start, start + 2)
            for start in range(end - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != stop:
                continue
            # Point the removed symbol at the end so its stale heap entries are skipped above.
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, end, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_pos[start], stop))
            if (
                stop < end
                and (rank := get_rank(pretoken[start : next_pos[stop]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_pos[stop]))

        ids, start = [], 0
        while start < end:
            ids.append(get_rank(pretoken[start : next_pos[start]]))
            start = next_pos[start]
        return ids


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Build the codec once per Python worker, so its merge cache is reused across tasks."""
    return Codec(parse_ranks(rank_file))
