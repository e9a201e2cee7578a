"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. The original algorithm
replaces one pair at a time. Here, each pass replaces every frequent pair wherever it is more
frequent than the two pairs that overlap it, so a few vectorised passes are enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from signfold.llm.arrays import mix64, lengths_to_offsets

# Storing a rule takes three integers, so it only saves space with four or more uses.
MIN_USES = 4
MARK_EVERY = 1024

_MIN_GAIN = 0.005


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols, and the rules that expand it to token ids.

    Attributes:
        n_terminals: Symbols below this are token ids. Symbol ``n_terminals + k`` is rule ``k``.
        left: The first symbol of each rule's pair.
        right: The second symbol of each rule's pair.
        lengths: The number of token ids each rule expands to.
        sequence: The compressed shard.
        marks: Seek index with the uncompressed offset of every `MARK_EVERY`-th symbol.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Replace pairs until a pass no longer shortens the sequence noticeably."""
        sequence = ids.astype(np.int32)
        n_terminals = int(sequence.max(initial=0)) + 1
        rules = np.empty((2, 0), np.int64)
        lengths = np.ones(n_terminals, np.int64)
        # Each pass packs two symbols and a position into one 63-bit sort key.
        max_symbols = math.isqrt(2 ** (63 - len(sequence).bit_length()))
        is_candidate = np.ones(len(sequence), bool)
        while len(sequence) > MIN_USES and len(lengths) <= max_symbols:
            n_before = len(sequence)
            sequence, is_candidate, pairs = _replace_pairs(
                sequence, is_candidate, len(lengths)
            )
            rules = np.hstack([rules, pairs])
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=0)])
            if n_before - len(sequence) < _MIN_GAIN * n_before:
                break
        seek_offsets = lengths_to_offsets(lengths[sequence])[::MARK_EVERY]
        return cls(n_terminals, *rules, lengths[n_terminals:], sequence, seek_offsets)

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only symbols in that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.lengths]
        )
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.sequence[start_block * MARK_EVERY : stop_block * MARK_EVERY]
        offsets = lengths_to_offsets(symbol_lengths[symbols])[:-1] + (
            self.marks[start_block] - start
        )

        ids = np.empty(stop - start, np.int32)
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + symbol_lengths[symbols] > 0)
            is_token = symbols < self.n_terminals
            resolved = np.flatnonzero(in_range & is_token)
            pending = np.flatnonzero(in_range & ~is_token)
            ids[offsets[resolved]] = symbols[resolved]
            rules = symbols[pending] - self.n_terminals
            offsets = offsets[pending]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + symbol_lengths[left]])
        return ids


def _replace_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass and return the new sequence, its candidate mask and the new rules as two rows.

    A position is a candidate if its pair may be frequent. Rare pairs stay rare and are not recounted.
    """
    priorities, pairs = _rank_pairs(
        sequence, np.flatnonzero(is_candidate[:-1]), n_symbols
    )
    padded = np.pad(priorities, 1)
    adjacent_max = np.maximum(np.maximum(padded[:-2], padded[2:]), 1)
    positions = np.flatnonzero(priorities >= adjacent_max)
    # Selected pairs can only overlap within a run of the same symbol, so keep every other one.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_starts) & 1 == 0]

    pair_ids = priorities[positions] - 1
    is_frequent = np.bincount(pair_ids, minlength=len(pairs)) >= MIN_USES
    positions = positions[is_frequent[pair_ids]]
    pair_ids = pair_ids[is_frequent[pair_ids]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    kept_positions = np.flatnonzero(keep_mask)
    positions = positions - np.arange(len(positions))
    compressed = sequence[kept_positions]
    is_candidate = padded[1:][kept_positions] > 0
    compressed[positions] = (n_symbols + np.cumsum(is_frequent) - 1)[pair_ids]
    is_candidate[positions] = is_candidate[positions - 1] = True
    return compressed, is_candidate, np.array(np.divmod(pairs[is_frequent], n_symbols))


def _rank_pairs(
    sequence: np.ndarray, places: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's priority (0 if rare among ``places``) and the frequent pairs by priority."""
    position_bits = len(sequence).bit_length()
    packed = sequence[places].astype(np.int64)
    packed *= n_symbols
    packed += sequence[1:][places]
    packed <<= position_bits
    packed |= places
    packed.sort()

    keys = packed >> position_bits
    run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(run_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= MIN_USES)
    # Break ties by hash. With a regular ordering, a repeated passage would only shrink from one end.
    frequent = frequent[
        np.lexsort((mix64(keys[run_starts[frequent]]), counts[frequent]))
    ]

    ranks = np.zeros(len(run_starts), np.int32)
    ranks[frequent] = np.arange(1, len(frequent) + 1)
    priorities = np.zeros(len(sequence) - 1, np.int32)
    priorities[packed & (2**position_bits - 1)] = np.repeat(ranks, counts)
    return priorities, keys[run_starts[frequent]]
