"""Minimal perfect hashing via hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

import itertools

import numpy as np

from signfold.llm.arrays import GOLDEN_GAMMA, mix64


class PerfectHash:
    """Maps n distinct 64-bit keys one-to-one to slots 0 to n - 1. Unknown keys get arbitrary slots.

    Keys are assigned to n buckets. A multi-key bucket stores a seed that hashes all of its keys to
    free slots, and a single-key bucket stores the bitwise complement of a remaining free slot.
    """

    def __init__(self, keys: np.ndarray):
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._seeds = np.zeros(len(keys), np.int32)
        buckets = self._bucket(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            indices = np.flatnonzero(bucket_sizes == size)
            self._displace(
                keys[indices[np.argsort(buckets[indices])]].reshape(-1, size), occupied
            )
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key."""
        seeds = self._seeds[self._bucket(keys)]
        return np.where(seeds < 0, ~seeds, self._scatter(keys, seeds))

    def _displace(self, pending: np.ndarray, occupied: np.ndarray) -> None:
        """Find a collision-free seed for each pending bucket, given as one row of keys each."""
        for seed in itertools.count(1):
            if not len(pending):
                return
            slots = self._scatter(pending, np.array([seed]))
            slot_counts = np.bincount(slots.ravel(), minlength=len(occupied))
            is_collision_free = ((slot_counts[slots] == 1) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[is_collision_free]] = True
            self._seeds[self._bucket(pending[is_collision_free, 0])] = seed
            pending = pending[~is_collision_free]

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self._seeds)).astype(np.int64)

    def _scatter(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._bucket(mix64(keys + seeds.astype(np.uint64) * GOLDEN_GAMMA))
