"""Minimal perfect hashing of byte strings using hash-and-displace, with vectorised lookups."""

import itertools

import numpy as np
import pyarrow as pa

from tradeassay.llm.batches import from_string_array
from tradeassay.llm.words import mix_hashes, hash_spans


class PerfectHash:
    """Map ``n`` distinct keys to unique slots 0 to ``n - 1``; unknown keys get an arbitrary slot.

    Keys are hashed into ``n`` buckets. In descending size order, each bucket gets a seed that maps
    its keys to free slots. Singleton buckets are displaced directly to the remaining slots.
    """

    def __init__(self, keys: pa.Array):
        hashes, size = _hash_keys(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("A perfect hash needs distinct keys, and at least one.")
        self._seeds = np.zeros(size, np.uint64)
        self._shifts = np.zeros(size, np.int64)
        hashes = hashes[np.argsort(hashes % size)]
        buckets = (hashes % size).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._scatter(
                hashes[bucket_sizes == bucket_size].reshape(-1, bucket_size), is_free
            )
        is_singleton = bucket_sizes == 1
        self._shifts[buckets[is_singleton]] = np.flatnonzero(is_free) - self._slots(
            hashes[is_singleton]
        )

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key."""
        return self._slots(_hash_keys(keys))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        size = len(self._seeds)
        buckets = hashes % size
        base_slots = (mix_hashes(hashes + self._seeds[buckets]) % size).astype(np.int64)
        return (base_slots + self._shifts[buckets]) % size

    def _scatter(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Try successive seeds until every pending bucket (one per row) maps to free slots."""
        for seed in itertools.count():
            if not len(pending):
                return
            self._seeds[pending[:, 0] % len(is_free)] = seed
            candidate_slots = self._slots(pending)
            is_first_occurrence = np.zeros(candidate_slots.shape, bool)
            is_first_occurrence.flat[
                np.unique(candidate_slots, return_index=True)[1]
            ] = True
            is_placed = (is_first_occurrence & is_free[candidate_slots]).all(axis=1)
            is_free[candidate_slots[is_placed]] = False
            pending = pending[~is_placed]


def _hash_keys(keys: pa.Array) -> np.ndarray:
    offsets, data = from_string_array(keys)
    return hash_spans(data, offsets[:-1], np.diff(offsets))
