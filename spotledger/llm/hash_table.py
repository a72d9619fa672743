"""A hash table backed by two arrays, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class HashTable:
    """Direct-mapped cache from 64-bit hashes to non-negative integers, using 12 bytes per slot.

    On a slot collision, the new key evicts the old one.
    """

    def __init__(self, num_slots: int) -> None:
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is missing."""
        slots = self._slots(keys)
        return np.where(self._keys[slots] == keys, self._values[slots], -1)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store values for distinct keys. If keys collide in a slot, the last one is kept."""
        slots = self._slots(keys)
        self._keys[slots] = keys
        is_stored = self._keys[slots] == keys
        self._values[slots[is_stored]] = values[is_stored]

    def get_or_add(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key, computing and caching any that are missing.

        ``compute`` receives one index into ``keys`` per distinct missing key.
        """
        values = self.get(keys)
        miss_indices = np.flatnonzero(values < 0)
        new_keys, first_indices, inverse = np.unique(
            keys[miss_indices], return_index=True, return_inverse=True
        )
        new_values = compute(miss_indices[first_indices])
        self.put(new_keys, new_values)
        values[miss_indices] = new_values[inverse]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self._keys)).view(np.int64)
