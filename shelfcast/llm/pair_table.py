"""A hash table from symbol pairs to integers, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from shelfcast.llm.texts import GOLDEN_RATIO_64

_EMPTY_SLOT = -1


class PairHashTable:
    """Open addressing with linear probing and load factor at most 1/8. Symbols must be below 2**31."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        bits = (8 * len(entries) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(2**bits + len(entries), _EMPTY_SLOT, np.int64)
        self._values = np.full(len(self._keys), default, np.int32)
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        for key, slot, value in zip(
            keys, self._home(keys), entries.values(), strict=True
        ):
            while self._keys[slot] != _EMPTY_SLOT:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``default`` if the pair is not in the table."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] += 1
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
