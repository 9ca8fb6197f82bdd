"""A minimal perfect hash: every key of a fixed set gets its own slot, without gaps."""

from __future__ import annotations

import numpy as np

from metrolens.llm.words import mix

_STEP = 0x9E3779B97F4A7C15


class SlotTable:
    """Slots 0 to n - 1 for n different 128-bit keys, given as rows of two 64-bit numbers.

    Keys are hashed into a level of twice their number of places. Those alone in their place
    keep it, the others go on to the next, smaller level. A slot's number counts the places
    taken before it. Every slot remembers its key, so that no other key is taken for it.
    """

    def __init__(self, keys: np.ndarray):
        self.slots = np.empty(len(keys), np.int64)
        self._levels: list[np.ndarray] = []
        left, taken = np.arange(len(keys)), 0
        while len(left):
            places = self._places(keys[left], len(self._levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            level = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            settled = alone[places]
            self.slots[left[settled]] = level[places[settled]]
            self._levels.append(level)
            taken += int(alone.sum())
            left = left[~settled]
        self.keys = np.empty_like(keys)
        self.keys[self.slots] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64(level * _STEP & (1 << 64) - 1)
        return (mix(mix(keys[:, 0] + step) ^ keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key outside the set."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for number, level in enumerate(self._levels):
            slots = level[self._places(keys[left], number, len(level))]
            hit = slots >= 0
            own = (self.keys[slots[hit]] == keys[left[hit]]).all(axis=1)
            found[left[hit][own]] = slots[hit][own]
            left = left[~hit]
        return found
