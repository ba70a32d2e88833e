"""Minimal perfect hashing of a fixed set of 64-bit keys."""

from __future__ import annotations

import numpy as np


class PerfectHash:
    """Gives each of ``n`` distinct keys its own slot from 0 to ``n - 1``.

    Keys are hashed into a level of twice as many places. Those alone at their place get the next
    slots, and the others go on to the next level, until none is left.
    """

    def __init__(self, keys: np.ndarray) -> None:
        rest = np.unique(keys.astype(np.uint64))
        self.levels: list[np.ndarray] = []
        slots = 0
        while len(rest):
            size = 2 * len(rest) + 1
            place = self._place(rest, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, slots + np.cumsum(alone) - 1, -1).astype(np.int64))
            slots += int(alone.sum())
            rest = rest[~alone[place]]
        self.keys = np.zeros(slots, np.uint64)
        self.keys[self._find(keys.astype(np.uint64))] = keys

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for keys outside the set (the key kept in the slot is compared)."""
        found = self._find(keys.astype(np.uint64))
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known].astype(np.uint64)
        return np.where(known, found, -1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            found[rest] = level[self._place(keys[rest], number, len(level))]
            rest = rest[found[rest] < 0]
        return found

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)
