"""Fast lookup of many integers at once."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class IntegerIndex:
    """Finds the places of integers in a fixed array of distinct, non-negative keys.

    Each key has one slot of a hash table; keys whose slot is taken stand in a
    sorted list beside it.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.int64), -1)
        bits = max(4, int(2 * len(self.keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.slots = np.full(1 << bits, len(keys), dtype=np.int32)
        self.slots[self._slot(self.keys[:-1])] = np.arange(len(keys))
        late = np.flatnonzero(self.slots[self._slot(self.keys[:-1])] != np.arange(len(keys)))
        self.late = late[np.argsort(self.keys[late])]
        self.late_keys = self.keys[self.late]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _SPREAD) >> self.shift

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each integer in the keys, or -1."""
        place = self.slots[self._slot(wanted)].astype(np.int64)
        missed = np.flatnonzero(self.keys[place] != wanted)
        place[missed] = -1
        if len(missed) and len(self.late):
            at = np.minimum(np.searchsorted(self.late_keys, wanted[missed]), len(self.late) - 1)
            found = self.late_keys[at] == wanted[missed]
            place[missed[found]] = self.late[at[found]]
        return place
