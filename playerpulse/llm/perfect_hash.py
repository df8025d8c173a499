"""A minimal perfect hash over 64-bit keys, built and probed in whole arrays.

Keys are placed level by level.  On each level a key takes a slot of a bit
array if no other key wants it; the others go on to the next, smaller level.
The number of set bits before a key's slot is its index, so n keys get the
indexes 0 to n - 1 at about 4 bits each.  A key that was not in the set gets
any index or none; callers tell it apart by a fingerprint kept at that index.
"""

from __future__ import annotations

import numpy as np

SLOTS_PER_KEY = 2
#: Far more levels than any set of keys needs.
OFFSETS = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys + OFFSETS[level]) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)


class PerfectHash:
    """Maps each of a set of distinct 64-bit keys to its own index."""

    def __init__(self, levels: list[np.ndarray]):
        """``levels``: the packed bits of each level."""
        self.levels = levels
        ones = [np.bitwise_count(bits).astype(np.int64) for bits in levels]
        before = np.cumsum([0, *(int(n.sum()) for n in ones)])
        self._ranks = [start + np.cumsum(n) - n for start, n in zip(before, ones)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct unsigned 64-bit numbers."""
        levels = []
        while len(keys):
            size = -(-len(keys) * SLOTS_PER_KEY // 8) * 8
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[slots]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; -1 where a key can't be in the set."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self._ranks)):
            slots = _slots(keys[rest], level, len(bits) * 8)
            byte, bit = slots >> np.uint64(3), (slots & np.uint64(7)).astype(np.uint8)
            held = bits[byte]
            hit = (held >> bit) & 1 == 1
            below = np.bitwise_count(held & ((np.uint8(1) << bit) - np.uint8(1)))
            found[rest[hit]] = ranks[byte[hit]] + below[hit]
            rest = rest[~hit]
        return found
