"""A minimal perfect hash over a set of 64-bit keys, as plain numpy arrays.

Each level maps the keys left over by the level before to positions of a bit
array; keys alone at their position are placed there, the others go on.  A key's
number is the count of set bits before its own, so n keys get the numbers 0 to
n - 1 at about four bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOM = 2  # positions per key on a level


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = keys + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    sizes: list[int]
    bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """Build from different uint64 keys."""
        sizes, levels = [], []
        while len(keys):
            size = max(8, ROOM * len(keys))
            at = _position(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(levels)).tobytes() if levels else b"")

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key.  One that is not in the set gets some number or
        -1; callers tell by a fingerprint kept under that number."""
        out = np.full(len(keys), -1, np.int64)
        if not self.sizes:
            return out
        placed = np.unpackbits(np.frombuffer(self.bits, np.uint8), count=sum(self.sizes)).astype(bool)
        rank = np.cumsum(placed) - 1
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _position(keys[left], level, size)
            found = placed[at]
            out[left[found]] = rank[at[found]]
            left, start = left[~found], start + size
        return out
