"""A minimal perfect hash function over 128-bit keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stopgrid.llm.batches import lengths_to_offsets
from stopgrid.llm.words import mix64, hash_to_bucket

BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto ``range(n)`` without storing them.

    Each level is a bit array with one bit set per collision-free key; colliding keys move to the next level.
    A key's slot is the rank of its bit (Limasset et al., "Fast and Scalable Minimal Perfect Hashing
    for Massive Key Sets", 2017).
    """

    bits: np.ndarray
    ranks: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build the hash from the keys' high and low 64 bits. Requires at least one key and no duplicates."""
        levels = []
        while len(high):
            size = -(-BITS_PER_KEY * len(high) // 64) * 64
            positions = _positions(high, low, len(levels), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(is_unique)
            collided = ~is_unique[positions]
            high, low = high[collided], low[collided]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
        return cls(bits, ranks, lengths_to_offsets([len(level) for level in levels]))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to arbitrary slots, so callers must compare fingerprints."""
        slots = np.zeros(len(high), np.int64)
        unresolved = np.arange(len(high))
        for level, size in enumerate(np.diff(self.level_bounds)):
            positions = self.level_bounds[level] + _positions(
                high[unresolved], low[unresolved], level, size
            )
            word = self.bits[positions >> 6]
            bit = np.uint64(1) << (positions & 63).view(np.uint64)
            found = word & bit != 0
            ranks = self.ranks[positions >> 6] + np.bitwise_count(
                word & (bit - np.uint64(1))
            )
            slots[unresolved[found]] = ranks[found]
            unresolved = unresolved[~found]
        return slots


def _positions(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return hash_to_bucket(mix64(mix64(high, level) ^ low), size)
