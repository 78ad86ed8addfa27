"""A log-frequency Bloom filter for storing approximate counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stopgrid.llm.words import mix64, hash_to_bucket

BITS_PER_ENTRY = 12
_NUM_HASHES = 5
_MAX_LEVEL = 63


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts by bit length: 1 maps to level 1, 2-3 to level 2, 4-7 to level 3, and so on."""
    return np.frexp(counts)[1].astype(np.uint8)


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of its lower and upper bounds."""
    lower_bounds = np.ldexp(0.5, np.arange(_MAX_LEVEL + 1))
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Bloom filter that stores a key of level ``q`` as ``(key, 1)`` to ``(key, q)``. Lookups probe until the first miss.

    Levels are never underestimated, and about 1% are overestimated by one (Talbot and Osborne, "Smoothed Bloom
    Filter Language Models", 2007). All bits of an entry are in one 64-bit word, so a probe is one memory access.
    """

    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        levels = quantise_counts(counts)
        bloom_filter = cls(
            np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
        )
        for level in range(1, int(levels.max(initial=0)) + 1):
            np.bitwise_or.at(bloom_filter.words, *bloom_filter._entries(keys, level))
            keys = keys[levels > level]
            levels = levels[levels > level]
        return bloom_filter

    def levels(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_indices, mask = self._entries(keys[active_indices], level)
            active_indices = active_indices[self.words[word_indices] & mask == mask]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _entries(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys, level)
        mask = np.zeros(len(keys), np.uint64)
        for hash_index in range(_NUM_HASHES):
            mask |= np.uint64(1) << (
                hashes >> np.uint64(6 * hash_index) & np.uint64(63)
            )
        return hash_to_bucket(hashes, len(self.words)), mask
