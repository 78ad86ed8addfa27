"""Compute shingle sets, MinHash signatures and exact intersection sizes for texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopgrid.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    run_offsets,
    segment_sums,
)
from stopgrid.llm.words import GOLDEN_RATIO_64, Words, mix64

# b-bit MinHash: each signature symbol is the lowest 16 bits of a minimum hash.
SYMBOL = np.dtype("<u2")
_CELLS_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct 64-bit shingle ``hashes`` in one flat array, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ASCII-lowercased ``width``-word shingles.

        A text shorter than ``width`` words yields one shingle, and a text with no words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        positions = segment_positions(words.bounds)
        words_remaining = np.diff(words.bounds)[segment_ids(words.bounds)] - positions
        word_hashes = words.hashes()
        window_hashes = word_hashes
        for shift in range(1, width):
            window_hashes = window_hashes * GOLDEN_RATIO_64 + np.roll(
                word_hashes, -shift
            ) * (words_remaining > shift)
        starts = np.flatnonzero((words_remaining >= width) | (positions == 0))
        hashes = mix64(window_hashes[starts])
        offsets = np.searchsorted(starts, words.bounds)

        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.zeros(len(hashes) + 1, bool)
        is_run_start[run_offsets(hashes)] = is_run_start[offsets] = True
        unique_indices = np.flatnonzero(is_run_start[:-1])
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two 64-bit columns."""
        return np.column_stack(
            [segment_sums(mix64(self.hashes, seed), self.bounds) for seed in (1, 2)]
        )

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return one MinHash signature per set, as a row with one symbol per permutation. Empty sets get zeros."""
        signatures = np.zeros((num_perm, len(self.sizes)), SYMBOL)
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        values = self.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        for symbols, multiplier in zip(
            signatures,
            mix64(np.arange(num_perm, dtype=np.uint64)).astype(np.uint32) | 1,
        ):
            symbols[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return signatures.T

    def overlaps(self) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(run_offsets(self.hashes[order]))
        rows = segment_ids(self.bounds)[order][np.repeat(doc_freqs > 1, doc_freqs)]
        shared_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])

        n_sets = len(self.sizes)
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        chunk_size = _CELLS_PER_CHUNK // n_sets + 1
        for start in range(0, len(shared_offsets) - 1, chunk_size):
            chunk_offsets = shared_offsets[start : start + chunk_size + 1]
            incidence = np.zeros((n_sets, len(chunk_offsets) - 1), np.float32)
            incidence[
                rows[chunk_offsets[0] : chunk_offsets[-1]], segment_ids(chunk_offsets)
            ] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps
