"""Build word vectors with random indexing and pool them into one embedding per text.

Every word has a fixed sparse random index vector. A word's context vector is the sum of the index vectors of its
neighbours across the corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Words are hashed into a
fixed number of rows, so the table size is independent of the corpus. Word shapes are embedded the same way and
provide a signal for rare and out-of-vocabulary words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopgrid.llm.batches import (
    map_batches,
    segment_ids,
    pack,
    run_offsets,
    slice_batches,
    unpack,
)
from stopgrid.llm.columns import select_id_and_text
from stopgrid.llm.words import Words, hash_to_bucket

DIMENSIONS = 32
WORD_ROWS = 1 << 15
POOLED_WIDTH = 3 * DIMENSIONS

# A word's shape is the character classes of its first byte and last three bytes. Unlisted bytes share one class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
_EMBEDDING_ROWS = WORD_ROWS + 8**4
_NONZEROS = 4
_STRIPES = 64
_WORDS_PER_CHUNK = 1 << 13
# Pseudo-count of corpus-average words added during pooling to smooth the statistics of short texts.
_PRIOR_WORDS = 8


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per word hash bucket and per shape, centred on the corpus's average context."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Sum context vectors across the corpus. Integer sums make the result independent of partitioning."""
        partial_sums = map_batches(
            select_id_and_text(docs).select("text"),
            _context_sums,
            "stripe long, sums binary",
        )
        stripes = map_batches(
            partial_sums.repartition("stripe"), _sum_stripes, "stripe long, sums binary"
        )
        sums = np.zeros((_STRIPES, _EMBEDDING_ROWS * DIMENSIONS // _STRIPES))
        for stripe, packed_sums in stripes.collect():
            sums[stripe] = np.frombuffer(packed_sums, np.int64)
        sums = sums.reshape(_EMBEDDING_ROWS, DIMENSIONS)
        deviations = (_normalise(sums) - _normalise(sums.sum(axis=0))) * sums.any(
            axis=1, keepdims=True
        )
        return cls(deviations.astype(np.float32))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into per-dimension mean, standard deviation and RMS successive difference."""
        words = Words.of(texts)
        word_rows, shape_rows = _embedding_indices(words, words.hashes())
        text_ids = segment_ids(words.bounds)
        sums = np.zeros((3, len(texts), DIMENSIONS))
        for start in range(0, len(text_ids), _WORDS_PER_CHUNK):
            indices = np.arange(
                start - 1, min(start + _WORDS_PER_CHUNK, len(text_ids))
            ).clip(0)
            vectors = self.table[word_rows[indices]] + self.table[shape_rows[indices]]
            chunk_text_ids = text_ids[indices]
            diffs = np.diff(vectors, axis=0)
            diffs[chunk_text_ids[1:] != chunk_text_ids[:-1]] = 0
            text_starts = run_offsets(chunk_text_ids[1:])[:-1]
            for total, values in zip(sums, (vectors[1:], vectors[1:] ** 2, diffs**2)):
                total[chunk_text_ids[1:][text_starts]] += np.add.reduceat(
                    values, text_starts, dtype=np.float64
                )
        mean, mean_square, mean_square_diff = sums / (
            np.diff(words.bounds)[:, None] + _PRIOR_WORDS
        )
        return np.hstack(
            [
                mean,
                np.sqrt(np.maximum(mean_square - mean**2, 0)),
                np.sqrt(mean_square_diff),
            ]
        )


def _embedding_indices(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices for each word and for its shape."""
    shapes = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
    for end_offset in (3, 2, 1):
        shapes = (
            shapes * 8
            + _BYTE_TO_CHAR_CLASS[
                words.data[np.maximum(words.ends - end_offset, words.starts)]
            ]
        )
    return hash_to_bucket(hashes, WORD_ROWS), WORD_ROWS + shapes


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_EMBEDDING_ROWS * DIMENSIONS, np.int64)
    for docs in slice_batches(batches):
        words = Words.of(docs["text"])
        hashes = words.hashes()
        row_offsets = [rows * DIMENSIONS for rows in _embedding_indices(words, hashes)]
        same_text_mask = (np.diff(segment_ids(words.bounds)) == 0).astype(np.int64)
        for entry in range(_NONZEROS):
            # One byte of the word's hash selects the dimension of each nonzero index vector entry; signs alternate.
            dimensions = hashes.view(np.uint8)[entry::8] % DIMENSIONS
            increments = same_text_mask * (-1) ** entry
            for offsets in row_offsets:
                np.add.at(sums, offsets[1:] + dimensions[:-1], increments)
                np.add.at(sums, offsets[:-1] + dimensions[1:], increments)
    if sums.any():
        stripes = np.arange(_STRIPES + 1)
        yield pa.record_batch(
            {
                "stripe": stripes[:-1],
                "sums": pack(sums, stripes * (len(sums) // _STRIPES)),
            }
        )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        partial_sums = unpack(batch["sums"], np.int64)[0].reshape(len(batch), -1)
        for stripe, sums in zip(batch["stripe"].to_pylist(), partial_sums):
            totals[stripe] = totals.get(stripe, 0) + sums
    for stripe, sums in totals.items():
        yield pa.record_batch({"stripe": [stripe], "sums": [sums.tobytes()]})


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
