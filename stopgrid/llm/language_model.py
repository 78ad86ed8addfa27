"""Score texts with an n-gram language model of the corpus, stored in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. All training n-grams
are counted, with no pruning. The filter scales with the corpus, so its error rate is independent of corpus
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stopgrid.llm.batches import (
    map_batches,
    pack,
    run_offsets,
    segment_sums,
    slice_batches,
    unpack,
)
from stopgrid.llm.bloom import LogFrequencyFilter, dequantise_levels
from stopgrid.llm.columns import select_id_and_text, total_text_bytes
from stopgrid.llm.sharded_table import PendingLookup, ShardedTable, split_by_shard
from stopgrid.llm.words import GOLDEN_RATIO_64, Words, mix64

SHARD_TEXT_BYTES = 12 << 20
UNSEEN_COUNT = 0.1

_END_TOKEN_HASH = GOLDEN_RATIO_64
# The lowest bit of a key distinguishes unigrams from higher-order n-grams.
_UNIGRAM_FLAG = np.uint64(1)
_KEYS_PER_FLUSH = 4_000_000
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class CountShard:
    """Quantised counts for n-grams of all orders, plus exact unigram counts for the baseline score."""

    KEY = np.dtype([("hash", "<u8")])
    ANSWER = np.dtype([("level", "u1"), ("count", "<i8")])
    TOTALS = ("n_tokens", "n_distinct")

    filter: LogFrequencyFilter
    tokens: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def of(cls, partial_counts: pa.Table) -> CountShard:
        keys, _ = unpack(partial_counts["keys"], np.uint64)
        order = np.argsort(keys, kind="stable")
        offsets = run_offsets(keys[order])
        keys = keys[order[offsets[:-1]]]
        counts = segment_sums(
            unpack(partial_counts["counts"], np.int32)[0][order], offsets
        )
        is_unigram = keys & _UNIGRAM_FLAG != 0
        count_dtype = np.min_scalar_type(counts.max())
        return cls(
            LogFrequencyFilter.of(keys, counts),
            keys[is_unigram],
            counts[is_unigram].astype(count_dtype),
        )

    @property
    def n_tokens(self) -> int:
        return int(self.token_counts.sum())

    @property
    def n_distinct(self) -> int:
        return len(self.tokens)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys["hash"]
        results = np.zeros(len(keys), self.ANSWER)
        results["level"] = self.filter.levels(hashes)
        if len(self.tokens):
            unigram_idx = np.flatnonzero(hashes & _UNIGRAM_FLAG)
            positions = np.searchsorted(self.tokens[:-1], hashes[unigram_idx])
            results["count"][unigram_idx] = self.token_counts[positions] * (
                self.tokens[positions] == hashes[unigram_idx]
            )
        return results


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model trained on ``tokens`` tokens in total, of which ``vocabulary`` are distinct."""

    order: int
    counts: ShardedTable
    tokens: int
    vocabulary: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
    ) -> LanguageModel:
        """Count n-grams of up to ``order`` tokens. Null texts are treated as empty; rows are not deduplicated."""
        shards = total_text_bytes(docs) * max(1, order - 1) // shard_text_bytes + 1
        count_ngrams = partial(_partial_counts, order, shards)
        entries = map_batches(
            select_id_and_text(docs).select("text"),
            count_ngrams,
            "shard long, keys binary, counts binary",
        )
        counts = ShardedTable.build(CountShard, shards, entries)
        return cls(order, counts, counts.total("n_tokens"), counts.total("n_distinct"))

    def score(self, docs: DataFrame, prior: float = 2000.0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per row.

        ``base_score`` uses exact unigram counts with additive smoothing. ``score`` uses only the Bloom filter: a
        token's probability given its context is ``(count(context, token) + prior * p) / (count(context) + prior)``,
        where ``p`` is its probability at the next lower order. A null or empty text is scored as a single end
        token, and long texts are not truncated. Null and duplicate ids pass through. Both scores are 0 if the
        model was trained on an empty corpus.
        """
        smoothing_mass = UNSEEN_COUNT * (self.vocabulary + 1)
        score_batch = partial(
            _score_block, self.order, self.tokens + smoothing_mass, prior
        )
        return self.counts.consult(
            select_id_and_text(docs), score_batch, _SCORES_SCHEMA
        )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per order) and each text's token offsets."""
    words = Words.of(pc.ascii_lower(texts))
    tokens = (
        np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH) | _UNIGRAM_FLAG
    )
    offsets = words.bounds + np.arange(len(words.bounds))
    keys = [tokens]
    for _ in range(1, order):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = _END_TOKEN_HASH
        keys.append(mix64(contexts * GOLDEN_RATIO_64 + tokens) & ~_UNIGRAM_FLAG)
    return np.stack(keys), offsets


def _partial_counts(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a few million n-grams at a time, so even a hot key is shuffled only once per flush."""
    buffer: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(runs).astype(np.int32)
        shard_ids, offsets = split_by_shard(keys, shards)
        return pa.record_batch(
            {
                "shard": shard_ids,
                "keys": pack(keys, offsets),
                "counts": pack(counts, offsets),
            }
        )

    for docs in slice_batches(batches):
        buffer.append(_ngram_keys(docs["text"], order)[0].ravel())
        if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()


def _score_block(
    order: int, smoothed_total: float, prior: float, docs: pa.RecordBatch
) -> PendingLookup:
    ngrams, offsets = _ngram_keys(docs["text"], order)
    keys, key_indices = np.unique(ngrams, return_inverse=True)
    key_indices = key_indices.reshape(ngrams.shape)

    def compute_scores(results: np.ndarray) -> pa.RecordBatch:
        exact_counts = results["count"][key_indices[0]]
        lower_order_counts, *higher_order_counts = dequantise_levels(results["level"])[
            key_indices
        ]
        probability = np.minimum(
            (lower_order_counts + UNSEEN_COUNT) / smoothed_total, 1
        )
        end_token_count = lower_order_counts[-1]
        for counts in higher_order_counts:
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[offsets[:-1]] = end_token_count
            # An n-gram cannot be more frequent than its prefix or suffix; capping corrects many Bloom filter errors.
            lower_order_counts = np.minimum(
                counts, np.minimum(context_counts, lower_order_counts)
            )
            probability = (lower_order_counts + prior * probability) / (
                context_counts + prior
            )
        scores = {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums((exact_counts > 0).astype(np.int64), offsets),
            "base_score": segment_sums(
                np.log10((exact_counts + UNSEEN_COUNT) / smoothed_total), offsets
            ),
            "score": segment_sums(np.log10(probability), offsets),
        }
        return pa.record_batch({"doc_id": docs["doc_id"], **scores})

    return keys.view(CountShard.KEY), compute_scores
