"""Toxicity scoring with character n-grams, which also match inflected and compound insults.

Each feature is a binary n-gram indicator scaled by that n-gram's naive Bayes log-count ratio. A logistic
regression is fitted on these features (Wang and Manning, "Baselines and Bigrams", 2012). Features are not
normalised by text length, so a few insults count as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.llm.batches import (
    map_batches,
    map_slices,
    pack,
    run_offsets,
    segment_sums,
    slice_batches,
    score_text,
    unpack,
)
from stopgrid.llm.labelled import labelled_sample
from stopgrid.llm.learning import minimise_with_adam, sigmoid

LENGTHS = (4, 5, 6)
HASH_BITS = 22

# Map all non-alphanumeric ASCII characters to a space.
_ASCII_FOLD_TABLE = np.array(
    [code if chr(code).isalnum() else ord(" ") for code in range(128)], np.uint32
)
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Linear model whose logit is ``bias`` plus the ``weights`` of the hashed ``ngrams`` present in a text."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 30_000,
        max_features: int = 2048,
    ) -> ToxicityClassifier:
        """Train on up to ``max_labelled`` documents, using up to ``max_features`` of the most informative n-grams.

        ``labels`` has ``doc_id`` and ``toxic`` columns; see ``labelled_sample`` for null and duplicate handling.
        Unless both classes are present, every text gets the same score, which is 0.5 if there are no labels.
        """
        sample = labelled_sample(docs, labels, "toxic", max_labelled)
        ngrams, ratios = _select_toxic_ngrams(sample, max_features)
        encoded = map_slices(
            sample,
            partial(_encode_sample, ngrams),
            "doc_id long, label int, features binary",
        )
        encoded = encoded.toArrow().sort_by("doc_id")
        weights, bias = fit_scaled_logistic_regression(
            *unpack(encoded["features"], np.int32), ratios, encoded["label"].to_numpy()
        )
        return cls(ngrams, weights * ratios, bias)

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the full ``text`` is toxic. Null text is scored as an empty string."""
        return score_text(spark, self.probabilities)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features, offsets = _extract_features(self.ngrams, texts)
        return sigmoid(segment_sums(self.weights[features], offsets) + self.bias)


def fit_scaled_logistic_regression(
    features: np.ndarray,
    offsets: np.ndarray,
    ratios: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on binary features scaled by ``ratios`` and return its weights and bias."""
    weights = np.zeros(len(ratios))
    bias = np.zeros(1)
    lengths = np.diff(offsets)

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            sigmoid(segment_sums((weights * ratios)[features], offsets) + bias) - labels
        )
        feature_errors = np.bincount(features, np.repeat(errors, lengths), len(ratios))
        return [feature_errors * ratios + penalty * weights, errors.sum() + bias]

    minimise_with_adam([weights, bias], compute_gradients, steps=300, rate=0.1)
    return weights, float(bias[0])


def _hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for each n-gram length. Texts are lowercased and padded with a space on each side."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.where(
        code_points < 128, _ASCII_FOLD_TABLE.take(code_points, mode="clip"), code_points
    )
    rows = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    hashes = code_points * _MULTIPLIER
    for length in range(2, max(LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * _MULTIPLIER
        if length in LENGTHS:
            is_same_row = rows[length - 1 :] == rows[: len(hashes)]
            yield rows[length - 1 :][is_same_row], hashes[is_same_row] >> 32 - HASH_BITS


def _distinct_per_row(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.concatenate(
        [rows.astype(np.int64) << HASH_BITS | ngrams for rows, ngrams in chunks]
    )
    pairs.sort()
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1


def _extract_features(
    chosen: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's n-grams in the sorted ``chosen`` vocabulary, along with per-text offsets."""
    is_chosen = np.zeros(1 << HASH_BITS, bool)
    is_chosen[chosen] = True

    def iter_matches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, ngrams in _hashed_ngrams(texts):
            match_indices = np.flatnonzero(is_chosen.take(ngrams))
            yield rows[match_indices], ngrams[match_indices]

    rows, ngrams = _distinct_per_row(iter_matches())
    return np.searchsorted(chosen, ngrams).astype(np.int32), np.searchsorted(
        rows, np.arange(len(texts) + 1)
    )


def _encode_sample(chosen: np.ndarray, sample: pa.RecordBatch) -> pa.RecordBatch:
    return sample.select(["doc_id", "label"]).append_column(
        "features", pack(*_extract_features(chosen, sample["text"]))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency in this task's clean and toxic texts."""
    counts = np.zeros((1 << HASH_BITS, 2), np.int32)
    for sample in slice_batches(batches, limit=1 << 18):
        rows, ngrams = _distinct_per_row(_hashed_ngrams(sample["text"]))
        np.add.at(
            counts.ravel(), 2 * ngrams + sample["label"].to_numpy()[rows], np.int32(1)
        )
    seen_ngrams = np.flatnonzero(counts.view(np.int64))
    yield pa.record_batch(
        {
            "ngram": seen_ngrams,
            "clean": counts[seen_ngrams, 0],
            "toxic": counts[seen_ngrams, 1],
        }
    )


def _select_toxic_ngrams(
    sample: DataFrame, max_features: int, min_g_statistic: float = 12.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most associated with toxic texts by the G-test, sorted by hash, and their log-count ratios.

    N-grams associated with clean texts are excluded so that polite content cannot offset an insult.
    """
    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = map_batches(
        sample, _count_ngrams, "ngram long, clean int, toxic int"
    ).groupBy("ngram")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_prior = class_sizes[1] / (class_sizes[0] + class_sizes[1])

    def sum_g_test_terms(toxic_count: Column, clean_count: Column) -> Column:
        total = toxic_count + clean_count
        cells = (toxic_count, total * toxic_prior), (
            clean_count,
            total * (1 - toxic_prior),
        )
        return sum(
            F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0)
            for observed, expected in cells
        )

    g_statistic = sum_g_test_terms(toxic, clean) + sum_g_test_terms(
        class_sizes[1] - toxic, class_sizes[0] - clean
    )
    ratio = F.log((toxic + toxic_prior) / class_sizes[1]) - F.log(
        (clean + 1 - toxic_prior) / class_sizes[0]
    )
    scored_df = counts.select(
        "ngram", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    top_ngrams = (
        scored_df.filter(f"ratio > 0 AND evidence >= {min_g_statistic}")
        .orderBy(F.desc("evidence"), "ngram")
        .limit(max_features)
    )
    top_ngrams = top_ngrams.toArrow().sort_by("ngram")
    return top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()
