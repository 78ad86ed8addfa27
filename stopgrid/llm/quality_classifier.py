"""Document quality classifier: a two-layer network over pooled word vectors, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from stopgrid.llm.batches import map_slices, pack, score_text, unpack
from stopgrid.llm.labelled import labelled_sample
from stopgrid.llm.learning import TwoLayerNetwork
from stopgrid.llm.random_indexing import POOLED_WIDTH, WordVectors

MIN_QUALITY = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: TwoLayerNetwork

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> QualityClassifier:
        """Train word vectors on all documents, and the network on at most ``max_labelled`` labelled ones.

        ``labels`` has ``doc_id`` and ``quality`` columns; see ``labelled_sample`` for null and duplicate handling.
        If there are no usable labels, every text scores 0.5.
        """
        vectors = WordVectors.learn(docs)
        sample = labelled_sample(docs, labels, "quality", max_labelled)
        embeddings = map_slices(
            sample,
            partial(_embed_sample, vectors),
            "doc_id long, label int, vector binary",
        )
        embeddings = embeddings.toArrow().sort_by("doc_id")
        features = unpack(embeddings["vector"], np.float32)[0].reshape(-1, POOLED_WIDTH)
        return cls(
            vectors,
            TwoLayerNetwork.fit(
                features.astype(np.float64), embeddings["label"].to_numpy()
            ),
        )

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the full ``text`` is high quality. Null text is treated as empty."""
        return score_text(spark, self.probabilities)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


def _embed_sample(vectors: WordVectors, sample: pa.RecordBatch) -> pa.RecordBatch:
    embeddings = pack(
        vectors.pool(sample["text"]).astype(np.float32), np.arange(len(sample) + 1)
    )
    return sample.select(["doc_id", "label"]).append_column("vector", embeddings)
