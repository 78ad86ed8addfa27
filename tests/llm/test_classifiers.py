"""Tests for the toxicity and quality classifiers, including accuracy on held-out labels."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stopgrid.llm import queries
from stopgrid.llm.labelled import labelled_sample
from stopgrid.llm.learning import TwoLayerNetwork, fit_temperature, sigmoid
from stopgrid.llm.quality_classifier import QualityClassifier
from stopgrid.llm.random_indexing import DIMENSIONS, WordVectors
from stopgrid.llm.toxicity import ToxicityClassifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_dict, collect_sorted


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows).selectExpr(
        "*", "1 - quality AS toxic"
    )


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
        (queries.quality_scores, "quality", 4, 2, 0.7),
    ],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_feed, tmp_path, query, column, folds, fold, threshold
):
    true_labels = dict(read_sample_rows(medium_feed, "labels", "doc_id", column))
    scored_rows = collect_sorted(query(spark, medium_feed))
    assert [row[:2] for row in scored_rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % folds == fold) for doc_id in range(1000)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in scored_rows
    )

    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in true_labels
    }
    assert (
        np.mean(
            [true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()]
        )
        > 0.95
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out.items()
                    if true_labels[doc_id] == label
                ]
            )
            > 0.6
        )

    flipped_labels = [
        1 - label if doc_id in held_out else label
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), column: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copyfile(f"{medium_feed}/documents.parquet", tmp_path / "documents.parquet")
    assert collect_sorted(query(spark, str(tmp_path))) == scored_rows


def test_detects_unseen_variant_of_toxic_word_at_end_of_long_text(spark):
    # "zwirgl" is a synthetic stand-in for a toxic word.
    rows = [
        (doc_id, generate_text(80, doc_id) + " zwirgl" * (doc_id % 4 == 0))
        for doc_id in range(120)
    ]
    labels_df = labels(spark, [(doc_id, min(doc_id % 4, 1)) for doc_id in range(120)])
    model = ToxicityClassifier.train(make_documents_df(spark, rows), labels_df)
    texts = [
        generate_text(30_000, 1),
        generate_text(30_000, 1) + " Oberzwirgls!",
        "",
        None,
    ]
    clean_score, toxic_score, empty_score, null_score = model.probabilities(
        pa.array(texts)
    )
    assert clean_score < 0.5 < toxic_score and empty_score == null_score < 0.5


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_edge_case_rows_and_labels_produce_valid_probabilities(spark, classifier):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = labels(
        spark, [(901, 0), (902, None), (None, 1), (905, 1), (905, 1), (907, 1), (1, 0)]
    )
    model = classifier.train(docs_df, labels_df)
    scores = [score for (score,) in docs_df.select(model.score(spark)).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert (scores[0], scores[4]) == pytest.approx((scores[1], scores[5]))


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_empty_training_set_produces_neutral_score(spark, classifier):
    score_col = classifier.train(make_documents_df(spark, []), labels(spark, [])).score(
        spark
    )
    assert collect_sorted(
        make_documents_df(spark, [(1, "some text")]).select(score_col)
    ) == [(0.5,)]
    assert make_documents_df(spark, []).select(score_col).collect() == []


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(50)])
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(500)])
    sample = collect_dict(
        labelled_sample(docs_df, labels_df, "quality", 20), "doc_id", "text"
    )
    assert len(sample) == 20
    assert (
        collect_dict(
            labelled_sample(
                docs_df.repartition(3), labels_df.repartition(4), "quality", 20
            ),
            "doc_id",
            "text",
        )
        == sample
    )


def test_same_context_gives_same_vector_and_pooling_is_independent_of_batch(spark):
    texts = ["the cat sleeps", "the dog sleeps", "prices rose sharply"]
    vectors = WordVectors.learn(
        make_documents_df(spark, enumerate(texts)).repartition(3)
    )
    cat, dog, rose = vectors.pool(pa.array(["cat", "dog", "rose"]))[:, :DIMENSIONS]
    assert cat == pytest.approx(dog) and cat != pytest.approx(rose, abs=0.01)
    long_text = " ".join(texts) * 2000
    assert vectors.pool(pa.array(["cat", None, long_text]))[2] == pytest.approx(
        vectors.pool(pa.array([long_text]))[0]
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    true_labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = TwoLayerNetwork.fit(features[:1500], true_labels[:1500])
    assert (
        np.mean((network.probabilities(features[1500:]) > 0.5) == true_labels[1500:])
        > 0.95
    )


def test_fit_temperature_recovers_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.06)
