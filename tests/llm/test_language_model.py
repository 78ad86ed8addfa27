from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopgrid.llm import queries
from stopgrid.llm.bloom import LogFrequencyFilter, quantise_counts
from stopgrid.llm.language_model import LanguageModel
from stopgrid.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import sort_rows, collect_dict, collect_sorted

END_TOKEN = None
BASE_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def tokens(text: str | None) -> list[str | None]:
    return [*words(ascii_lower(text)), END_TOKEN]


def assert_base_scores(
    actual: list[tuple], train_rows: list[tuple], eval_rows: list[tuple]
) -> None:
    token_counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    counts_per_doc = [
        (doc_id, [token_counts[token] for token in tokens(text)])
        for doc_id, text in eval_rows
    ]
    expected = sort_rows(
        (
            doc_id,
            len(counts),
            np.count_nonzero(counts),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
        )
        for doc_id, counts in counts_per_doc
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é😀 \n\x0c\x85", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert np.diff(actual.bounds).tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes(), strict=True)))
        == len(set(expected))
        == len(set(actual.hashes()))
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    (keys, absent_keys), counts = rng.integers(
        0, 2**64, (2, 100_000), np.uint64
    ), rng.zipf(2, 100_000)
    bloom_filter = LogFrequencyFilter.of(keys, counts)
    assert quantise_counts(np.array([1, 2, 3, 4, 7, 8])).tolist() == [1, 2, 2, 3, 3, 4]
    assert (bloom_filter.levels(keys) >= quantise_counts(counts)).all()
    assert (
        (bloom_filter.levels(keys) > quantise_counts(counts)).mean()
        < 0.015
        > (bloom_filter.levels(absent_keys) > 0).mean()
    )


def test_sharded_model_returns_exact_base_scores_for_edge_cases(spark, either_size):
    train_rows = [
        (doc_id, generate_text(200, doc_id)) for doc_id in range(30)
    ] + EDGE_CASE_ROWS[:-1]
    model = LanguageModel.train(
        make_documents_df(spark, train_rows).repartition(3), shard_text_bytes=9000
    )
    scores_df = model.score(make_documents_df(spark, EDGE_CASE_ROWS).repartition(2))
    assert_base_scores(
        collect_sorted(scores_df, *BASE_SCORE_COLUMNS), train_rows, EDGE_CASE_ROWS
    )
    assert all(-math.inf < score < 0 for (score,) in collect_sorted(scores_df, "score"))


def test_score_is_sum_of_smoothed_bigram_log_probabilities(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    (scored_row,) = LanguageModel.train(docs_df).score(docs_df, prior=1).collect()
    assert scored_row.score == pytest.approx(3 * math.log10((1 + 1.1 / 3.4) / (1 + 1)))


def test_trigram_score_is_sensitive_to_word_order(spark):
    text = generate_text(300, 1)
    eval_df = make_documents_df(
        spark, [(1, text), (2, " ".join(random.Random(1).sample(text.split(), 300)))]
    )
    scores_df = LanguageModel.train(
        make_documents_df(spark, [(1, text)] * 9), order=3
    ).score(eval_df, prior=1)
    base_scores, trigram_scores = (
        collect_dict(scores_df, "doc_id", name) for name in ("base_score", "score")
    )
    assert base_scores[1] == pytest.approx(base_scores[2])
    assert (
        trigram_scores[1] > base_scores[1] / 10 and trigram_scores[2] < base_scores[2]
    )


def test_empty_training_set_produces_empty_vocabulary(spark):
    model = LanguageModel.train(make_documents_df(spark, []))
    assert collect_sorted(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_corpus_base_scores_are_exact_and_model_outperforms_them_on_held_out_set(
    spark, medium_feed
):
    rows = read_sample_rows(medium_feed)
    scores_df = queries.language_model_scores(spark, medium_feed)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    assert_base_scores(collect_sorted(scores_df, *BASE_SCORE_COLUMNS), train_rows, rows)
    held_out = scores_df.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    assert held_out[0].train_tokens == sum(len(tokens(text)) for _, text in train_rows)
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
