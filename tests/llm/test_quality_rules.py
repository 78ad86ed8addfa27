from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from stopgrid.llm import queries
from stopgrid.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from stopgrid.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    ngrams,
    read_sample_rows,
    words,
)
from tests.support import sort_rows, collect_dict, collect_sorted

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(tokens, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        tokens
    ) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_metrics_match_brute_force(spark):
    phrase = generate_text(8, 1)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{phrase} x {phrase}",
        f"{phrase}\n \n \n{phrase}\n{phrase} \n{generate_text(90, 2)}",
        "<#>\x85|",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (9, "a b c " * 20_000)]
    assert collect_sorted(
        apply_quality_rules(make_documents_df(spark, rows)), *METRIC_COLUMNS
    ) == sort_rows(compute_expected_metrics(*row) for row in rows)


def test_tolerates_single_false_positive_but_rejects_when_rules_agree(spark):
    rows = [(doc_id, generate_text(120, doc_id)) for doc_id in range(60)]
    rows += [
        (doc_id, generate_text(120, doc_id).upper().replace(" ", "$$$ "))
        for doc_id in range(60, 70)
    ]
    result_df = apply_quality_rules(
        make_documents_df(
            spark, [*rows, (70, generate_text(120, 70) + "\nRefrain." * 3)]
        )
    )
    assert collect_dict(result_df, "doc_id", "kept") == {
        doc_id: not 60 <= doc_id < 70 for doc_id in range(71)
    }
    assert collect_dict(result_df, "doc_id", "against")[70] == ["repeated_lines"]


def test_label_model_recovers_rule_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.classes[1] == pytest.approx(0.7, abs=0.02)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0


def test_corpus_metrics_are_exact_and_predictions_match_labels(spark, medium_feed):
    result_df = queries.quality_rules(spark, medium_feed)
    assert collect_sorted(result_df, *METRIC_COLUMNS) == sort_rows(
        compute_expected_metrics(*row) for row in read_sample_rows(medium_feed)
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    predictions = collect_dict(result_df.filter("NOT base_failed"), "doc_id", "kept")
    labels = read_sample_rows(medium_feed, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        > 0.98
    )
