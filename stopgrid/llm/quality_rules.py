"""Quality filtering by weak supervision over heuristic rules, using only built-in DataFrame functions.

Requiring every rule to pass would drop a good document on any single false positive. Instead, each rule votes
good, votes bad or abstains. A label model learns the vote weights from the whole corpus, and a document is kept
if it is more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.columns import (
    let,
    spaced,
    text_or_empty,
    window_hashes,
    map_sliding_windows,
)
from stopgrid.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from stopgrid.sources.scratch import materialize

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the ``text_signals`` columns. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        bad="n_non_letters > 0.12 * word_chars",
        good="n_non_letters < 0.08 * word_chars",
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    Rule(
        "odd_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.15 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        good="word_chars <= 9 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words > 60 * (n_sentences + 1)",
        good="n_words < 35 * n_sentences",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < 2.5 * sqrt(n_words)",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines", good="n_dup_lines = 0"),
    Rule(
        "repeated_words",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words < 0.05 * n_words",
    ),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Score each document against the rules and flag whether to keep it.

    Returns the ``text_signals`` columns plus ``base_failed``, ``kept``, ``quality`` (the posterior probability)
    and ``against`` (the rules that voted bad). ``base_failed`` marks texts that are too short to evaluate
    (including null and empty ones) or too repetitive; these are never kept. Other texts are kept if ``quality``
    is at least ``min_quality``. Null ids pass through, and duplicate rows are each counted and returned.
    """
    signals = materialize(text_signals(docs))
    model = fit_label_model(signals, rules)
    log_odds = sum(
        (
            F.get(F.lit(weights), rule.vote)
            for rule, weights in zip(rules, model.vote_log_odds.tolist())
        ),
        0.0,
    )
    quality = 1 / (1 + F.exp(-log_odds - model.prior_log_odds))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule.bad), rule.name) for rule in rules))
    )
    is_kept = ~base_failed & (quality >= min_quality)
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "kept": is_kept,
            "quality": quality,
            "against": failed_rules,
        }
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit on texts with at least ``MIN_WORDS`` words. Collects at most ``3 ** len(rules)`` vote patterns."""
    votes = [rule.vote.alias(f"vote_{index}") for index, rule in enumerate(rules)]
    pattern_counts = (
        signals.filter(F.col("n_words") >= MIN_WORDS).groupBy(*votes).count().collect()
    )
    matrix = np.array(sorted(pattern_counts), np.int64).reshape(-1, len(rules) + 1)
    return LabelModel.fit(matrix[:, :-1], matrix[:, -1])


def text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text counts used by the rules. Words are split on ASCII whitespace."""
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_word_stats(words: Column) -> Column:
        return _counts_to_struct(
            n_words=F.size(words),
            word_chars=F.length(F.array_join(words, "")),
            n_repeat_words=_count_repeated_words(words),
            n_distinct_words=F.size(F.array_distinct(words)),
        )

    def compute_line_stats(lines: Column) -> Column:
        return _counts_to_struct(
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        )

    char_stats = _counts_to_struct(
        n_symbols=count_matches("[#*$%&|<>]"),
        n_non_letters=count_matches(r"[^\p{L}\s\p{M}]"),
        n_capitals=count_matches(r"\p{Lu}"),
        # Words containing non-letters, other than apostrophes, hyphens or one trailing punctuation mark.
        n_odd_words=count_matches(r"[^\p{L}\s\p{M}'’-](?:\S++|(?<![.,;:!?]))"),
        n_sentences=count_matches(r"[.!?](?<=\p{L}.)(?=\s++\p{L}|\s*+\z)"),
    )
    all_words = F.array_remove(F.split(text, r"\s++"), "")
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    stats = F.struct(
        let(all_words, compute_word_stats),
        let(non_blank_lines, compute_line_stats),
        char_stats,
    )
    # The inline generator ensures each struct is evaluated once, however many of its fields are selected.
    doc_stats = docs.select(
        F.col("doc_id").cast("long"),
        F.inline(F.array(stats)).alias("words", "lines", "characters"),
    )
    return doc_stats.select("doc_id", "words.*", "lines.*", "characters.*")


def _counts_to_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash prefilter lets most texts skip the exact comparison."""
    hashes = window_hashes(words, REPEAT_WINDOW)
    all_distinct = let(
        hashes, lambda values: F.size(F.array_distinct(values)) == F.size(values)
    )
    ngrams = F.transform(
        map_sliding_windows(words, REPEAT_WINDOW, spaced),
        lambda text, start: F.struct(text.alias("text"), start.alias("start")),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
