from __future__ import annotations

import re

import pytest

from stopgrid.llm import queries, queries_sql
from stopgrid.llm.decontamination import ContainmentSearch
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text, ngrams
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    sort_rows,
    collect_sorted,
)

ITEM_WORD_COUNTS = (4, 5, 6, 8, 13, 24, 59, 400)
BENCHMARK_ITEMS = [
    *((size, generate_text(size, size)) for size in ITEM_WORD_COUNTS),
    (24, generate_text(24, 24)),
    (None, generate_text(13, 13)),
    (1, None),
    (2, ""),
]


def take_leading_words(text: str, fraction: float) -> str:
    return " ".join(text.split()[: round(fraction * len(text.split()))])


ROWS = [
    (
        size * 100 + tenths,
        f"{generate_text(50, tenths)} {take_leading_words(generate_text(size, size), tenths / 10)} {generate_text(20, 99)}",
    )
    for size in ITEM_WORD_COUNTS
    for tenths in (3, 5, 6, 7, 10)
]
ROWS += [
    *EDGE_CASE_ROWS,
    (1, generate_text(30_000, 1) + generate_text(8, 8).upper().replace(" ", ",\n")),
    (None, generate_text(6, 6)),
    ROWS[-1],
]


def compute_expected_overlaps(threshold: float) -> list[tuple]:
    def build_shingle_sets(rows: list[tuple]) -> list[tuple]:
        return [
            (key, set(ngrams(re.findall(r"\w+", (text or "").lower()), 5)))
            for key, text in rows
        ]

    shingled_items = build_shingle_sets(BENCHMARK_ITEMS)
    return sort_rows(
        {
            (
                doc_id,
                item_id,
                len(item_shingles),
                len(item_shingles & doc_shingles),
                len(item_shingles & doc_shingles) / len(item_shingles),
            )
            for doc_id, doc_shingles in build_shingle_sets(ROWS)
            for item_id, item_shingles in shingled_items
            if item_shingles
            and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
        }
    )


def items(spark, rows=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_containment_matches_brute_force_for_all_item_sizes(spark, threshold):
    matches_df = ContainmentSearch(threshold=threshold).matches(
        make_documents_df(spark, ROWS), items(spark)
    )
    assert collect_sorted(matches_df) == compute_expected_overlaps(threshold)


def test_removes_only_contaminated_rows(spark, either_size):
    docs_df = make_documents_df(spark, ROWS)
    contaminated_ids = {doc_id for doc_id, *_ in compute_expected_overlaps(0.5)}
    clean_df = ContainmentSearch().without_matches(docs_df, items(spark))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        [EDGE_CASE_ROWS[3], *(row for row in ROWS if row[0] not in contaminated_ids)]
    )


def test_salts_skewed_text_and_item_keys(spark, no_broadcasts, small_keys_are_hot):
    item_text = generate_text(24, 24)
    rows = [
        (
            doc_id,
            (
                item_text
                if doc_id % 2
                else f"{generate_text(30, 100 + doc_id)} {item_text}"
            ),
        )
        for doc_id in range(60)
    ]
    matches_df = ContainmentSearch().matches(
        make_documents_df(spark, [*rows, (60, generate_text(50, 1))]),
        items(spark, [(7, item_text)]),
    )
    assert collect_sorted(matches_df) == [
        (doc_id, 7, 20, 20, 1.0) for doc_id in range(60)
    ]
    salted_keys = re.findall(
        r"hashpartitioning\((\w+)#\w+, _lane#", get_executed_plan(matches_df)
    )
    assert set(salted_keys) == {"text_hash", "item"}


def test_sketch_length_is_capped_for_large_items():
    lengths = [
        ContainmentSearch().partition(bits).sketch_length
        for bits in (1, 3, 4, 5, 6, 20)
    ]
    assert lengths == [2, 5, 9, 17, 25, 25]


@pytest.mark.parametrize(
    ("rows", "sought"),
    [([], BENCHMARK_ITEMS), (ROWS[:9], [])],
    ids=["no_documents", "no_items"],
)
def test_empty_input_returns_no_matches(spark, rows, sought):
    assert (
        ContainmentSearch()
        .matches(make_documents_df(spark, rows), items(spark, sought))
        .count()
        == 0
    )


def test_benchmark_leaks_match_reference_sql(spark, medium_feed):
    assert_matches_sql(
        queries.benchmark_leaks(spark, medium_feed),
        medium_feed,
        queries_sql.CONTAINED_ITEMS,
    )
