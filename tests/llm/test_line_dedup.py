from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from stopgrid.llm import queries, queries_sql
from stopgrid.llm.line_dedup import drop_repeated_lines
from stopgrid.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted

RESULT_COLUMNS = ("document.doc_id", "document.text", "n_lines", "n_dropped")


def compute_expected_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(-np.inf if doc_id is None else doc_id)
    max_doc_id_by_line = {
        line_key: max(doc_ids)
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= 40 and len(doc_ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("count", [1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(count):
    high, low, unknown_high = np.random.default_rng(count).integers(
        0, 2**64, (3, count), np.uint64
    )
    high[: count // 2] = 7
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert perfect_hash.slots(unknown_high, low).max() < count
    assert perfect_hash.bits.nbytes * 8 <= 4 * count + 256


def test_dedup_requires_at_least_forty_code_points_and_five_documents(spark):
    long_line = "é" * 38 + "Ab"
    short_line = "ü" * 39
    rare_line = "x" * 40
    rows = [
        (doc_id, f"{long_line}\n{short_line}\n{rare_line}") for doc_id in range(1, 4)
    ]
    rows += [
        (4, f"\t{long_line[:-2]}aB\r\n{short_line}\n{rare_line}\n{rare_line}"),
        (5, f"{long_line}\n{short_line}\n{long_line}"),
        (0, long_line.upper()),
    ]
    assert collect_sorted(
        drop_repeated_lines(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == [
        (0, long_line.upper(), 1, 0),
        *((doc_id, f"{short_line}\n{rare_line}", 3, 1) for doc_id in range(1, 4)),
        (4, f"{short_line}\n{rare_line}\n{rare_line}", 4, 1),
        (5, rows[4][1], 3, 0),
    ]


def test_sharded_dedup_with_edge_cases_matches_brute_force(spark, either_size):
    rng = random.Random(1)
    lines = [generate_text(3 + seed % 9, seed) for seed in range(150)]
    rows = [
        (doc_id, "\n".join([lines[8], *rng.choices(lines, k=rng.randrange(8)), ""]))
        for doc_id in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (None, lines[8]), rows[-1]]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, rows).repartition(3), shard_lines=2
    )
    assert collect_sorted(deduped_df, *RESULT_COLUMNS) == compute_expected_dedup(rows)
    assert deduped_df.first().document[2:] == tuple(CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:3]], ids=["no_rows", "no_long_lines"]
)
def test_empty_index_drops_no_lines(spark, either_size, rows):
    assert collect_sorted(
        drop_repeated_lines(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == compute_expected_dedup(rows)


def test_line_dedup_matches_reference_sql(spark, medium_feed):
    assert_matches_sql(
        queries.line_dedup(spark, medium_feed),
        medium_feed,
        queries_sql.DEDUPLICATED_LINES,
    )
