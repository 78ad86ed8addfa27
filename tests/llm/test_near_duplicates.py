from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stopgrid.llm import linking, queries, queries_sql
from stopgrid.llm.minhash import SYMBOL, ShingleSets
from stopgrid.llm.near_duplicates import NearDuplicateDetector
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    ngrams,
    words,
)
from tests.support import assert_matches_sql, make_df, sort_rows, collect_sorted


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


def make_cluster_and_chain_rows() -> list[tuple[int, str]]:
    """Build variants of one text above and below the similarity threshold, plus a near-duplicate chain with dissimilar endpoints."""
    texts = [
        mutate_text(generate_text(200, 1), seed % 7, seed) for seed in range(150)
    ] + [generate_text(100, 2)]
    for seed in range(60):
        texts.append(mutate_text(texts[-1], 1, seed))
    texts += [
        f"{generate_text(60, 3)} {generate_text(25, seed)}" for seed in range(40)
    ] + ["Two words", "two\n\nWORDS ", "two"]
    return list(zip(random.Random(0).sample(range(900), len(texts)), texts))


def compute_expected_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    tokens_by_doc = {doc_id: words(ascii_lower(text)) for doc_id, text in rows}
    shingles = {
        doc_id: set(ngrams(tokens, min(shingle_size, len(tokens)) or 1))
        for doc_id, tokens in tokens_by_doc.items()
    }
    component_by_doc = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(
        (doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]), 2
    ):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        if 100 * intersection_size >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
        ):
            min_root, max_root = sorted(
                [component_by_doc[left_id], component_by_doc[right_id]]
            )
            component_by_doc = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_by_doc.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component_by_doc.items()
    )


def test_minhash_signatures_estimate_jaccard_similarity_with_independent_symbols():
    overlapping_ranges = range(90), range(10, 100)
    texts = [
        " ".join(f"{pair}_{word}" for word in word_range)
        for pair in range(500)
        for word_range in overlapping_ranges
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(120)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.2, rel=0.03)
    assert distances.var() == pytest.approx(120 * 0.2 * 0.8, rel=0.2)


@pytest.mark.parametrize(
    "search",
    [NearDuplicateDetector(), NearDuplicateDetector(3, 0.85, signature_length=101)],
    ids=str,
)
def test_signatures_within_hamming_radius_always_share_a_bucket(spark, search):
    rng = np.random.default_rng(0)
    length = search.signature_length
    mismatch_positions = [
        rng.choice(length, search.radius, replace=False) for _ in range(50)
    ]
    mismatch_positions += [
        (np.arange(search.radius) * length // search.radius + shift) % length
        for shift in range(length)
    ]
    signatures = [
        np.isin(np.arange(length), positions).astype(SYMBOL).tobytes()
        for positions in [[], *mismatch_positions]
    ]
    buckets_df = search.buckets(
        make_df(spark, "id long, signature binary", enumerate(signatures))
    )
    candidates_df = (
        buckets_df.join(buckets_df.filter("id = 0"), "bucket", "left_semi")
        .select("id")
        .distinct()
    )
    assert candidates_df.count() == len(signatures)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    rows = [(count, " ".join(map(str, range(count)))) for count in (100, 85, 72)]
    components_df = NearDuplicateDetector(1, 0.85).components(
        make_documents_df(spark, rows)
    )
    assert collect_sorted(components_df) == [
        (72, 72, 72, True),
        (85, 85, 85, True),
        (100, 100, 85, False),
    ]


def test_clusters_exceeding_block_size_match_brute_force(
    spark, no_broadcasts, small_keys_are_hot, monkeypatch
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 200)
    rows = make_cluster_and_chain_rows() + EDGE_CASE_ROWS
    components_df = NearDuplicateDetector(block_size=16).components(
        make_documents_df(spark, rows)
    )
    assert collect_sorted(components_df) == compute_expected_clusters(rows, 5, 80)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        *make_cluster_and_chain_rows(),
        *EDGE_CASE_ROWS,
        (908, mutate_text(EDGE_CASE_ROWS[-1][1], 500, 1)),
    ]
    docs_df = make_documents_df(spark, rows)
    retained_ids = {
        doc_id
        for doc_id, *_, is_retained in compute_expected_clusters(rows, 5, 80)
        if is_retained
    }
    deduped_df = NearDuplicateDetector().without_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and 908 not in retained_ids
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_rows(
        {row for row in rows if row[0] in retained_ids}
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().components(make_documents_df(spark, [])).count() == 0


def test_near_duplicates_match_reference_sql(spark, medium_feed):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_feed),
        medium_feed,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
    )
