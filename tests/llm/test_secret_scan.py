"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from stopgrid.llm import queries
from stopgrid.llm.secret_scan import (
    COMMON_IDENTIFIERS,
    MIN_NOVELTY,
    NoveltyScorer,
    redact_secrets,
    scan_for_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import sort_rows, collect_dict, collect_sorted

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def compute_expected_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_string(
    length: int, seed: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_known_secret_formats_match_brute_force_on_edge_cases(spark):
    texts = [
        f"😀é API_KEY' : \"{'a1' * 12}\" passwd=12345 secret=token=abcdef",
        f"token=token = abcdefg toKen=abcdefg token\t=abcdefg {'f' * 23} {'F' * 30}",
        f"AKIA{'X' * 15} xAKIA{'X' * 16}y AKIAAKIA{'7' * 30}",
        f"{generate_text(50_000, 1)} Password={generate_random_string(20, 1)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_sorted(
        scan_for_secrets(make_documents_df(spark, rows)), "doc_id", "spans"
    )
    assert actual == sort_rows(
        (doc_id, compute_expected_spans(text)) for doc_id, text in rows
    )


def test_novelty_separates_random_strings_from_identifiers_across_alphabets():
    scorer = NoveltyScorer(COMMON_IDENTIFIERS)
    context = generate_text(100, 1)
    for alphabet in (
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase,
        "0123456789ABCDEF",
    ):
        novelty_scores = [
            scorer.novelty(
                generate_random_string(16 + seed % 30, seed, alphabet), context[:seed]
            )
            for seed in range(0, 600, 3)
        ]
        assert np.mean(np.array(novelty_scores) >= MIN_NOVELTY) > 0.98
    identifiers = [
        "_".join(random.Random(seed).sample(COMMON_IDENTIFIERS, 4)).upper()
        for seed in range(200)
    ]
    assert (
        np.mean(
            [
                scorer.novelty(identifier, context) < MIN_NOVELTY
                for identifier in [*identifiers, "x" * 32, "abc" * 9]
            ]
        )
        > 0.95
    )


def test_novelty_scan_redacts_only_high_entropy_values_in_sensitive_contexts(spark):
    secret = generate_random_string(28, 7)
    templates = [
        "auth_key = '{0}'",
        "Authorization: Bearer {0}",
        "db://admin:{0}@host",
        "pwd={0}\npwd={0}",
    ]
    benign_texts = [
        f"checksum = {secret}",
        "auth_key = default_configuration_provider",
        "def frobnicateZyzzyvaQuux(): pass\nsession = FROBNICATE_ZYZZYVA_QUUX",
        f"private_key: {'x' * 40}",
    ]
    texts = [*(template.format(secret) for template in templates), *benign_texts]
    scanned_df = scan_for_secrets(make_documents_df(spark, enumerate(texts)))
    redacted = collect_dict(
        scanned_df.withColumn("text", redact_secrets(F.col("text"), F.col("spans"))),
        "doc_id",
        "text",
    )
    assert redacted == dict(
        enumerate(
            [*(template.format("*" * 28) for template in templates), *benign_texts]
        )
    )


def test_identifier_used_in_other_documents_is_not_flagged(spark):
    candidate_row = (0, "credential = zyzzyvaquuxFrobnicatorWhatsit")
    context_row = (
        1,
        f"import zyzzyvaquux, frobnicator, whatsit\nsalt = {generate_random_string(20, 1)}",
    )
    for rows, expected_kinds in (
        ([candidate_row], ["novel"]),
        ([candidate_row, context_row], []),
    ):
        assert (
            collect_dict(
                scan_for_secrets(make_documents_df(spark, rows)), "doc_id", "spans.kind"
            )[0]
            == expected_kinds
        )


def test_empty_input_returns_no_secrets(spark):
    assert scan_for_secrets(make_documents_df(spark, [])).count() == 0


def test_assignment_span_starts_at_keyword_and_value_is_not_also_reported_as_novel(
    spark, tmp_path
):
    texts = [
        "é token = 'abcdef'",
        f"secret={'a1' * 12}",
        f"api_key: {generate_random_string(28, 7)}",
        "password = 12345",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = ["assign:2:17", "assign:0:31,hex:7:31", "assign:0:37", ""]
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(serialized_spans)
    ]
    assert (
        collect_sorted(
            queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
        )
        == expected
    )


def test_corpus_digests_match_brute_force(spark, medium_feed):
    expected = []
    for doc_id, text in read_sample_rows(medium_feed):
        spans = compute_expected_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted(queries.secret_spans(spark, medium_feed)) == sort_rows(
        expected
    )
