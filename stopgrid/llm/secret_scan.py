"""Detect credentials in text using known patterns and a compression-based novelty score.

A value in a sensitive position, such as after ``auth_key =``, is either an identifier or a secret. Identifiers
reuse words from the surrounding code or the rest of the corpus, so a compressor primed with those encodes them
in few extra bytes. Secrets match nothing seen before and are nearly incompressible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.batches import map_batches, map_slices, slice_batches
from stopgrid.llm.columns import select_id_and_text

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose single capture group matches a secret. Captures shorter than ``min_length`` are ignored."""

    kind: str
    pattern: str
    min_length: int

    def find(self, text: str, whole_matches: bool = False) -> Iterator[Span]:
        matches = (
            match
            for match in re.finditer(self.pattern, text, re.ASCII)
            if len(match[1]) >= self.min_length
        )
        return (
            (self.kind, *match.span(0 if whole_matches else 1)) for match in matches
        )


_VALUE = r"([A-Za-z0-9+/_.=-]+)"
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?{_VALUE}""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Identifier keywords that indicate a sensitive value, and Authorization header schemes.
_SENSITIVE_KEYWORDS = (
    "auth|cookie|credential|key|pass|private|pwd|salt|secret|session|signature|token"
)
_AUTH_SCHEME = r"\b(?:basic|bearer) +"
_SENSITIVE_NAME_PREFIX = rf"""(?:{_SENSITIVE_KEYWORDS})[\w.-]{{0,40}}["'\]]{{0,2}}(?:[ \t]*(?::=|=>|[:=])[ \t]*["']?|[(,]? ?["'])"""
_URL_PASSWORD_PREFIX = r"://[\w.%-]{1,64}:"
CANDIDATE_PATTERN = SecretPattern(
    "novel",
    rf"(?i:{_SENSITIVE_NAME_PREFIX}(?:{_AUTH_SCHEME})?|{_AUTH_SCHEME}|{_URL_PASSWORD_PREFIX}){_VALUE}",
    16,
)

# Words commonly used in identifiers and placeholders in source code.
COMMON_IDENTIFIERS = """
    access account address admin application attribute authentication authorization backend bucket buffer cache
    callback certificate change client config configuration connection consumer container content context
    credentials current database default description development directory encryption endpoint environment example
    expiration factory field file function generate handler header here identifier insert instance internal length
    local manager message method name number object options parameter password path placeholder prefix primary
    private process production project properties provider public refresh replace repository request resource
    response secret security server service session settings signature storage string system temporary test
    timeout token update user username validate value variable version your
""".split()

MIN_NOVELTY = 0.88
CONTEXT_CHARS = 512
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_NAME_PART = r"[A-Z]?[a-z]{3,23}|[A-Z]{4,24}"
_SEPARATORS = b"_.-/"


def scan_for_secrets(
    docs: DataFrame,
    min_novelty: float = MIN_NOVELTY,
    dictionary_words: int = 4096,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``spans``: the ``kind``, ``start`` and ``end`` of its secrets.

    Offsets are zero-based code points, with ``end`` exclusive. Spans are sorted by start, then by kind in
    ``KNOWN_PATTERNS`` order; spans of different kinds may overlap. A candidate not matched by a known pattern is
    reported as ``novel`` if it scores at least ``min_novelty``. Texts are scanned in full regardless of length,
    null and empty texts have no spans, and null or duplicate ids pass through.

    By default a span covers only the secret. With ``whole_matches``, known-pattern spans cover the full regex
    match, so an assignment's span starts at its keyword.
    """
    texts = select_id_and_text(docs)
    identifiers = [*corpus_identifiers(texts, dictionary_words), *COMMON_IDENTIFIERS]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NoveltyScorer(identifiers)
        for batch in slice_batches(batches):
            spans = _find_secret_spans(
                batch["text"], scorer, min_novelty, whole_matches
            )
            yield batch.append_column("spans", pa.array(spans, _SPANS_TYPE))

    return map_batches(
        texts,
        scan_batches,
        "doc_id long, text string, spans array<struct<kind string, start long, end long>>",
    )


def redact_secrets(text: Column, spans: Column, mask: str = "*") -> Column:
    """Replace every character covered by ``spans`` with ``mask``, which must be a single character."""

    def mask_span(acc: Column, span: Column) -> Column:
        length = (span["end"] - span["start"]).cast("int")
        return F.overlay(
            acc, F.repeat(F.lit(mask), length), (span["start"] + 1).cast("int"), length
        )

    return F.aggregate(spans, text, mask_span)


def corpus_identifiers(texts: DataFrame, count: int) -> list[str]:
    """Return the top ``count`` identifier parts found near candidates, ranked by document frequency.

    The most frequent come last, where dictionary matches are cheapest to encode. Candidates themselves are
    excluded so that a widely copied secret does not end up in the dictionary.
    """
    part_counts = (
        map_slices(texts.select("text"), _extract_context_name_parts, "part string")
        .groupBy("part")
        .count()
    )
    return [
        row.part
        for row in reversed(
            part_counts.orderBy(F.desc("count"), "part").limit(count).collect()
        )
    ]


class NoveltyScorer:
    """Scores novelty using a Zstandard compressor primed with a dictionary of identifiers."""

    def __init__(self, identifiers: Sequence[str]) -> None:
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(identifiers).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        # Unlike the optimal parser, the lazy one takes every short match, which separates identifiers from secrets.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            19,
            source_size=2 * CONTEXT_CHARS,
            dict_size=len(dictionary),
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=4,
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def novelty(self, value: str, context: str) -> float:
        """Return the compressed bytes that ``value`` adds to ``context``, relative to those it adds when reversed.

        The reversed value has the same characters but no known words, so a random value scores about 1 in any
        alphabet. Case and separators are ignored because they vary between spellings of the same identifier.
        """
        context_bytes = _normalise_text(context)
        value_bytes = _normalise_text(value)
        base_size, forward_size, reversed_size = (
            self._size(context_bytes + suffix)
            for suffix in (b"", value_bytes, value_bytes[::-1])
        )
        # Floor the denominator at four bits per character for values that compress well both ways, such as "xxxx".
        return (forward_size - base_size) / max(
            reversed_size - base_size, len(value) / 2
        )

    def _size(self, content: bytes) -> int:
        # Zero padding stops short inputs from being stored uncompressed. Its length keeps the header size constant.
        return len(self._compressor.compress(content + bytes(256)))


def _normalise_text(text: str) -> bytes:
    return text.encode().lower().translate(None, _SEPARATORS)


def _iter_matches(
    texts: pa.Array, secret_pattern: SecretPattern
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, spans) for each matching text, prefiltering with Arrow's linear-time regex engine."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, secret_pattern.pattern)
    ).to_pylist():
        text = texts[row].as_py()
        yield row, text, list(secret_pattern.find(text))


def _iter_contexts(text: str, candidates: list[Span]) -> Iterator[str]:
    """Yield the text surrounding each candidate, with all candidates removed."""
    bounds = [
        0,
        *(bound for _, start, end in candidates for bound in (start, end)),
        len(text),
    ]
    segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    remaining_text, offset = "".join(segments), 0
    for segment in segments[:-1]:
        offset += len(segment)
        yield remaining_text[max(0, offset - CONTEXT_CHARS) : offset + CONTEXT_CHARS]


def _extract_context_name_parts(docs: pa.RecordBatch) -> pa.RecordBatch:
    parts: list[str] = []
    for _, text, candidates in _iter_matches(docs["text"], CANDIDATE_PATTERN):
        parts += {
            part.lower()
            for context in _iter_contexts(text, candidates)
            for part in re.findall(_NAME_PART, context)
        }
    return pa.record_batch({"part": pa.array(parts, pa.string())})


def _find_secret_spans(
    texts: pa.Array, scorer: NoveltyScorer, min_novelty: float, whole_matches: bool
) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    known_matches: set[tuple[int, int, int]] = set()
    for pattern in KNOWN_PATTERNS:
        for row, text, row_spans in _iter_matches(texts, pattern):
            known_matches.update((row, start, end) for _, start, end in row_spans)
            spans[row] += (
                pattern.find(text, whole_matches) if whole_matches else row_spans
            )
    for row, text, candidates in _iter_matches(texts, CANDIDATE_PATTERN):
        for (kind, start, end), context in zip(
            candidates, _iter_contexts(text, candidates)
        ):
            if (row, start, end) not in known_matches and scorer.novelty(
                text[start:end], context
            ) >= min_novelty:
                spans[row].append((kind, start, end))
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]
