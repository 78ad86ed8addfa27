"""Remove boilerplate by deduplicating long lines that occur in many documents.

Lines are counted by their 128-bit hash. Repeated lines are indexed by a sharded minimal perfect hash whose
slots point into arrays of fingerprints, counts and the id of the document that retains each line. This takes
about 25 bytes per line regardless of its length. Documents probe these arrays, so lines are never joined or
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.batches import lengths_to_offsets, map_slices, segment_ids
from stopgrid.llm.columns import select_id_and_text
from stopgrid.llm.perfect_hash import PerfectHash
from stopgrid.llm.sharded_table import PendingLookup, ShardedTable
from stopgrid.sources.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINES_PER_SHARD = 250_000
_NO_ID = np.iinfo(np.int64).min


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    shard_lines: int = LINES_PER_SHARD,
) -> DataFrame:
    """Remove repeated lines, returning ``document``, ``n_lines`` and ``n_dropped`` for each row.

    ``document`` is a struct of the input columns with the deduplicated text. Texts are split on line feeds, and
    lines are compared ignoring ASCII case and surrounding ASCII whitespace. A line of at least ``min_chars`` code
    points that occurs in at least ``min_documents`` rows is retained only in those with the largest id. Duplicate
    rows are counted separately and produce the same output, and null ids sort lowest. A null or empty text counts
    as one empty line and is left unchanged. Long texts are processed in full.
    """
    index = index_repeated_lines(docs, min_chars, min_documents, shard_lines)
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    rows = docs.select(
        metadata, F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    schema = (
        rows.select("document", "text")
        .schema.toNullable()
        .add("n_lines", "long")
        .add("n_dropped", "long")
    )
    deduplicated = index.consult(rows, partial(_deduplicate_block, min_chars), schema)
    return deduplicated.withColumn(
        "document", F.col("document").withField("text", F.col("text"))
    ).drop("text")


def index_repeated_lines(
    docs: DataFrame, min_chars: int, min_documents: int, shard_lines: int
) -> ShardedTable:
    """Build a sharded index of the long lines that occur in at least ``min_documents`` rows."""
    line_keys = map_slices(
        select_id_and_text(docs),
        partial(_held_lines, min_chars),
        "hash long, fingerprint long, doc_id long",
    )
    line_counts = line_keys.groupBy("hash", "fingerprint").agg(
        F.count("*").alias("count"), F.max("doc_id").alias("keeper")
    )
    repeated_lines = materialize(line_counts.filter(F.col("count") >= min_documents))
    n_shards = repeated_lines.count() // shard_lines + 1
    shard_id = F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * n_shards, 32)
    return ShardedTable.build(
        LineShard, n_shards, repeated_lines.withColumn("shard", shard_id)
    )


@dataclass(frozen=True)
class LineShard:
    """Maps a line key to its document count and the id of the document that retains it. Missing keys have count 0."""

    KEY = np.dtype([("hash", ">u8"), ("fingerprint", ">u8")])
    ANSWER = np.dtype([("count", "<i8"), ("keeper", "<i8")])
    TOTALS = ()

    function: PerfectHash
    fingerprints: np.ndarray
    answers: np.ndarray

    @classmethod
    def of(cls, lines: pa.Table) -> LineShard:
        hashes, fingerprints = (
            lines[name].to_numpy().view(np.uint64) for name in cls.KEY.names
        )
        perfect_hash = PerfectHash.of(hashes, fingerprints)
        slot_order = np.argsort(perfect_hash.slots(hashes, fingerprints))
        values = np.empty(len(lines), cls.ANSWER)
        for name in cls.ANSWER.names:
            values[name] = lines[name].to_numpy()[slot_order]
        return cls(perfect_hash, fingerprints[slot_order], values)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        slots = self.function.slots(keys["hash"], keys["fingerprint"])
        results = self.answers[slots]
        results[self.fingerprints[slots] != keys["fingerprint"]] = 0
        return results


class _Lines:
    """A batch of documents split into lines, with distinct ``keys`` for lines of at least ``min_chars``."""

    def __init__(self, docs: pa.RecordBatch, min_chars: int) -> None:
        self.texts = docs["text"].cast(pa.large_binary()).to_pylist()
        self.split = [(text or b"").split(b"\n") for text in self.texts]
        self.bounds = lengths_to_offsets([len(lines) for lines in self.split])
        long_line_indices, digests = [], []
        for line_index, line in enumerate(
            line.strip() for lines in self.split for line in lines
        ):
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                long_line_indices.append(line_index)
                digests.append(xxhash.xxh3_128_digest(line.lower()))
        self.long = np.array(long_line_indices, np.int64)
        unique_digests, self.key_numbers = np.unique(
            np.array(digests, "S16"), return_inverse=True
        )
        self.keys = unique_digests.view(LineShard.KEY)
        self.rows = segment_ids(self.bounds)[self.long]
        self.doc_ids = docs["doc_id"].fill_null(_NO_ID).to_numpy()[self.rows]


def _held_lines(min_chars: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    lines = _Lines(docs, min_chars)
    _, first_indices = np.unique(
        lines.rows * len(lines.keys) + lines.key_numbers, return_index=True
    )
    keys = lines.keys[lines.key_numbers[first_indices]]
    key_columns = {name: keys[name].astype(np.int64) for name in keys.dtype.names}
    return pa.record_batch({**key_columns, "doc_id": lines.doc_ids[first_indices]})


def _deduplicate_block(min_chars: int, docs: pa.RecordBatch) -> PendingLookup:
    lines = _Lines(docs, min_chars)

    def drop_lines(results: np.ndarray) -> pa.RecordBatch:
        results = results[lines.key_numbers]
        is_duplicate = (results["count"] > 0) & (results["keeper"] != lines.doc_ids)
        keep_mask = np.ones(lines.bounds[-1], bool)
        keep_mask[lines.long[is_duplicate]] = False
        n_dropped = np.bincount(lines.rows[is_duplicate], minlength=len(docs))
        texts = [
            (
                b"\n".join(compress(doc_lines, keep_mask[start:stop]))
                if drop_count
                else text
            )
            for text, doc_lines, drop_count, (start, stop) in zip(
                lines.texts, lines.split, n_dropped, pairwise(lines.bounds)
            )
        ]
        text = pa.array(texts, pa.binary()).view(pa.string())
        counts = {"n_lines": np.diff(lines.bounds), "n_dropped": n_dropped}
        return pa.record_batch({"document": docs["document"], "text": text, **counts})

    return lines.keys, drop_lines
