"""Pack tokenized documents into fixed-length training sequences with balanced compute cost.

Attention cost is quadratic in document length, so sequences of equal length can differ widely in cost, and the
most expensive one delays the whole training step. Pieces are therefore assigned longest first to the lowest-cost
sequence with enough capacity. They are hash-partitioned into bounded-size pools that are packed independently.
"""

from __future__ import annotations

import heapq
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.batches import (
    lengths_to_offsets,
    map_batches,
    segment_ids,
    pack,
    segment_positions,
    slice_batches,
    unpack,
)
from stopgrid.llm.columns import select_id_and_text, text_or_empty
from stopgrid.llm.tokenizing import TOKEN_ID_DTYPE, encoder_for
from stopgrid.operators.keyed import detect_hot_keys, null_safe_isin

POOL_BYTES = 8 << 20
# The length at which attention costs as much as all linear layers: about six times the model's hidden size.
BREAK_EVEN_TOKENS = 4096

_ROW_BYTES = 100
_ENCODE_BATCH_BYTES = 4 << 20
_PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PACKED_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    break_even: int = BREAK_EVEN_TOKENS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a training sequence.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. ``ids`` holds the piece's token ids as little-endian 32-bit integers.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. A long document is
    split into full sequences and one shorter remainder. Rows with null or duplicate ids are packed too. Length
    ties are broken by document id, and cost ties by sequence number. Each pool of about ``pool_bytes`` of text has
    less than one sequence of padding. ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    texts = select_id_and_text(docs)
    tokenize = partial(_tokenize_and_split, definition, capacity, end_id)
    pieces = map_batches(
        texts,
        lambda batches: map(tokenize, slice_batches(batches, _ENCODE_BATCH_BYTES)),
        _PIECES_SCHEMA,
    )

    num_pools = (
        texts.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    ) // pool_bytes + 1
    hot_keys = detect_hot_keys(texts.select(F.col("doc_id").cast("string")), "doc_id")[
        "doc_id"
    ]
    salt = F.when(
        null_safe_isin("doc_id", [key and int(key) for key in hot_keys]),
        F.monotonically_increasing_id(),
    )
    hash_cols = (
        ["doc_id", "start", "ids", salt] if hot_keys else ["doc_id", "start", "ids"]
    )
    grouped = pieces.withColumn(
        "pool", F.pmod(F.xxhash64(*hash_cols), F.lit(num_pools))
    ).groupBy("pool")
    return grouped.applyInArrow(
        lambda pool: _pack_pool(pool, num_pools, capacity, break_even),
        _PACKED_PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, break_even: int = BREAK_EVEN_TOKENS
) -> DataFrame:
    """Return each sequence's unpadded ``ids``, its piece ``lengths`` for the attention mask, and its ``cost``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    length = F.col("length")
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum(length + length * length / break_even).alias("cost"),
    )


def assign_pieces_to_sequences(
    lengths: list[int], capacity: int, break_even: int
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack pieces into the minimum number of sequences.

    Returns (piece, offset in piece, length, sequence, offset in sequence) for each assigned part. A piece is split
    only if it fits in no sequence: it fills the one with the most free space, and the remainder is requeued.
    A piece of ``n`` tokens costs ``n + n * n / break_even``, scaled here by ``break_even`` to stay an integer.
    """
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence that fits one piece fits every later one until its next assignment.
    cost_heap: list[tuple[int, int, int]] = []
    usage_heap = [(0, 0, sequence) for sequence in range(-(-sum(lengths) // capacity))]
    assignments = []
    while pending:
        neg_length, piece, piece_offset = heapq.heappop(pending)
        length = -neg_length
        while usage_heap and (usage_heap[0][0] + length <= capacity or not cost_heap):
            used, cost, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (cost, sequence, used))
        cost, sequence, used = heapq.heappop(cost_heap)
        part_length = min(length, capacity - used)
        assignments.append((piece, piece_offset, part_length, sequence, used))
        if part_length < length:
            heapq.heappush(
                pending, (part_length - length, piece, piece_offset + part_length)
            )
        if used + part_length < capacity:
            heapq.heappush(
                usage_heap,
                (
                    used + part_length,
                    cost + part_length * (break_even + part_length),
                    sequence,
                ),
            )
    return assignments


def _tokenize_and_split(
    definition: Broadcast[str], capacity: int, end_id: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = encoder_for(definition.value).encode(docs["text"])
    ids = np.insert(ids, bounds[1:], end_id)
    bounds = bounds + np.arange(len(bounds))
    doc_tokens = np.diff(bounds)
    piece_bounds = lengths_to_offsets(-(-doc_tokens // capacity))
    rows = segment_ids(piece_bounds)
    starts = segment_positions(piece_bounds) * capacity
    packed_ids = pack(ids, np.append(bounds[rows] + starts, len(ids)))
    doc_ids = docs["doc_id"].take(rows)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "doc_tokens": doc_tokens[rows],
            "ids": packed_ids,
        }
    )


def _pack_pool(
    pool: pa.Table, num_pools: int, capacity: int, break_even: int
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids, bounds = unpack(pool["ids"], TOKEN_ID_DTYPE)
    assignments = sorted(
        assign_pieces_to_sequences(np.diff(bounds).tolist(), capacity, break_even)
    )
    piece, piece_offset, length, sequence, sequence_offset = np.array(assignments).T
    columns = {
        "doc_id": pool["doc_id"].take(piece),
        "start": pool["start"].to_numpy()[piece] + piece_offset,
        "length": length,
        "ids": pack(ids, lengths_to_offsets(length)),
        "doc_tokens": pool["doc_tokens"].take(piece),
        "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
        "offset": sequence_offset,
    }
    return pa.table(columns)
