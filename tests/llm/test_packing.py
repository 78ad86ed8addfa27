from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopgrid.llm import queries
from stopgrid.llm.packing import (
    assign_pieces_to_sequences,
    pack_documents,
    assemble_sequences,
)
from stopgrid.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted

FRAGMENTS = [
    *" \n\r\t\x0b\x0c\x1c\x85\xa0 　\x00.,'<1aZé中😀",
    "'s",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]


def load(filename: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load()


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids, offsets = Encoder(tokenizer).encode(pa.array(texts, pa.string()))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:])[:-1]
    ] == [encode_text(tokenizer, text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = load("word_bpe_49k.json")
    text = "It's  A\n\ntest."
    assert Encoder(word_tokenizer).encode(pa.array([text, None]))[
        0
    ].tolist() == encode_text(word_tokenizer, text)


def test_assigns_piece_to_lowest_cost_sequence_and_splits_only_when_none_fits():
    # After packing [6] and [4, 3], the second sequence has more tokens but a lower quadratic cost: 16 + 9 vs. 36.
    assert [
        sequence_id
        for *_, sequence_id, _ in assign_pieces_to_sequences(
            [6, 4, 3, 2, 2], capacity=10, break_even=0
        )
    ] == [0, 1, 1, 1, 0]
    assert assign_pieces_to_sequences([7, 7, 6], capacity=10, break_even=0)[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_balanced_packing_has_lower_max_cost_than_sequential_packing():
    lengths = [
        round(random.Random(seed).lognormvariate(4, 1)) % 600 + 1
        for seed in range(3000)
    ]
    _, _, piece_lengths, sequence_ids, _ = np.array(
        assign_pieces_to_sequences(lengths, 1024, 0)
    ).T
    sequential_costs = np.bincount(np.cumsum(lengths) // 1024, np.square(lengths))
    assert np.bincount(sequence_ids, piece_lengths**2).max() < sequential_costs.max()
    assert sequence_ids.max() == (sum(lengths) - 1) // 1024


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, small_keys_are_hot
):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(150)),
        *EDGE_CASE_ROWS,
        *[(500, "one of many")] * 80,
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), capacity=64, pool_bytes=100_000
    )
    pieces = packed_df.collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            piece.doc_id,
            piece.start + i,
            tokens_by_sequence[piece.sequence_id][piece.offset + i],
        )
        for piece in pieces
        for i in range(piece.length)
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode_text(tokenizer, text), 0])
    )
    assert (
        max(get_sequence_lengths(pieces)) == 64
        and sum(64 - length for length in get_sequence_lengths(pieces)) < 6 * 64
    )


def test_packing_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id % 9, doc_id)) for doc_id in range(200)]
    )
    assert collect_sorted(pack_documents(docs_df, capacity=32)) == collect_sorted(
        pack_documents(docs_df.repartition(3), capacity=32)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0


def test_packs_entire_corpus_with_less_than_one_sequence_of_padding(
    spark, small_feed, tokenizer
):
    tokens_by_doc = {
        doc_id: np.array([*encode_text(tokenizer, text), 0], "<u4")
        for doc_id, text in read_sample_rows(small_feed)
    }
    pieces = queries.packed_pieces(spark, small_feed).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
    assert sum(get_sequence_lengths(pieces)) == sum(map(len, tokens_by_doc.values()))
    assert (
        max(get_sequence_lengths(pieces))
        == 1024
        > sum(1024 - length for length in get_sequence_lengths(pieces))
    )
