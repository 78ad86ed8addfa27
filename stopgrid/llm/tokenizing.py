"""Encode texts with a pretrained tokenizer, several times faster than calling it directly."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from stopgrid.llm.batches import lengths_to_offsets, pack, unpack
from stopgrid.llm.words import is_ascii_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 24 << 20

_WORDS_PER_CHUNK = 20_000
# UTF-8 lead bytes that cannot start whitespace. All non-ASCII whitespace starts with C2 or E1 to E3.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [
        0x21 <= byte <= 0x7E or (byte >= 0xC3 and not 0xE1 <= byte <= 0xE3)
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Tokenizer wrapper that caches token ids per word for byte-level tokenizers, which never merge across words.

    Other tokenizers encode whole texts. In both cases the ids match ``encode(text, add_special_tokens=False)``.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_words = _splits_between_words(tokenizer)
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        if not self._by_words:
            ids = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.array(
                [token_id for row in ids for token_id in row], TOKEN_ID_DTYPE
            ), lengths_to_offsets([len(row) for row in ids])
        data, text_offsets = unpack(texts)
        split_offsets = _word_bounds(data, text_offsets)
        words = pack(data, split_offsets).dictionary_encode()
        ids, word_offsets = unpack(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Frequent words are cached early, so evict the newer half when the cache is full.
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._words, self._ids = (
                array[: len(array) // 2] for array in (self._words, self._ids)
            )
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            self._tokenize(new_words[start : start + _WORDS_PER_CHUNK])
            for start in range(0, len(new_words), _WORDS_PER_CHUNK)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return pack(
            np.array(encoding.ids, TOKEN_ID_DTYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


def _splits_between_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    cross_word_tokens = [
        token
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.lstrip
        or token.rstrip
        or not token.content.startswith("<")
        or set(token.content) & set(" \t\r\n.,")
    ]
    return (
        is_plain_byte_level and tokenizer.normalizer is None and not cross_word_tokens
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    # The last whitespace before a word starts a pre-token, but only a space stays attached to the word. Added tokens,
    # which start with "<", are extracted first, so the whitespace before them is not split.
    whitespace_indices = np.flatnonzero(is_ascii_whitespace(data[:-1]))
    whitespace_indices = whitespace_indices[
        _IS_NON_SPACE_LEAD_BYTE[data[whitespace_indices + 1]]
        & (data[whitespace_indices + 1] != ord("<"))
    ]
    is_boundary[whitespace_indices] = is_boundary[
        whitespace_indices[data[whitespace_indices] != ord(" ")] + 1
    ] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_boundary)
