"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import os
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import batched, chain, pairwise, product
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.kernels.ragged import (
    to_binary_rows,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

# Size limit, in bytes, for the words and token ids that an encoder caches between calls.
MEMO_BYTES = 56 * 1024 * 1024

_WORDS_PER_CALL = 128

# Every sequence of four of these is pre-tokenized whole and split, to find the safe separators.
_PROBE_PARTS = ("a", "É", "7", ".", ",", "'s", " ", "\n")

_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])


class _SentinelToken(NamedTuple):
    """A single-token word that marks the end of the preceding word's token ids."""

    id: int
    word: bytes


def _find_split_points(text: bytes, separators: bytes) -> np.ndarray:
    """Return the offsets of whitespace after non-whitespace, and of punctuation after a word."""
    data = np.frombuffer(text, np.uint8)
    separator_mask = text.translate(bytes(code in separators for code in range(256)))
    positions = np.flatnonzero(np.frombuffer(separator_mask, bool))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace begins with one of the bytes C2, E1, E2 or E3.
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return positions[
        np.where(data[positions] <= 0x20, after_non_space, _IS_ALPHANUMERIC[prev1])
    ]


def _tokenizer_splits_at_separators(tokenizer: Tokenizer, separators: bytes) -> bool:
    """Check whether every split point for ``separators`` is also a tokenizer word boundary."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    for token in tokenizer.get_added_tokens_decoder().values():
        if token.rstrip or len(_find_split_points(token.content.encode(), separators)):
            return False
    probe = "".join(chain.from_iterable(product(_PROBE_PARTS, repeat=4))).encode()
    bounds = pairwise([0, *_find_split_points(probe, separators), len(probe)])
    words = chain.from_iterable(
        pre_tokenize(probe[start:stop].decode()) for start, stop in bounds
    )
    return tokenizer.pre_tokenizer is not None and list(words) == pre_tokenize(
        probe.decode()
    )


class Encoder:
    """Computes ``Tokenizer.encode(text, add_special_tokens=False).ids`` several times faster.

    A subword tokenizer first splits text into words and never merges across them, so texts are
    split at those boundaries and token ids are cached per word. Uncached words are concatenated
    with a sentinel between them, which halves their encoding cost. If the tokenizer does not split
    at those boundaries, texts are encoded whole. Padding and truncation are always disabled.

    Special token strings in a text are encoded as special tokens unless ``special_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._definition = tokenizer_json
        self._special_as_text = special_as_text
        self._words = pa.chunked_array([], pa.binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int32)

    @property
    def id_count(self) -> int:
        """The largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer, built lazily so a process that only serializes the encoder skips it."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _separators(self) -> bytes:
        is_safe = partial(_tokenizer_splits_at_separators, self._tokenizer)
        return next(filter(is_safe, (b" \n.,", b" ")), b"")

    @cached_property
    def _marker(self) -> _SentinelToken:
        """The sentinel: the single-token, two-letter word with the highest id (the rarest)."""
        words = [f" {a}{b}".encode() for a, b in product(ascii_lowercase, repeat=2)]
        encoded = zip(self._ask_tokenizer(words), words, strict=True)
        candidates = (
            _SentinelToken(ids[0], word) for ids, word in encoded if len(ids) == 1
        )
        return max(candidates, default=_SentinelToken(-1, b""))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and each text's offsets."""
        data = b"".join(texts)
        text_bounds = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        is_boundary[_find_split_points(data, self._separators)] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = to_binary_rows(
            np.frombuffer(data, np.uint8), word_bounds
        ).dictionary_encode()
        cache_idx = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_idx]
        lengths = (self._offsets[cache_idx + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_bounds, text_bounds)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, caching any missing ones."""
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            keep_count = len(self._words) * 3 // 4
            self._words, self._offsets = (
                self._words[:keep_count],
                self._offsets[: keep_count + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]

        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        can_concat = self._can_be_strung(words.take(misses))
        for indices, encode in (
            (misses[can_concat], self._strung),
            (misses[~can_concat], self._one_by_one),
        ):
            cache_idx[indices] = len(self._words) + np.arange(len(indices))
            self._learn(words.take(indices), encode)
        return cache_idx

    def _learn(self, words: pa.Array, encode: Callable) -> None:
        encoded = list(
            map(encode, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL))
        )
        lengths = np.concatenate(
            [self._offsets[-1:], *(lengths for _, lengths in encoded)]
        )
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._offsets = np.concatenate(
            [self._offsets[:-1], np.cumsum(lengths, dtype=np.int32)]
        )

    def _can_be_strung(self, words: pa.Array) -> np.ndarray:
        """Check whether each word starts and ends at a split point when put between sentinels."""
        sentinel = self._marker.word
        lengths = pc.binary_length(words).to_numpy()
        text = sentinel.join([b"", *words.to_numpy(zero_copy_only=False), b""])
        is_split_point = np.zeros(len(text) + 1, bool)
        is_split_point[_find_split_points(text, self._separators)] = True
        ends = np.cumsum(lengths + len(sentinel))
        return is_split_point[ends - lengths] & is_split_point[ends]

    def _strung(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined by the sentinel; fall back to ``_one_by_one`` if any contains it."""
        ids = np.array(
            self._ask_tokenizer([self._marker.word.join([*words, b""])])[0], np.int64
        )
        sentinel_pos = np.flatnonzero(ids == self._marker.id)
        if len(sentinel_pos) != len(words):
            return self._one_by_one(words)
        return (
            np.delete(ids, sentinel_pos).astype(ID_TYPE),
            np.diff(sentinel_pos, prepend=-1) - 1,
        )

    def _one_by_one(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word separately, returning the concatenated ids and per-word token counts."""
        rows = self._ask_tokenizer(words)
        return np.fromiter(chain.from_iterable(rows), ID_TYPE), np.fromiter(
            map(len, rows), int
        )

    def _ask_tokenizer(self, texts: Sequence[bytes]) -> list[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        decoded = [str(text, "utf-8", "replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
