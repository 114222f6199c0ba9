"""Vectorised word tokenisation and shingling for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starsift.llm.kernels.ragged import (
    to_binary_rows,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

# The two sets of word separators. Non-ASCII bytes are always treated as part of a word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(0x80) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The flattened words of a batch of texts, with per-text offsets and per-word byte spans."""

    values: pa.Array
    offsets: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
        return vocab_hashes[encoded.indices.to_numpy()]


def split_words(texts: list[bytes], separators: bytes, lower: bool = True) -> Words:
    """Split texts on ``separators``, which must include a space. ``lower`` only affects A-Z."""
    joined = b" ".join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    is_word_byte = np.frombuffer(
        joined.translate(bytes(n not in separators for n in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    word_bytes = np.frombuffer(joined.translate(None, separators), np.uint8)
    first_bytes = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(
        to_binary_rows(word_bytes, lengths_to_offsets(lengths)),
        offsets,
        first_bytes,
        lengths,
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finaliser. Each seed gives an unrelated permutation of 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * int(_HASH_MULTIPLIER) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def shingle_sequences(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in order, and each text's offset into them.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    hashes = np.append(words.hashes(), np.zeros(size, np.uint64))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    is_short = (word_counts > 0) & (word_counts < size)
    short_starts = words.offsets[:-1][is_short]
    short_counts = word_counts[is_short]

    window_hashes = np.zeros(len(words.values), np.uint64)
    for position in range(size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[position : position + len(window_hashes)]
        overrun_starts = short_starts[short_counts <= position]
        window_hashes[overrun_starts] -= hashes[overrun_starts + position]
    return splitmix64(
        window_hashes[concat_ranges(words.offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_sequences``, but with each text's hashes deduplicated and sorted ascending."""
    hashes, offsets = shingle_sequences(words, size)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    unique_indices = run_offsets(offsets_to_row_indices(offsets), hashes)[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
