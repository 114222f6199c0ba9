"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per text.

Every word has a fixed, sparse index vector with a few +1 and -1 entries. Its context vector is the
sum of its neighbours' index vectors across the corpus, so words used in similar contexts get
similar vectors. Words are hashed into a fixed number of buckets, so no vocabulary needs pruning.
"""

import string

import numpy as np

from starsift.llm.kernels.ragged import lengths_to_offsets, offsets_to_row_indices
from starsift.llm.kernels.words import WHITE_SPACE, Words, splitmix64, split_words

WORD_HASH_BUCKETS = 2**15
DIMENSIONS = 32
FEATURE_COUNT = 2 * DIMENSIONS + 5

_NONZEROS = 4

# Means are smoothed with this many extra zero vectors so that very short texts are not outliers.
_PRIOR_WORDS = 16

# Maps letters and digits to their character class. Other ASCII characters are unchanged.
_BYTE_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
)


def _index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimension and sign of each non-zero entry in every bucket's index vector."""
    buckets = np.arange(WORD_HASH_BUCKETS, dtype=np.uint64)
    width = DIMENSIONS // _NONZEROS
    hashes = np.stack(
        [splitmix64(buckets, entry).view(np.int64) for entry in range(_NONZEROS)]
    )
    dimensions = hashes % width + width * np.arange(_NONZEROS)[:, None]
    return dimensions.astype(np.int32), np.where(hashes < 0, -1, 1)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (WORD_HASH_BUCKETS - 1)


def _word_shape_buckets(words: Words) -> np.ndarray:
    """Hash each word's shape (the classes of its first byte and last two bytes) to a bucket."""
    byte_classes = np.frombuffer(
        words.values.buffers()[2].to_pybytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    offsets = lengths_to_offsets(words.lengths)
    first, last = offsets[:-1], offsets[1:] - 1
    key = np.zeros(len(first), np.uint64)
    for position in (first, np.maximum(first, last - 1), last):
        key = key << np.uint64(8) | byte_classes[position]
    return _hash_to_bucket(splitmix64(key))


class ContextSums:
    """Accumulates context vectors as integers so that sums merge exactly across tasks."""

    def __init__(self):
        self.sums = np.zeros((WORD_HASH_BUCKETS, DIMENSIONS), np.int64)
        self._dimensions, self._signs = _index_entries()

    def add(self, texts: list[bytes]) -> None:
        """Add the index vectors of each word's immediate neighbours to its context vector."""
        words = split_words(texts, WHITE_SPACE, lower=False)
        buckets = _hash_to_bucket(words.hashes())
        text_idx = offsets_to_row_indices(words.offsets)
        same_text = text_idx[1:] == text_idx[:-1]
        left = buckets[:-1][same_text]
        right = buckets[1:][same_text]
        for word, neighbour in ((left, right), (right, left)):
            row_offset = word * DIMENSIONS
            for dimensions, signs in zip(self._dimensions, self._signs, strict=True):
                np.add.at(
                    self.sums.ravel(),
                    row_offset + dimensions[neighbour],
                    signs[neighbour],
                )


class WordVectors:
    """L2-normalized index and context vectors, stored in dimension-major order."""

    def __init__(self, context_sums: np.ndarray):
        norms = np.linalg.norm(context_sums, axis=1).clip(1)
        self._contexts = np.ascontiguousarray(context_sums.T / norms, np.float32)
        dimensions, signs = _index_entries()
        self._indexes = np.zeros_like(self._contexts)
        self._indexes[dimensions, np.arange(WORD_HASH_BUCKETS)] = signs / np.sqrt(
            _NONZEROS
        )

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Pool each text's words into ``FEATURE_COUNT`` features. Texts without words get zeros.

        The features are the mean context vector; the mean index vector of the word shapes; the
        norms of these two and of the mean word index vector, which grow as a text gets repetitive;
        the mean similarity of adjacent words; and the log word count.
        """
        words = split_words(texts, WHITE_SPACE, lower=False)
        buckets = _hash_to_bucket(words.hashes())
        shape_buckets = _word_shape_buckets(words)
        counts = np.diff(words.offsets)
        features = np.zeros((len(texts), FEATURE_COUNT), np.float32)
        if not len(buckets):
            return features
        starts = words.offsets[:-1][counts > 0]
        nonzero_counts = counts[counts > 0]

        def mean_pool(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts) / (nonzero_counts + _PRIOR_WORDS)

        context_mean = [
            mean_pool(dimension.take(buckets)) for dimension in self._contexts
        ]
        shape_mean = [
            mean_pool(dimension.take(shape_buckets)) for dimension in self._indexes
        ]
        index_mean = []
        similarity = np.zeros(len(buckets), np.float32)
        for dimension in self._indexes:
            values = dimension.take(buckets)
            index_mean.append(mean_pool(values))
            similarity[1:] += values[1:] * values[:-1]
        similarity[starts] = 0
        norms = [
            np.sqrt(sum(x**2 for x in vector))
            for vector in (context_mean, shape_mean, index_mean)
        ]
        columns = [
            *context_mean,
            *shape_mean,
            *norms,
            mean_pool(similarity),
            np.log1p(nonzero_counts) / 10,
        ]
        features[counts > 0] = np.column_stack(columns)
        return features
