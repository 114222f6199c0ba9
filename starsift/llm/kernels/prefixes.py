"""Frequency-ordered shingle sets for prefix filtering, computed per sheet (batch of documents).

Counting shingles with one row each would shuffle several times the corpus size. Instead, each
sheet emits one packed row per hash bucket, at six bytes per shingle, and receives one byte per
shingle in return. To do so, each shingle is reduced to a token: its bucket plus 32 more hash bits.
Token collisions can only add candidates, so no matching pair is lost.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from starsift.llm.kernels.ragged import (
    to_binary_rows,
    from_binary_rows,
    to_list_rows,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from starsift.llm.kernels.words import WHITE_SPACE, shingle_sets, split_words

SKETCH_WORDS = 8

_KEY_BITS = np.uint64(32)


def _shingle_sheet(
    docs: pa.Table, shingle_words: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    words = split_words(docs["text"].to_pylist(), WHITE_SPACE)
    hashes, offsets = shingle_sets(words, shingle_words)
    tokens = (hashes >> _KEY_BITS) % np.uint64(
        num_buckets
    ) << _KEY_BITS | hashes.astype(np.uint32)
    return hashes, tokens.view(np.int64), offsets


def count_tokens(docs: pa.Table, shingle_words: int, num_buckets: int) -> pa.Table:
    """Return one row per bucket with the sheet's sorted distinct tokens and their counts."""
    _, tokens, _ = _shingle_sheet(docs, shingle_words, num_buckets)
    tokens.sort()
    runs = run_offsets(tokens)
    distinct = tokens[runs[:-1]]
    counts = np.diff(runs).clip(max=2**16 - 1)
    bucket_offsets = run_offsets(distinct >> 32)
    return pa.table(
        {
            "sheet": pa.repeat(docs["sheet"][0], len(bucket_offsets) - 1),
            "bucket": distinct[bucket_offsets[:-1]] >> 32,
            "keys": to_binary_rows(distinct.astype(np.uint32), bucket_offsets),
            "counts": to_binary_rows(counts.astype(np.uint16), bucket_offsets),
        }
    )


def grade_tokens(bucket: pa.Table) -> pa.Table:
    """Return log-scaled corpus frequencies (grades) for the tokens in each ``count_tokens`` row.

    Grade 0 means that a token occurs only once in the whole corpus.
    """
    keys, offsets = from_binary_rows(bucket["keys"], np.uint32)
    counts, _ = from_binary_rows(bucket["counts"], np.uint16)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.float32)
    grades = np.empty(len(keys), np.uint8)
    grades[order] = np.repeat((2 * np.log2(totals)).astype(np.uint8), np.diff(runs))
    return bucket.select(["sheet", "bucket"]).append_column(
        "grades", to_binary_rows(grades, offsets)
    )


def profile_sets(
    docs: pa.Table,
    token_grades: pa.Table,
    shingle_words: int,
    num_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    """Build the similarity join input for each shingle set in a sheet.

    When sorted by grade and token, two sets whose similarity reaches ``threshold_pct`` share a
    token within the first ``size - ceil(size * threshold_pct / 100) + 1`` of each. Shingles unique
    to one set sort first and cannot match, so only their count is stored, in ``blanks``; ``prefix``
    lists the remaining prefix tokens. ``shared`` holds all non-unique shingles, and ``sketch`` is
    a bitmap with one bit flipped for each of them.
    """
    docs = docs.sort_by("digest")
    hashes, tokens, offsets = _shingle_sheet(docs, shingle_words, num_buckets)
    grade_lookup, _ = from_binary_rows(
        token_grades.sort_by("bucket")["grades"], np.uint8
    )
    grades = grade_lookup[np.unique(tokens, return_inverse=True)[1]]
    set_idx = offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    singleton_counts = np.bincount(set_idx[grades == 0], minlength=len(sizes))
    prefix_lengths = (
        np.minimum(sizes, sizes + 1 + sizes * threshold_pct // -100) - singleton_counts
    ).clip(0)

    shared_idx = np.flatnonzero((grades > 0) & (prefix_lengths > 0)[set_idx])
    shared_idx = shared_idx[
        np.lexsort((tokens[shared_idx], grades[shared_idx], set_idx[shared_idx]))
    ]
    hashes = hashes[shared_idx]
    tokens = tokens[shared_idx]
    set_idx = set_idx[shared_idx]
    shared_offsets = np.searchsorted(set_idx, np.arange(len(sizes) + 1))
    prefixes = tokens[concat_ranges(shared_offsets[:-1], prefix_lengths)]
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    group_keys = [
        (
            xxh3_128_digest(prefixes[start:stop].tobytes(), seed=size)
            if start < stop
            else None
        )
        for size, (start, stop) in zip(
            sizes.tolist(), pairwise(prefix_offsets), strict=True
        )
    ]
    sketches = np.zeros((len(sizes), SKETCH_WORDS), np.int64)
    word, bit = np.divmod(hashes.view(np.int64) % (64 * SKETCH_WORDS), 64)
    np.bitwise_xor.at(sketches, (set_idx, word), 1 << bit)

    return pa.table(
        {
            "set_id": (docs["sheet"].to_numpy() << 32) + np.arange(len(sizes)),
            "digest": docs["digest"],
            "doc_id": docs["doc_id"],
            "size": sizes,
            "blanks": singleton_counts,
            "group": pa.array(group_keys, pa.binary()),
            "prefix": to_list_rows(prefixes, prefix_offsets),
            "sketch": to_list_rows(
                sketches.ravel(), np.arange(len(sizes) + 1) * SKETCH_WORDS
            ),
            "shared": to_list_rows(hashes.view(np.int64), shared_offsets),
        }
    )
