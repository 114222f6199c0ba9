"""MinHash signatures for every passage of a text, using far fewer rows than one per passage.

A passage is ``width`` consecutive shingles. For a given hash function, the Cartesian tree of a
text's shingle hashes has the minimum at its root and the hashes on either side as its subtrees. All
passages that contain a node and lie within its subtree have that node as their MinHash, and form
one compact window (Feng and Deng, 2021). Only nodes whose subtree spans a full passage are needed,
which is about two in every ``width``.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm.kernels.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from starsift.llm.kernels.words import (
    WHITE_SPACE,
    splitmix64,
    shingle_sequences,
    split_words,
)

# Bytes of text per batch, sized so the working arrays stay in the CPU cache across many passes.
CACHED_BYTES = 512 * 1024

# Signatures are grouped into sets. A run is shared if another document has its key in the same set.
SIGNATURES_PER_SET = 3

_POSITION_BITS = np.uint64(31)
_POSITION_MASK = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
_ROWS_PER_SORT = 1024

# Repetitive text produces long runs with the same signature. Splitting them keeps excerpts short.
_MAX_RUN_LENGTH = 256


class Settings(NamedTuple):
    """Matching criteria and MinHash LSH parameters for near-duplicate passage detection.

    A passage has b ``signatures`` of r MinHashes (``hashes_per_signature``) each. Two passages with
    similarity s share at least one with probability 1 - (1 - s ** r) ** b. The defaults give
    0.994 at a similarity of 0.8; a lower ``similarity`` needs more signatures.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 5
    hashes_per_signature: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``ufunc``, using binary doubling."""
    num_windows = max(0, len(values) - width + 1)
    offset = 0
    result = None
    for bit in range(width.bit_length()):
        if bit:
            values = ufunc(values[: -(1 << bit - 1)], values[1 << bit - 1 :])
        if width >> bit & 1:
            part = values[offset : offset + num_windows]
            result = part if result is None else ufunc(result, part)
            offset += 1 << bit
    return result


class Passages:
    """The passages of a batch of texts, each indexed by its first shingle's global position."""

    def __init__(self, texts: list[bytes], settings: Settings):
        self.settings = settings
        self.words = split_words(texts, WHITE_SPACE)
        self.shingles, self.offsets = shingle_sequences(
            self.words, settings.shingle_words
        )
        self.counts = (np.diff(self.words.offsets) - settings.passage_words + 1).clip(0)

    @cached_property
    def starts(self) -> np.ndarray:
        """The start position of each passage."""
        return concat_ranges(self.offsets[:-1], self.counts)

    @cached_property
    def _places(self) -> np.ndarray:
        return np.arange(len(self.shingles), dtype=np.uint64)

    @cached_property
    def _is_start(self) -> np.ndarray:
        mask = np.zeros(len(self.shingles), bool)
        mask[self.starts] = True
        return mask

    def compact_windows(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first passage and tree node for one hash function, in text order.

        A passage's node is the lowest common ancestor of its endpoints, which equals the range
        minimum between them, so the upper levels can be computed without building the tree. Equal
        hashes merge into their leftmost node.
        """
        priorities = splitmix64(self.shingles, seed)
        priorities <<= _POSITION_BITS
        priorities |= self._places
        ancestors = sliding_reduce(np.minimum, priorities, self.settings.width)
        is_window_start = self._is_start[: len(ancestors)].copy()
        is_window_start[1:] &= (ancestors[1:] ^ ancestors[:-1]) > _POSITION_MASK
        is_window_start[self.offsets[:-1][self.counts > 0]] = True
        window_starts = np.flatnonzero(is_window_start)
        return window_starts, (ancestors[window_starts] & _POSITION_MASK).view(np.int64)

    def signature_runs(self, signature_idx: int) -> tuple[np.ndarray, ...]:
        """Return the key, centre, first and last passage of each run with the same signature.

        The windows of each hash function cover a text without gaps or overlaps, so the interval
        join across hash functions reduces to merging their boundaries.
        """
        num_hashes = self.settings.hashes_per_signature
        windows = [
            self.compact_windows(signature_idx * num_hashes + i)
            for i in range(num_hashes)
        ]
        starts = np.sort(
            np.concatenate([window_starts for window_starts, _ in windows])
        )
        starts = starts[run_offsets(starts)[:-1]]
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        text_stops = self.offsets[text_idx] + self.counts[text_idx]
        stops = np.minimum(np.append(starts, len(self.shingles))[1:], text_stops)
        num_chunks = -((starts - stops) // _MAX_RUN_LENGTH)
        starts = starts.repeat(num_chunks) + _MAX_RUN_LENGTH * concat_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        stops = np.minimum(stops.repeat(num_chunks), starts + _MAX_RUN_LENGTH)

        keys = np.zeros(len(starts), np.uint64)
        for window_starts, nodes in windows:
            centres = nodes[np.searchsorted(window_starts, starts, "right") - 1]
            keys = splitmix64(keys + self.shingles[centres])
        centres = np.where(starts - centres > self.settings.width, starts, centres)
        return keys.view(np.int64), centres, starts, stops - 1

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """A hash of the passage at each position, used to detect exact duplicates."""
        return sliding_reduce(np.add, self.shingles, self.settings.width).view(np.int64)

    @cached_property
    def salted(self) -> np.ndarray:
        """Shingle hashes salted by text index, so they match only in texts with the same index."""
        return self.shingles + splitmix64(
            offsets_to_row_indices(self.offsets).view(np.uint64)
        )

    @cached_property
    def counted_from(self) -> np.ndarray:
        """For each shingle, the earliest passage in which it is its hash's first occurrence."""
        # Prefilter with a fast sort on a partial hash, so few shingles need the full stable sort.
        sort_keys = np.sort(self.salted << _POSITION_BITS | self._places)
        matches_prev = np.zeros(len(sort_keys) + 1, bool)
        matches_prev[1:-1] = (sort_keys[1:] ^ sort_keys[:-1]) <= _POSITION_MASK
        order = (sort_keys[matches_prev[1:] | matches_prev[:-1]] & _POSITION_MASK).view(
            np.int64
        )
        order = order[np.argsort(self.salted[order], kind="stable")]
        duplicate_idx = np.flatnonzero(np.diff(self.salted[order]) == 0)
        min_starts = np.zeros(len(sort_keys), np.int64)
        min_starts[order[duplicate_idx + 1]] = order[duplicate_idx] + 1
        return np.maximum(
            min_starts, np.arange(len(min_starts)) - self.settings.width + 1
        )

    def distinct_among(self, positions: np.ndarray) -> np.ndarray:
        """Count distinct shingles among ``positions`` for the passage starting at each index."""
        deltas = np.bincount(
            self.counted_from[positions], minlength=len(self.shingles) + 1
        )
        deltas[positions + 1] -= 1
        return deltas.cumsum()[:-1]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in the passage at each position."""
        return self.distinct_among(np.arange(len(self.shingles)))

    @cached_property
    def fewest_around(self) -> np.ndarray:
        """For each shingle, the minimum distinct shingle count of any passage containing it."""
        width = self.settings.width
        sizes = np.full(len(self.shingles) + width - 1, width, np.int32)
        sizes[self.starts + width - 1] = self.sizes[self.starts]
        return sliding_reduce(np.minimum, sizes, width)

    def byte_range(
        self, text_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple:
        """Return the byte range of passages ``first`` to ``last``, all relative to their text."""
        words = self.words
        last_word = words.offsets[text_idx] + last + self.settings.passage_words - 1
        end = words.first_bytes[last_word] + words.lengths[last_word]
        return words.first_bytes[words.offsets[text_idx] + first], end


def build_position_batch(
    columns: dict[str, np.ndarray], **positions: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch from ``columns`` unchanged, followed by ``positions`` cast to int32."""
    return pa.record_batch(
        columns | {name: pos.astype(np.int32) for name, pos in positions.items()}
    )


def build_signature_rows(docs: pa.RecordBatch, settings: Settings) -> pa.RecordBatch:
    """Build one row per run, with a byte range covering any passage that could share its centre."""
    passages = Passages(docs["text"].to_pylist(), settings)
    runs = [passages.signature_runs(i) for i in range(settings.signatures)]
    set_ids = (
        np.arange(len(runs)).repeat([len(keys) for keys, *_ in runs])
        // SIGNATURES_PER_SET
    )
    runs = [set_ids, *map(np.concatenate, zip(*runs))]
    # Deduplicate long runs: in repetitive text, several signatures produce identical ones.
    is_long = runs[4] - runs[3] >= settings.width
    deduped = np.unique([col[is_long] for col in runs], axis=1)
    set_ids, keys, *positions = (
        np.append(col[~is_long], tail) for col, tail in zip(runs, deduped)
    )
    text_idx = np.searchsorted(passages.offsets, positions[0], "right") - 1
    centre, first, last = (pos - passages.offsets[text_idx] for pos in positions)
    from_word = (centre - settings.width + 1).clip(0)
    to_word = np.minimum(np.maximum(centre, last), passages.counts[text_idx] - 1)
    from_byte, to_byte = passages.byte_range(text_idx, from_word, to_word)
    return build_position_batch(
        {"key": keys, "doc_id": docs["doc_id"].to_numpy()[text_idx]},
        signature_set=set_ids,
        centre=centre,
        first=first,
        last=last,
        from_word=from_word,
        from_byte=from_byte,
        to_byte=to_byte,
    )


def _jaccard(
    left: Passages, left_pos: np.ndarray, right: Passages, right_pos: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of the shingle sets of each pair of passages."""
    similarity = np.ones(len(left_pos))
    width = left.settings.width
    mismatch_idx = np.flatnonzero(
        left.fingerprints[left_pos] != right.fingerprints[right_pos]
    )
    for start in range(0, len(mismatch_idx), _ROWS_PER_SORT):
        rows = mismatch_idx[start : start + _ROWS_PER_SORT]
        sides = ((left, left_pos[rows]), (right, right_pos[rows]))
        merged = np.hstack(
            [sliding_window_view(side.shingles, width)[pos] for side, pos in sides]
        )
        merged.sort(axis=1)
        union_size = 1 + np.count_nonzero(merged[:, 1:] != merged[:, :-1], axis=1)
        similarity[rows] = (
            sum(side.sizes[pos] for side, pos in sides) - union_size
        ) / union_size
    return similarity


def verified_spans(regions: pa.RecordBatch, settings: Settings) -> pa.RecordBatch:
    """Return the spans in ``regions`` whose similarity to their source meets the threshold."""
    return PassageVerifier(regions, settings).spans()


class PassageVerifier:
    """Compares each region's candidate passages with the source passages ``shift`` words earlier.

    ``text`` and ``source_text`` are excerpts that begin at ``from_word`` and ``source_from_word``.
    """

    def __init__(self, regions: pa.RecordBatch, settings: Settings):
        self._regions = regions
        self._own = Passages(regions["text"].to_pylist(), settings)
        self._source = Passages(regions["source_text"].to_pylist(), settings)
        first = self._of("first")
        from_word = self._of("from_word")
        counts = self._of("last") - first + 1
        region_idx = self._region = np.repeat(np.arange(len(counts)), counts)
        self._place = concat_ranges(first - from_word, counts)
        source_offset = from_word - self._of("shift") - self._of("source_from_word")
        source_pos = self._place + source_offset[region_idx]
        self._here = self._own.offsets[region_idx] + self._place
        self._there = self._source.offsets[region_idx] + source_pos

        in_bounds = (source_pos >= 0) & (source_pos < self._source.counts[region_idx])
        self._similarity = np.zeros(len(region_idx))
        self._similarity[in_bounds] = _jaccard(
            self._own, self._here[in_bounds], self._source, self._there[in_bounds]
        )
        self._similar = self._similarity >= settings.similarity

    def spans(self) -> pa.RecordBatch:
        """Return the spans of similar passages, trimmed to their first and last shared shingle.

        A span may be shorter than a passage, and the match may continue at a different shift.
        """
        runs, region_idx, first, last, source_first = self._stretches()
        start_byte, end_byte = self._bytes(region_idx, first, last)
        from_word = self._of("from_word")[region_idx]
        return build_position_batch(
            {
                "doc_id": self._of("doc_id")[region_idx],
                "source_doc_id": self._of("source_doc_id")[region_idx],
                "similarity": np.maximum.reduceat(
                    self._similarity[self._similar], runs[:-1]
                ),
            },
            start_word=from_word + first,
            end_word=from_word + last + self._own.settings.passage_words,
            start_byte=start_byte,
            end_byte=end_byte,
            source_start_word=self._of("source_from_word")[region_idx] + source_first,
        )

    def _stretches(self) -> tuple[np.ndarray, ...]:
        """Return offset, region, trimmed bounds and source start per run of similar passages."""
        similar_idx = np.flatnonzero(self._similar)
        runs = run_offsets(
            self._region[similar_idx], similar_idx - np.arange(len(similar_idx))
        )
        starts = similar_idx[runs[:-1]]
        ends = similar_idx[runs[1:] - 1]
        region_idx = self._region[starts]
        matches = self._equal_shingles(starts)
        left_trim = matches.any(axis=2).argmax(axis=1)
        first = self._place[starts] + left_trim
        last = self._place[ends] - self._equal_shingles(ends).any(axis=2)[
            :, ::-1
        ].argmax(1)
        # If several source shingles match, use the nearest one.
        width = self._own.settings.width
        distance = abs(np.arange(width) - left_trim[:, None])
        nearest = np.where(
            matches[np.arange(len(matches)), left_trim], distance, width
        ).argmin(1)
        source_first = self._there[starts] - self._source.offsets[region_idx] + nearest
        return runs, region_idx, first, last, source_first

    def _of(self, column: str) -> np.ndarray:
        return self._regions[column].to_numpy()

    def _bytes(
        self, region_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        return self._of("from_byte")[region_idx] + self._own.byte_range(
            region_idx, first, last
        )

    def _equal_shingles(self, passage_idx: np.ndarray) -> np.ndarray:
        """Return a pairwise shingle equality matrix for each passage and its source passage."""
        offsets = np.arange(self._own.settings.width)
        candidate_shingles = self._own.shingles[self._here[passage_idx, None] + offsets]
        source_shingles = self._source.shingles[
            self._there[passage_idx, None] + offsets
        ]
        return candidate_shingles[:, :, None] == source_shingles[:, None, :]
