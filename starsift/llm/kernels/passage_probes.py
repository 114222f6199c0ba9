"""Exact similarity search for passages not covered by their first candidate match.

A similar passage can miss only a few of a passage's shingles, so it must contain at least one
shingle from any sufficiently large subset. The rarest such subset is used as the passage's probes.
Probes are looked up in the postings, which map each shingle to the documents and blocks that
contain it, and the two blocks are then compared at every alignment.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm.kernels.compact_windows import (
    CACHED_BYTES,
    Passages,
    Settings,
    build_position_batch,
    sliding_reduce,
)
from starsift.llm.kernels.packs import sort_and_group, make_records, unpack_records
from starsift.llm.kernels.ragged import (
    from_binary_rows,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    slice_by_bytes,
)

BLOCK_WORDS = 32

AREA_DTYPE = np.dtype([("first", "<i4"), ("last", "<i4")])

_TOTAL_DTYPE = np.dtype(
    [(name, "<i8") for name in ("key", "first_id", "last_id", "postings")]
    + [("fewest", "<i4"), ("sheet", "<i4")]
)

_PASSAGES_PER_SORT = 8192

# Pairwise shingle comparisons per vectorized batch, spread over several excerpt pairs.
_COMPARISONS_PER_BATCH = 1 << 18

# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-9


def totals_of_sheet(docs: pa.RecordBatch, settings: Settings) -> np.ndarray:
    """Aggregate the posting count and document id range per shingle in a sheet's ``areas``.

    ``fewest`` is the minimum distinct shingle count of any passage containing the shingle.
    """
    parts = []
    for batch, passages, positions in _iter_posting_batches(docs, settings):
        ids = batch["doc_id"].to_numpy().repeat(np.diff(passages.offsets))
        columns = (passages.shingles.view(np.int64), ids, passages.fewest_around)
        parts.append([column[positions] for column in columns])
    keys, ids, min_sizes = map(np.concatenate, zip(*parts))
    totals = _merge_partial_totals(
        *sort_and_group(keys), keys, ids, ids, np.ones_like(keys), min_sizes
    )
    totals["sheet"] = docs["sheet"][0].as_py()
    return totals


def totals_of_corpus(questions: pa.Table) -> np.ndarray:
    """Return corpus totals for shingles in multiple documents, for each sheet containing them."""
    partials = unpack_records(questions, _TOTAL_DTYPE)
    *columns, sheets = (partials[name].copy() for name in _TOTAL_DTYPE.names)
    order, offsets = sort_and_group(columns[0])
    totals = _merge_partial_totals(order, offsets, *columns)
    group_idx = offsets_to_row_indices(offsets)
    is_shared = (totals["first_id"] < totals["last_id"])[group_idx]
    totals = totals.take(group_idx[is_shared])
    totals["sheet"] = sheets[order[is_shared]]
    return totals


def filter_probed_totals(answers: pa.Table, probes: pa.Table) -> np.ndarray:
    """Return only the totals whose ``key`` appears in ``probes``."""
    totals = unpack_records(answers, _TOTAL_DTYPE)
    is_probed = pc.is_in(pa.array(totals["key"]), probes["key"])
    return totals.take(np.flatnonzero(is_probed.to_numpy(zero_copy_only=False)))


def posting_rows(
    docs: pa.RecordBatch, answers: pa.Table, settings: Settings
) -> pa.Table:
    """Return one row per position in a sheet's ``areas`` whose shingle is in ``answers``."""
    (index, totals), parts = _index_totals_by_key(answers), []
    for batch, passages, positions in _iter_posting_batches(docs, settings):
        total_idx = index.get_indexer(passages.shingles[positions].view(np.int64))
        positions, matched = positions[total_idx >= 0], totals.take(
            total_idx[total_idx >= 0]
        )
        text_idx = offsets_to_row_indices(passages.offsets)[positions]
        columns = {name: matched[name] for name in ("key", "postings")}
        columns["doc_id"] = batch["doc_id"].to_numpy()[text_idx]
        parts.append(
            build_position_batch(
                columns, **_excerpt_bounds(passages, text_idx, positions)
            )
        )
    return pa.Table.from_batches(parts)


def probe_rows(docs: pa.RecordBatch, answers: pa.Table, settings: Settings) -> pa.Table:
    """Return the probes of every passage that could extend its text's ``covered`` ranges.

    ``answers`` holds the totals for the sheet's shingles. A probe is no longer needed once the
    words from ``first_bare`` to ``last_bare`` are covered.
    """
    index, totals = _index_totals_by_key(answers)
    return pa.Table.from_batches(
        _build_probes(batch, _OpenPassages(batch, passages, positions, index, totals))
        for batch, passages, positions in _iter_posting_batches(docs, settings)
    )


def _build_probes(docs: pa.RecordBatch, candidates: "_OpenPassages") -> pa.RecordBatch:
    passages = candidates.passages
    chunks = np.array_split(
        np.arange(len(candidates.open)), len(candidates.open) // _PASSAGES_PER_SORT + 1
    )
    rows, positions = np.hstack([candidates.probes(chunk) for chunk in chunks])
    text_idx = offsets_to_row_indices(passages.offsets)[positions]
    blocks = (candidates.open[rows] - passages.offsets[text_idx]) // BLOCK_WORDS
    keys = passages.shingles[positions].view(np.int64)
    order = np.lexsort((keys, blocks, text_idx))
    group_starts = run_offsets(text_idx[order], blocks[order], keys[order])[:-1]
    rows, first_idx = rows[order], order[group_starts]
    text_idx = text_idx[first_idx]
    text_starts = passages.words.offsets[text_idx]
    return build_position_batch(
        {
            "key": keys[first_idx],
            "doc_id": docs["doc_id"].to_numpy()[text_idx],
            "postings": candidates.postings[positions[first_idx]],
        },
        first_bare=np.minimum.reduceat(candidates.first_bare[rows], group_starts)
        - text_starts,
        last_bare=np.maximum.reduceat(candidates.last_bare[rows], group_starts)
        - text_starts,
        **_excerpt_bounds(passages, text_idx, candidates.open[rows[group_starts]]),
    )


def span_rows(pairs: pa.RecordBatch, settings: Settings) -> pa.RecordBatch:
    """Return the spans of each ``text`` whose passages are similar to one in ``source_text``."""
    query, source = (
        Passages(pairs[name].to_pylist(), settings) for name in ("text", "source_text")
    )
    firsts, lasts, source_positions, similarities = _find_similar_passages(
        query, source
    )
    text_idx = np.searchsorted(query.offsets, firsts, "right") - 1
    gaps = np.zeros(len(firsts), bool)
    gaps[1:] = firsts[1:] > np.maximum.accumulate(lasts)[:-1] + settings.shingle_words
    group_starts = run_offsets(text_idx, gaps.cumsum())[:-1]
    rows = text_idx[group_starts]
    similarity = np.maximum.reduceat(similarities, group_starts)
    first, last = [
        firsts[group_starts],
        np.maximum.reduceat(lasts, group_starts),
    ] - query.offsets[rows]
    source_first = source_positions[group_starts] - source.offsets[rows]

    def take_column(column: str) -> np.ndarray:
        return pairs[column].to_numpy()[rows]

    start_byte, end_byte = take_column("from_byte") + query.byte_range(
        rows, first, last - settings.width + 1
    )
    return build_position_batch(
        {
            "doc_id": take_column("doc_id"),
            "source_doc_id": take_column("source_doc_id"),
            "similarity": similarity,
        },
        start_word=take_column("from_word") + first,
        end_word=take_column("from_word") + last + settings.shingle_words,
        start_byte=start_byte,
        end_byte=end_byte,
        source_start_word=take_column("source_from_word") + source_first,
    )


class _OpenPassages:
    """Passages with uncovered words and enough shingles from earlier texts to be duplicates."""

    def __init__(
        self,
        docs: pa.RecordBatch,
        passages: Passages,
        posting_positions: np.ndarray,
        index: pd.Index,
        totals: np.ndarray,
    ):
        self.passages = passages
        settings = passages.settings
        text_idx = offsets_to_row_indices(passages.offsets)
        word_offsets = passages.words.offsets
        self._word = (
            np.arange(len(text_idx)) + (word_offsets - passages.offsets)[text_idx]
        )

        total_idx = index.get_indexer(passages.shingles.view(np.int64))
        seen = (total_idx >= 0) & (
            totals["first_id"][total_idx] < docs["doc_id"].to_numpy()[text_idx]
        )
        # A shingle outside the areas counts only if it also occurs inside an area of the same text.
        outside = seen.copy()
        outside[posting_positions] = False
        matching_positions = posting_positions[
            np.isin(total_idx[posting_positions], total_idx[outside], kind="table")
        ]
        seen[outside] = np.isin(
            passages.salted[outside], passages.salted[matching_positions]
        )
        seen_positions = np.flatnonzero(seen)
        self.postings = np.where(seen, totals["postings"][total_idx], 0)
        self._fewest = np.where(seen, totals["fewest"][total_idx], settings.width)
        self._shared = passages.distinct_among(seen_positions)

        starts = passages.starts
        starts = starts[
            self._shared[starts] / passages.sizes[starts] >= settings.similarity
        ]
        first = self._word[seen_positions[np.searchsorted(seen_positions, starts)]]
        last = self._word[
            seen_positions[np.searchsorted(seen_positions, starts + settings.width) - 1]
        ]
        stop = last + settings.shingle_words
        runs = run_offsets(
            _range_mask(first, stop, word_offsets[-1]),
            offsets_to_row_indices(word_offsets),
        )
        max_span_words = np.diff(runs)[np.searchsorted(runs, first, "right") - 1]

        covered_rows, covered = _flatten_struct_lists(docs["covered"])
        bounds = (
            word_offsets[covered_rows] + covered[field]
            for field in ("start_word", "end_word")
        )
        uncovered = np.flatnonzero(~_range_mask(*bounds, word_offsets[-1]))
        low = np.searchsorted(uncovered, first)
        high = np.searchsorted(uncovered, stop)
        is_candidate = (low < high) & (max_span_words >= settings.passage_words)
        self.open = starts[is_candidate]
        self.first_bare = uncovered[low[is_candidate]]
        self.last_bare = uncovered[high[is_candidate] - 1]

    def probes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and shingle position of each probe for the given rows of ``open``."""
        passages = self.passages
        starts = self.open[rows, None]
        width = passages.settings.width
        threshold = passages.settings.similarity
        positions = starts + np.arange(width)
        size = passages.sizes[starts]
        postings = self.postings[positions]
        seen = postings > 0
        counted = seen & (passages.counted_from[positions] <= starts)

        # The required overlap gives a lower bound on source size, which tightens the overlap bound.
        min_overlap = np.ceil(threshold * size - _EPSILON).astype(int).clip(1)
        min_source_size = _kth_smallest(
            np.where(counted, self._fewest[positions], width), min_overlap - 1
        )
        combined_size = size + np.maximum(min_overlap, min_source_size)
        min_overlap = (
            np.ceil(threshold / (1 + threshold) * combined_size - _EPSILON)
            .astype(int)
            .clip(1)
        )
        max_misses = self._shared[starts] - min_overlap

        sort_keys = np.where(
            counted, postings + passages.shingles[positions] / 2.0**64, np.inf
        )
        rarest = sort_keys <= _kth_smallest(sort_keys, max_misses.clip(0))
        # To cover an uncovered word, a source must also share a shingle on each side of it.
        word_idx = self._word[positions]
        before = seen & (word_idx <= self.last_bare[rows, None])
        after = seen & (
            word_idx + passages.settings.shingle_words > self.first_bare[rows, None]
        )
        probe_masks = np.stack([rarest, before, after])
        cheapest = probe_masks[
            (probe_masks * postings).sum(axis=2).argmin(axis=0), np.arange(len(rows))
        ]
        row, column = np.nonzero(cheapest & (max_misses >= 0))
        return rows[row], positions[row, column]


def _iter_posting_batches(docs: pa.RecordBatch, settings: Settings) -> Iterator[tuple]:
    """Yield document batches with their passages and the shingle positions inside their areas."""
    for rows in slice_by_bytes(docs["text"], CACHED_BYTES):
        batch = docs[rows]
        passages = Passages(batch["text"].to_pylist(), settings)
        areas, offsets = from_binary_rows(batch["areas"], AREA_DTYPE)
        starts, stops = [areas["first"], areas["last"]] + passages.offsets[
            offsets_to_row_indices(offsets)
        ]
        in_area = _range_mask(starts, stops + settings.width, len(passages.shingles))
        yield batch, passages, np.flatnonzero(in_area)


def _merge_partial_totals(
    order: np.ndarray, offsets: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    """Merge partial totals, passed field by field as ``columns``, into one total per group."""
    keys, first_ids, last_ids, postings, min_sizes = columns
    group_starts = offsets[:-1]
    return make_records(
        _TOTAL_DTYPE,
        key=keys[order[group_starts]],
        first_id=np.minimum.reduceat(first_ids[order], group_starts),
        last_id=np.maximum.reduceat(last_ids[order], group_starts),
        postings=np.add.reduceat(postings[order], group_starts),
        fewest=np.minimum.reduceat(min_sizes[order], group_starts),
        sheet=0,
    )


def _index_totals_by_key(answers: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Index a sheet's totals by key, dropping duplicates caused by processing it in batches."""
    totals = unpack_records(answers, _TOTAL_DTYPE)
    index = pd.Index(totals["key"].copy())
    if index.is_unique:
        return index, totals
    unique_rows = np.flatnonzero(~index.duplicated())
    return index[unique_rows], totals.take(unique_rows)


def _find_similar_passages(query: Passages, source: Passages) -> list[np.ndarray]:
    """Run ``_compare_passages`` on all text pairs and sort the matches by first shared shingle."""
    codes = (
        pa.array(np.append(query.salted, source.salted))
        .dictionary_encode()
        .indices.to_numpy()
    )
    query_codes, source_codes = np.split(codes, [len(query.salted)])
    left = _CandidateRanges(query, query_codes, source_codes)
    right = _CandidateRanges(source, source_codes, query_codes)
    pairs = np.flatnonzero(left.counts * right.counts)
    # Batch pairs of similar shape together to minimize padding.
    pairs = pairs[np.lexsort((right.counts[pairs], left.counts[pairs] // 16))]
    batch_size = max(
        1, _COMPARISONS_PER_BATCH // (BLOCK_WORDS + 3 * query.settings.width) ** 2
    )
    parts = [(*np.empty((3, 0), np.int64), np.empty(0))]
    for start in range(0, len(pairs), batch_size):
        parts.append(_compare_passages(left, right, pairs[start : start + batch_size]))
    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


class _CandidateRanges:
    """The range of passages in each text that share enough shingles with the paired text.

    ``codes`` are dictionary-encoded shingles, equal only for the same shingle in the same pair.
    """

    def __init__(self, passages: Passages, codes: np.ndarray, other_codes: np.ndarray):
        self.passages = passages
        self.codes = codes
        starts = passages.starts
        shared_positions = np.flatnonzero(np.isin(codes, other_codes, kind="table"))
        containment = (
            passages.distinct_among(shared_positions)[starts] / passages.sizes[starts]
        )
        starts = starts[containment >= passages.settings.similarity]
        offsets = np.searchsorted(starts, passages.offsets)
        text_idx = np.flatnonzero(np.diff(offsets))
        self._firsts, self.counts = np.zeros((2, len(passages.counts)), np.int64)
        self._firsts[text_idx] = starts[offsets[text_idx]]
        self.counts[text_idx] = (
            starts[offsets[text_idx + 1] - 1] - self._firsts[text_idx] + 1
        )

    def padded(self, text_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return padded shingle positions and passage sizes. Padding entries have infinite size."""
        passages = self.passages
        max_count = self.counts[text_idx].max()
        positions = self._firsts[text_idx, None] + np.arange(
            max_count + passages.settings.width - 1
        )
        positions = np.minimum(positions, len(self.codes) - 1)
        is_valid = np.arange(max_count) < self.counts[text_idx, None]
        return positions, np.where(
            is_valid, passages.sizes[positions[:, :max_count]], np.inf
        ).astype(np.float32)


def _compare_passages(
    query: _CandidateRanges, source: _CandidateRanges, pairs: np.ndarray
) -> tuple:
    """Compare every passage in each pair's query range with every passage in its source range.

    For each matching passage, returns the positions of its first and last shared shingles, the
    source position of the first one, and the maximum Jaccard similarity. Single precision is used
    only for counts.
    """
    width = query.passages.settings.width
    threshold = query.passages.settings.similarity
    (query_positions, sizes), (source_positions, source_sizes) = query.padded(
        pairs
    ), source.padded(pairs)
    equal = (
        source.codes[source_positions.T.copy(), None] == query.codes[query_positions]
    )
    in_source = sliding_reduce(np.logical_or, equal, width).transpose(1, 2, 0)
    weights = in_source.astype(np.float32)
    shingle_idx = np.arange(query_positions.shape[1], dtype=np.int32)
    starts = shingle_idx[: sizes.shape[1], None]
    in_passage = (starts <= shingle_idx) & (shingle_idx < starts + width)
    counted_from = (
        query.passages.counted_from[query_positions] - query_positions[:, :1]
    ).astype(np.int32)
    overlap = (in_passage & (counted_from[:, None] <= starts)).astype(
        np.float32
    ) @ weights

    max_overlap = overlap.max(axis=2).astype(float)
    min_union = np.maximum(
        sizes + source_sizes.min(axis=1, keepdims=True) - max_overlap, sizes
    )
    pair, start = np.nonzero(max_overlap / min_union >= threshold)
    intersection = overlap[pair, start]
    jaccard = np.divide(
        intersection,
        source_sizes[pair] + sizes[pair, start, None] - intersection,
        dtype=float,
    )
    similar = np.zeros_like(overlap)
    similar[pair, start] = jaccard >= threshold
    shared = (in_passage & (similar @ weights.transpose(0, 2, 1) > 0))[pair, start]

    first = shared.argmax(axis=1)
    last = shingle_idx[-1] - shared[:, ::-1].argmax(axis=1)
    similarity = jaccard.max(axis=1)
    jaccard *= in_source[pair, first]
    source_start = source_positions[pair, jaccard.argmax(axis=1)]
    first = query_positions[pair, first]
    last = query_positions[pair, last]
    matches = (
        sliding_window_view(source.codes, width)[source_start]
        == query.codes[first, None]
    )
    columns = (first, last, source_start + matches.argmax(axis=1), similarity)
    return tuple(column[similarity >= threshold] for column in columns)


def _excerpt_bounds(
    passages: Passages, text_idx: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return bounds of the passages starting less than one passage from each position's block."""
    block_start = (positions - passages.offsets[text_idx]) // BLOCK_WORDS * BLOCK_WORDS
    margin = passages.settings.width - 1
    first = (block_start - margin).clip(0)
    last = np.minimum(block_start + BLOCK_WORDS + margin, passages.counts[text_idx]) - 1
    from_byte, to_byte = passages.byte_range(text_idx, first, last)
    return {"from_word": first, "from_byte": from_byte, "to_byte": to_byte}


def _flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten struct lists into parent row indices and field arrays, treating null as empty."""
    structs = lists.flatten()
    row_idx = offsets_to_row_indices(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )
    return row_idx, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }


def _range_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of ``length`` positions, true inside any ``[start, stop)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return deltas.cumsum()[:length] > 0


def _kth_smallest(rows: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return np.take_along_axis(np.sort(rows, axis=1), rank, axis=1)
