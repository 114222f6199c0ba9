"""Codebooks for an inverted multi-index (Babenko and Lempitsky, 2012), and exact reranking."""

import heapq
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from starsift.llm.kernels.ragged import to_list_rows, concat_ranges, run_offsets

_LLOYD_ITERATIONS = 12
_SCORES_PER_BATCH = 2**21

# Matrix products may round equal vectors differently, so rescore candidates within this tolerance.
_EPSILON = 1e-12


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(float)
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:k]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(unique_points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, unique_points)
        np.divide(sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0)
    return centroids


class Codebooks(NamedTuple):
    """Centroids for each half of a unit vector. A cell pairs one centroid from each codebook."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Self:
        """Fit a separate k-means codebook to each half, with up to ``centroids`` centroids."""
        return cls(
            *(_k_means(half, centroids) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def dimension(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector."""
        first, second = map(
            _nearest_centroids, np.array_split(vectors, 2, axis=1), self
        )
        return first * len(self.second) + second

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of the two halves' summed distances."""
        distances = list(map(_distances, np.array_split(vector, 2), self))
        rows, cols = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        # Each pair is pushed by its left neighbour, or in the first column by the one above.
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, row, col = heapq.heappop(heap)
            yield rows[row] * len(cols) + cols[col]
            if col + 1 < len(cols):
                heapq.heappush(
                    heap, (row_dists[row] + col_dists[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + col_dists[0], row + 1, 0))


class QueryRouter:
    """Routes queries to cells stored contiguously at ``offsets`` across equal-sized shards."""

    def __init__(self, codebooks: Codebooks, offsets: np.ndarray, shard_size: int):
        self._codebooks = codebooks
        self._offsets = offsets
        self._shard_slots = shard_size
        self._filled = np.diff(offsets).astype(bool).tobytes()

    def visits(
        self, vec_id: int, vector: np.ndarray, num_probes: int
    ) -> pa.RecordBatch:
        """Return the ``num_probes`` nearest ``cells``, grouped into one row per ``shard``."""
        cells = np.sort(np.fromiter(islice(self._walk(vector), num_probes), np.int32))
        first_shards = self._offsets[cells] // self._shard_slots
        shard_counts = (
            (self._offsets[cells + 1] - 1) // self._shard_slots - first_shards + 1
        )
        shards = concat_ranges(first_shards, shard_counts)
        bounds = run_offsets(shards)
        return pa.record_batch(
            {
                "vec_id": np.full(len(bounds) - 1, vec_id, np.int64),
                "shard": shards[bounds[:-1]],
                "cells": to_list_rows(cells.repeat(shard_counts), bounds),
            }
        )

    def probes_to_reach(self, vector: np.ndarray, cells: list[int]) -> list[int]:
        """Return the number of probes needed to reach each of the given cells."""
        target_cells = set(cells)
        ranked_cells = enumerate(self._walk(vector), start=1)
        target_ranks = (
            (cell, rank) for rank, cell in ranked_cells if cell in target_cells
        )
        probes_by_cell = dict(islice(target_ranks, len(target_cells)))
        return [probes_by_cell[cell] for cell in cells]

    def _walk(self, vector: np.ndarray) -> Iterator[int]:
        """Iterate over the non-empty cells, nearest first."""
        return filter(self._filled.__getitem__, self._codebooks.traverse(vector))


def _top_k_per_group(
    k: int, group_ids: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of the first ``k`` rows in each group, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), group_ids))
    offsets = run_offsets(group_ids[order])
    return order[concat_ranges(offsets[:-1], np.diff(offsets).clip(max=k))]


class CellVectors(NamedTuple):
    """Ids and unit vectors, with their row-to-cell assignments."""

    ids: np.ndarray
    vectors: np.ndarray
    rows: np.ndarray
    cells: np.ndarray

    def by_cell(self) -> dict[int, np.ndarray]:
        """Group the row indices by cell."""
        order = np.argsort(self.cells, kind="stable")
        cells, rows = self.cells[order], self.rows[order]
        return {
            int(cells[start]): rows[start:stop]
            for start, stop in pairwise(run_offsets(cells))
        }


def rerank(
    queries: CellVectors, entries: CellVectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``k`` entries that share a cell with each query.

    Returns query indices, entry indices and cosine similarities. Ties are broken by the smaller
    id, and entries with the query's own id are excluded.
    """
    # Among duplicate vectors, keep only the k + 1 smallest ids, as one may be the query's own.
    group_ids = np.unique(entries.vectors, axis=0, return_inverse=True)[1].ravel()
    is_eligible = np.zeros(len(entries.ids), bool)
    is_eligible[_top_k_per_group(k + 1, group_ids, entries.ids)] = True

    top_scores = np.full((len(queries.ids), k), -2.0)
    pairs = [np.zeros((2, 0), int)]
    approx_scores = [np.zeros(0)]
    queries_by_cell = queries.by_cell()
    for cell, entry_rows in entries.by_cell().items():
        if cell not in queries_by_cell:
            continue
        entry_rows = entry_rows[is_eligible[entry_rows]]
        query_rows = queries_by_cell[cell]
        for batch in np.array_split(
            query_rows, len(query_rows) * len(entry_rows) // _SCORES_PER_BATCH + 1
        ):
            scores = queries.vectors[batch] @ entries.vectors[entry_rows].T
            scores[queries.ids[batch, None] == entries.ids[entry_rows]] = -np.inf
            top_scores[batch] = np.partition(
                np.hstack([top_scores[batch], scores]), -k
            )[:, -k:]
            query_pos, entry_pos = np.nonzero(
                scores >= top_scores[batch, :1] - _EPSILON
            )
            pairs.append(np.stack([batch[query_pos], entry_rows[entry_pos]]))
            approx_scores.append(scores[query_pos, entry_pos])

    query_idx, entry_idx = np.hstack(pairs)
    is_candidate = np.concatenate(approx_scores) >= top_scores[query_idx, 0] - _EPSILON
    query_idx = query_idx[is_candidate]
    entry_idx = entry_idx[is_candidate]
    cosine = np.einsum(
        "ij,ij->i", queries.vectors[query_idx], entries.vectors[entry_idx]
    )
    top_idx = _top_k_per_group(k, query_idx, -cosine, entries.ids[entry_idx])
    return query_idx[top_idx], entry_idx[top_idx], cosine[top_idx]
