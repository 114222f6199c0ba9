"""Tests for inverted multi-index search, checked against brute-force search in NumPy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsift.llm import nearest_neighbours as ann
from starsift.llm import queries
from starsift.llm.kernels.multi_index import Codebooks
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.helpers import collect_column
from tests.llm.corpora import read_rows


def make_vector_df(spark, rows):
    schema = (
        "vec_id long, embedding array<double>, cell string, shard string, place string"
    )
    return create_local_df(spark, [(*row, "x", "y", "z") for row in rows], schema)


def brute_force_cosines(rows, query_ids):
    """Return each query's cosine similarity to every other vector, by id and nearest first."""
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    return {
        query_id: dict(
            sorted(
                (
                    (vec_id, float(unit_vectors[query_id] @ vec))
                    for vec_id, vec in unit_vectors.items()
                    if vec_id != query_id
                ),
                key=lambda pair: (-round(pair[1], 13), pair[0]),
            )
        )
        for query_id in query_ids
    }


def exact_neighbour_rows(ground_truth):
    return [
        (query_id, rank, *pair)
        for query_id, similarities in ground_truth.items()
        for rank, pair in enumerate(list(similarities.items())[:5], start=1)
    ]


def check_and_compute_recall(result_df, ground_truth):
    """Validate ranks and scores, then return recall@5 against the ground truth."""
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id]) and score == pytest.approx(
            ground_truth[query_id][vec_id], abs=1e-12
        )
    assert all(
        neighbours[q] == [v for v in ground_truth[q] if v in neighbours[q]][:5]
        for q in ground_truth
    )
    assert all(len(neighbours[query_id]) == 5 for query_id in ground_truth)
    return np.mean(
        [
            vec_id in neighbours[query_id]
            for query_id, _, vec_id, _ in exact_neighbour_rows(ground_truth)
        ]
    )


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    vector = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    cells_by_distance = np.argsort(np.linalg.norm(centroids - vector, axis=1)).tolist()
    assert list(codebooks.traverse(vector)) == cells_by_distance
    assert codebooks.cells(vector[None]) == cells_by_distance[0]


def test_recall_on_sample_embeddings(spark, sample_corpus):
    rows = read_rows(sample_corpus, "embeddings", "vec_id", "embedding")
    ground_truth = brute_force_cosines(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    assert (
        check_and_compute_recall(
            queries.embedding_neighbours(spark, sample_corpus), ground_truth
        )
        >= 0.9
    )


def test_splits_skewed_cell_and_reaches_recall_with_few_probes(spark, monkeypatch):
    for name, value in {
        "SHARD_COMPONENTS": 8000,
        "BLOCK_QUERIES": 50,
        "MIN_PROBES": 1,
    }.items():
        monkeypatch.setattr(ann, name, value)
    rng = np.random.default_rng(1)
    matrix = rng.normal(rng.normal(size=(40, 16))[rng.integers(40, size=6000)], 0.5)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vector_df(spark, rows)
    ground_truth = brute_force_cosines(rows, range(0, 6000, 50))
    index = ann.build_index(vectors_df, sample_components=30_000)
    shard_sizes = collect_column(index.entries.groupBy("shard").count(), "count")
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 600

    queries_df = vectors_df.filter("vec_id % 50 = 0")
    probes = ann.tune_probe_count(index, queries_df, 5, 0.96, sample=60)
    approx_df = ann.search(index, queries_df, 5, probes)
    exact_df = ann.exact_search(index, queries_df, 5)
    assert probes < 0.25 * np.count_nonzero(np.diff(index.cell_offsets))
    assert_rows(exact_df.drop("cell"), exact_neighbour_rows(ground_truth))
    assert (
        0.9
        <= check_and_compute_recall(approx_df, ground_truth)
        == pytest.approx(ann.measure_recall(approx_df, exact_df))
    )


def test_shard_is_replicated_only_for_its_own_query_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(ann, "BLOCK_QUERIES", 100)
    schema = "vec_id long, shard long"
    probes_df = create_local_df(
        spark, [(i, 0 if i < 950 else 1) for i in range(1000)], schema
    )
    entries_df = create_local_df(spark, [(i, i) for i in range(3)], schema)
    query_counts, entry_counts = (
        Counter((row.shard, row.block) for row in df.collect())
        for df in ann.assign_query_blocks(probes_df, entries_df)
    )
    assert entry_counts == dict.fromkeys(
        [*((0, block) for block in range(10)), (1, 0)], 1
    )
    assert (
        query_counts.keys() == entry_counts.keys()
        and query_counts.total() == 1000
        and max(query_counts.values()) < 140
    )


def test_float32_vectors_are_stored_as_float_and_scored_as_double(spark):
    matrix = np.random.default_rng(2).normal(size=(40, 6)).astype(np.float32)
    rows = list(enumerate(matrix.tolist()))
    index = ann.build_index(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    assert dict(index.entries.dtypes)["embedding"] == "array<float>"
    result_df = ann.search(index, make_vector_df(spark, rows), 5, probes=64)
    assert (
        check_and_compute_recall(result_df, brute_force_cosines(rows, range(40))) == 1
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(-50, [1, 0, 0]), (1, [2, 1, 0]), (2, [4, 2, 0]), (3, [-1, 0, 1])]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
        [1],
    ]
    edge_cases = [
        (3, [-1e300, 0.0, 1e300]),
        (1, [9.0, 9.0, 9.0]),
        valid_rows[0],
        (None, [1.0, 1.0, 1.0]),
    ]
    vectors_df = make_vector_df(
        spark, [*valid_rows[:3], *enumerate(invalid_vectors, start=10), *edge_cases]
    )
    expected = exact_neighbour_rows(brute_force_cosines(valid_rows, dict(valid_rows)))
    assert_rows(ann.nearest_neighbours(vectors_df, vectors_df, 5), expected)


def test_handles_one_dimensional_vectors(spark):
    vectors_df = make_vector_df(spark, [(0, [2.0]), (1, [-3.0])])
    assert_rows(
        ann.nearest_neighbours(vectors_df, vectors_df, 5),
        [(0, 1, 1, -1.0), (1, 1, 0, -1.0)],
    )
