"""Tests for the grouped prefix-filter Jaccard join, checked against an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest

from starsift.llm import components, jaccard_join
from starsift.llm.steps import IntermediateStore
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_doc_df,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
    words,
)


def brute_force_clusters(rows, shingle_size=5, percent=80):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and labels[i] != labels[j] and 100 * len(a & b) >= percent * len(a | b):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    label_id_pairs = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_ids = dict(sorted(label_id_pairs, reverse=True))
    return [
        (row[0], len(shingles), min_ids.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicates(rng):
    """Generate borderline near-duplicates, with and without originals, plus a chain of edits."""
    texts = []
    for length, include_original in (
        (150, True),
        (120, False),
        (30, True),
        (900, False),
    ):
        text = random_text(rng, length)
        texts += [text] * 20 * include_original
        texts += [
            apply_random_edits(rng, text, rng.randint(1, 1 + length // 35))
            for _ in range(50)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 14))
    shared_prefix = random_text(rng, 80)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(5, 30))}" for _ in range(50)
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_on_edge_cases_and_exact_threshold(spark):
    rng = random.Random(0)
    base_words = words(rng, 14)
    long_text = random_text(rng, 50_000)
    texts = [" ".join(base_words[:count]) for count in (14, 12, 10, 4, 3)]
    texts += ["ONE", "two\nWORDS", "é", "É", "", "a " * 9, "a " * 900]
    texts += [long_text, f"{long_text} more"]
    rows = with_edge_case_rows(texts + make_near_duplicates(rng))
    expected = brute_force_clusters(rows)
    assert expected[:3] == [(0, 10, 0), (1, 8, 0), (2, 6, 2)]
    assert_rows(
        jaccard_join.cluster_near_duplicates(make_doc_df(spark, rows)), expected
    )


def test_join_with_small_tiles_finds_all_edges_without_hub_candidates(
    spark, as_if_large, monkeypatch
):
    hub_candidates = jaccard_join._hub_candidates
    monkeypatch.setattr(
        jaccard_join, "_hub_candidates", lambda *args: hub_candidates(*args).limit(0)
    )
    overrides = {
        "SHEET_BYTES": 50_000,
        "BUCKET_BYTES": 80_000,
        "TILE_ROWS": 16,
        "FIRST_PARTNERS": 2,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = list(enumerate(make_near_duplicates(random.Random(1))))
    clusters_df = jaccard_join.cluster_near_duplicates(make_doc_df(spark, rows), 3, 88)
    assert_rows(clusters_df, brute_force_clusters(rows, 3, 88))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = random_text(random.Random(2), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, "unlike"),
        (None, text),
    ]
    rows += [(8, None), (9, None), (10, "")]
    deduped_df = jaccard_join.drop_near_duplicates(make_doc_df(spark, rows))
    assert_rows(
        deduped_df, [(*row, *CLASHING_COLUMNS) for row in [*rows[2:4], *rows[5:]]]
    )


def test_connected_components_of_long_chains_and_large_star(spark):
    nodes = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(nodes),
        *pairwise(range(300, 600)),
        *((leaf, 999) for leaf in range(600, 1000)),
    ]
    with IntermediateStore(spark) as store:
        edges_df = create_local_df(spark, edges, "a long, b long")
        roots_df = components.merge_components(
            components.empty_roots(spark), edges_df, store
        )
        expected = [(node, min(600, node // 300 * 300)) for node in range(1000)]
        assert_rows(roots_df, [(node, root) for node, root in expected if node != root])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join.cluster_near_duplicates(make_doc_df(spark, []), percent=0)
