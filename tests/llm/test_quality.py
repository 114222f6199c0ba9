"""Tests for the quality classifier on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from starsift.llm import quality, queries
from starsift.llm.kernels.network import Network, sigmoid
from starsift.llm.kernels.random_indexing import DIMENSIONS, ContextSums, WordVectors
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.helpers import collect_column
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_doc_df,
    random_text,
    read_rows,
    with_edge_case_rows,
    write_corpus,
)


def make_label_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_words_with_shared_contexts_have_similar_vectors():
    contexts = ContextSums()
    contexts.add(
        [b"the cat sat", b"the dog sat", b"my cat ran", b"my dog ran", b"pay tax now"]
    )
    cat, dog, tax = WordVectors(contexts.sums).pool([b"cat", b"dog", b"tax"])[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(cat @ cat) and cat @ tax < 0.5 * (cat @ cat)


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 12))
    labels = rng.random(6000) < sigmoid(3 * features[:, 0] * features[:, 1])
    predicted = Network.fit(features[:1500], labels[:1500]).probabilities(
        features[1500:]
    )
    for bin_mask in (predicted < 0.3, predicted > 0.7):
        assert bin_mask.sum() > 500
        assert labels[1500:][bin_mask].mean() == pytest.approx(
            predicted[bin_mask].mean(), abs=0.06
        )


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    labels = dict(read_rows(sample_corpus, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_corpus).collect()
    assert all(
        row[1:] == (is_held_out(row.doc_id), row.score, row.score >= 0.7)
        for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    reversed_docs = read_rows(sample_corpus, "documents", "doc_id", "text")[::-1]
    assert_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, reversed_docs, flipped_labels)
        ),
        scores,
    )


def test_edge_case_scores_depend_only_on_full_text(spark):
    rng = random.Random(0)

    def make_low_quality_text(num_words):
        return random_text(rng, num_words).upper().replace(" ", "!! ")

    texts = [
        (make_low_quality_text if i % 3 == 0 else lambda n: random_text(rng, n))(20 + i)
        for i in range(150)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            f"{random_text(rng, 3000)} {make_low_quality_text(60_000)}",
            random_text(rng, 60_000),
        ]
    )
    labels = [(i, int(i % 3 > 0)) for i in range(120)] + [
        (5, 0),
        (6, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = make_doc_df(spark, rows)
    model = quality.fit_quality_model(
        docs_df, make_label_df(spark, labels), max_training_rows=100
    )
    scores = collect_column(quality.score_quality(docs_df, model), "score")
    assert [score >= 0.7 for score in scores[120:152]] == [
        i % 3 > 0 for i in range(120, 152)
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert len(set(scores[152:156])) == 1 and scores[0] == scores[-3]
    expected = [
        (*row, *CLASHING_COLUMNS) for row, score in zip(rows, scores) if score >= 0.7
    ]
    assert_rows(quality.filter_by_quality(docs_df, model), expected)


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_doc_df(spark, [(0, "some text"), (1, None)])
    model = quality.fit_quality_model(docs_df, make_label_df(spark, labels))
    assert collect_column(quality.score_quality(docs_df, model), "score") == [
        score,
        score,
    ]
