"""Text quality classifier trained on a labelled subset of documents.

Word vectors are built by random indexing over the whole corpus, which needs no labels. They are
pooled per document and scored by a small network with calibrated probabilities. A document's score
depends only on its text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import corpus
from starsift.llm.kernels.network import Network
from starsift.llm.kernels.ragged import to_list_rows, to_matrix, slice_by_bytes
from starsift.llm.kernels.random_indexing import (
    DIMENSIONS,
    FEATURE_COUNT,
    WORD_HASH_BUCKETS,
    ContextSums,
    WordVectors,
)
from starsift.llm.sharing import broadcast_model
from starsift.plans.scratch import materialize
from starsift.plans.top import hash_sample

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.7


class QualityModel(NamedTuple):
    """The word vectors and network used for scoring, about 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Build word vectors from all ``docs`` and train on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The network is trained on at most ``max_training_rows`` labelled documents, sampled by id hash
    for reproducibility. Null, unmatched and conflicting labels are ignored, and documents that
    share an id produce a single example. With no negative examples every text scores 1; with only
    negative examples, 0.
    """
    vectors = _build_word_vectors(docs)
    network = Network.fit(
        *_collect_training_data(docs, labels, vectors, max_training_rows)
    )
    # Arrow would otherwise retain the training data's memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite a ``score`` column with the probability that the text is high quality.

    Every row is scored on its full text, without a shuffle. Null, empty and blank texts are all
    scored as text with no words. Identical texts get identical scores.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return docs.filter(_score_column(docs, model) >= min_score)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, tuple(model))

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        vectors, network = model_bc.value
        scores = np.empty(len(texts))
        for row_slice in slice_by_bytes(texts):
            scores[row_slice] = network.probabilities(
                vectors.pool(texts[row_slice].to_pylist())
            )
        return pa.array(scores)

    return quality_score(corpus.text_bytes())


def _build_word_vectors(docs: DataFrame) -> WordVectors:
    """Sum word contexts across the corpus. Each task emits at most ``WORD_HASH_BUCKETS`` rows."""
    sum_cols = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = ContextSums()
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                contexts.add(batch["text"][row_slice].to_pylist())
        nonzero_buckets = np.flatnonzero(contexts.sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *contexts.sums[nonzero_buckets].T], ["row", *sum_cols]
        )

    schema = ", ".join(f"{name} long" for name in ("row", *sum_cols))
    partial_sums = docs.select(corpus.text_bytes()).mapInArrow(sum_contexts, schema)
    buckets, *totals = partial_sums.groupBy("row").sum(*sum_cols).toArrow().columns
    sums = np.zeros((WORD_HASH_BUCKETS, DIMENSIONS))
    sums[buckets.to_numpy()] = np.column_stack(totals)
    return WordVectors(sums)


def _collect_training_data(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect pooled features and labels for up to ``max_rows`` documents, ordered by id."""
    texts = docs.select(corpus.doc_id(), corpus.text_bytes())
    valid_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(corpus.doc_id())
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(texts, "doc_id", "semi")
    )
    sample = hash_sample(valid_labels, "doc_id", max_rows, valid_labels.count())
    vectors_bc = broadcast_model(docs.sparkSession, vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                pooled = vectors_bc.value.pool(batch["text"][row_slice].to_pylist())
                features = to_list_rows(
                    pooled.ravel(), np.arange(len(pooled) + 1) * FEATURE_COUNT
                )
                yield batch[row_slice].select(["doc_id", "quality"]).append_column(
                    "features", features
                )

    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .mapInArrow(
            extract_features, "doc_id long, quality double, features array<float>"
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        to_matrix(examples["features"], FEATURE_COUNT),
        examples["quality"].to_numpy() == 1,
    )
