"""TF-IDF model: a vocabulary of the most frequent terms and their weights.

Fitting takes one pass and one shuffle of partial term counts. Applying the model is a projection
that runs in the JVM with no shuffle, on both batch and streaming DataFrames.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrays import array_literal
from starsift.functions.text import tokens
from starsift.operators.terms import (
    VOCABULARY_SIZE,
    top_term_statistics,
    term_statistics,
)
from starsift.plans.sizing import create_local_df
from starsift.sources.files import overwrite_table

MODEL_SCHEMA = "term_index int, term string, term_count long, doc_freq long, doc_count long, idf double"
FEATURE_SCHEMA = (
    "review_id long, text string, feature_count int, feature_indices array<int>, "
    "feature_terms array<string>, feature_weights array<float>, rating double"
)
FEATURE_COLUMNS = [field.split()[0] for field in FEATURE_SCHEMA.split(", ")]

# Spark rejects an empty vocabulary. Tokens never contain spaces, so this term matches nothing.
_PLACEHOLDER_VOCABULARY = (" ",)


@dataclass(frozen=True)
class TfidfModel:
    """Vocabulary in index order, with term counts, document frequencies and the corpus size."""

    terms: tuple[str, ...]
    term_counts: tuple[int, ...]
    doc_freqs: tuple[int, ...]
    doc_count: int

    @classmethod
    def fit(cls, reviews: DataFrame, vocab_size: int = VOCABULARY_SIZE) -> "TfidfModel":
        """Fit on cleaned reviews. Ties are broken by code point, so partitioning has no effect."""
        return cls.from_statistics(term_statistics(reviews), vocab_size)

    @classmethod
    def from_statistics(
        cls, stats: DataFrame, vocab_size: int = VOCABULARY_SIZE
    ) -> "TfidfModel":
        """Build a model from the ``vocab_size`` most frequent terms in ``term_statistics`` output."""
        rows = top_term_statistics(stats, vocab_size).collect()
        return cls._from_rows(rows[1:], rows[0].doc_freq if rows else 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        """Load a model written by ``save``."""
        rows = sorted(read_model_table(spark, path).collect())
        return cls._from_rows(rows, rows[0].doc_count if rows else 0)

    @classmethod
    def _from_rows(cls, rows: Sequence[Row], doc_count: int) -> "TfidfModel":
        columns = (
            tuple(row[name] for row in rows)
            for name in ("term", "term_count", "doc_freq")
        )
        return cls(*columns, doc_count)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the model as a table, overwriting any existing one, and return that table."""
        return overwrite_table(self.to_frame(spark).coalesce(1), path)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per term, in ``MODEL_SCHEMA``."""
        entries = zip(
            self.terms, self.term_counts, self.doc_freqs, self.idf, strict=True
        )
        rows = [
            (index, term, term_count, doc_freq, self.doc_count, idf)
            for index, (term, term_count, doc_freq, idf) in enumerate(entries)
        ]
        return create_local_df(spark, rows, MODEL_SCHEMA)

    @cached_property
    def idf(self) -> tuple[float, ...]:
        """Each term's smoothed inverse document frequency; zero if it is in every review."""
        return tuple(
            math.log((self.doc_count + 1) / (freq + 1)) for freq in self.doc_freqs
        )

    @property
    def width(self) -> int:
        """The dimension of this model's ML vectors."""
        return len(self.terms or _PLACEHOLDER_VOCABULARY)

    def terms_at(self, indices: Column | str) -> Column:
        """Look up the terms for an array of term indices, preserving order."""
        vocabulary = array_literal(self.terms, "string")
        return F.transform(indices, lambda index: vocabulary[index])

    def count_vectors(self, reviews: DataFrame) -> DataFrame:
        """Add ``vector``, a sparse ML vector of the term counts in ``text``."""
        vectorized = self._counter.transform(
            reviews.withColumn("_tokens", tokens("text"))
        )
        # Clear the transformer's per-dimension metadata, which would bloat every query plan.
        return vectorized.drop("_tokens").withMetadata("vector", {})

    def weight_vectors(self, reviews: DataFrame) -> DataFrame:
        """Add ``vector``, the term counts scaled by IDF. Zero-weight entries are retained."""
        idf_scaler = ElementwiseProduct(scalingVec=Vectors.dense(self.idf or [0.0]))
        return _transform_vector(self.count_vectors(reviews), idf_scaler)

    def unit_vectors(self, reviews: DataFrame) -> DataFrame:
        """Add ``vector``, the L2-normalized TF-IDF weights. All-zero vectors are left unchanged."""
        return _transform_vector(self.weight_vectors(reviews), Normalizer())

    def features(self, reviews: DataFrame, weight_type: str = "float") -> DataFrame:
        """Add ``feature_count`` and the parallel arrays of indices, terms and weights."""
        return unpack_vectors(self.weight_vectors(reviews)).select(
            *reviews.columns,
            F.size("indices").alias("feature_count"),
            F.col("indices").alias("feature_indices"),
            self.terms_at("indices").alias("feature_terms"),
            F.col("weights").cast(f"array<{weight_type}>").alias("feature_weights"),
        )

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            list(self.terms or _PLACEHOLDER_VOCABULARY),
            inputCol="_tokens",
            outputCol="vector",
        )


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model as a table with one row per term."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def unpack_vectors(df: DataFrame, values_col: str = "weights") -> DataFrame:
    """Replace the sparse ``vector`` with array columns: ascending ``indices`` and their values."""
    fields = F.unwrap_udt("vector")
    return df.withColumns(
        {"indices": fields["indices"], values_col: fields["values"]}
    ).drop("vector")


def build_feature_table(
    reviews: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a model on cleaned reviews and return their features in ``FEATURE_SCHEMA``."""
    return TfidfModel.fit(reviews, vocab_size).features(reviews).select(FEATURE_COLUMNS)


def _transform_vector(
    df: DataFrame, transformer: ElementwiseProduct | Normalizer
) -> DataFrame:
    transformed = transformer.setInputCol("vector").setOutputCol("_next").transform(df)
    return transformed.drop("vector").withColumnRenamed("_next", "vector")
