"""Term statistics over cleaned reviews, for any number of distinct terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import value_counts
from starsift.functions.ratings import SENTIMENTS, sentiment
from starsift.functions.text import tokens
from starsift.plans.ordering import with_offset
from starsift.plans.scratch import checkpoint, materialize
from starsift.plans.top import top_n_rows

VOCABULARY_SIZE = 1000

# Tokens are never empty, so the empty string is a safe sentinel. Every review emits it with no
# occurrences, so its document frequency gives the total review count in the same pass.
CORPUS_TERM = ""


def frequency_sort_order() -> list[Column]:
    """Return the vocabulary sort order: descending count, with ties in code point order."""
    return [F.desc("term_count"), F.asc("term")]


def inverse_document_frequency(doc_count: Column | int, doc_freq: Column) -> Column:
    """Compute the smoothed IDF, which is zero for a term found in every document."""
    return F.log((doc_count + 1) / (doc_freq + 1))


def tokenize(reviews: DataFrame) -> DataFrame:
    """Add each review's ``tokens`` and their ``token_count``."""
    return reviews.withColumn("tokens", tokens("text")).withColumn(
        "token_count", F.size("tokens")
    )


def explode_distinct_terms() -> Column:
    """Explode ``text`` into one ``term`` row per distinct token, plus one for ``CORPUS_TERM``."""
    return F.explode(F.array_union(tokens("text"), F.array(F.lit(CORPUS_TERM)))).alias(
        "term"
    )


def term_counts(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``term_count`` of each ``term``, overall or grouped by ``group_cols``."""
    occurrences = reviews.select(*group_cols, F.explode(tokens("text")).alias("term"))
    return occurrences.groupBy(*group_cols, "term").agg(
        F.count("*").alias("term_count")
    )


def review_term_counts(reviews: DataFrame) -> DataFrame:
    """Return the ``term_count`` per ``review_id`` and ``term``, without a shuffle."""
    counts = F.inline(value_counts(tokens("text"))).alias("term", "term_count")
    return reviews.select("review_id", counts)


def _explode_term_events(
    reviews: DataFrame, label: Column, *sentinels: Column
) -> DataFrame:
    """Explode each review into a row per token, plus a row per distinct term and sentinel.

    ``occurrence`` is true for the token rows; the others count towards document frequency.
    """
    tokens_col = F.col("tokens")
    events = F.concat(tokens_col, F.array_distinct(tokens_col), "marks")
    sentinels = F.array(F.lit(CORPUS_TERM), *sentinels).alias("marks")
    return (
        reviews.select(label.alias("label"), sentinels, tokens("text").alias("tokens"))
        .select("label", "marks", "tokens", F.size(tokens_col).alias("token_count"))
        .select("label", "token_count", F.posexplode(events).alias("place", "term"))
        .select(
            "label", "term", (F.col("place") < F.col("token_count")).alias("occurrence")
        )
    )


def term_statistics(
    reviews: DataFrame, weight: Column | None = None, *sentinels: Column
) -> DataFrame:
    """Compute ``term_count`` and ``doc_freq`` for every term and ``CORPUS_TERM`` in one pass.

    Each review counts ``weight`` times; -1 retracts it from earlier totals. ``sentinels`` are extra
    terms emitted per review in the same way as ``CORPUS_TERM``, and must not collide with a token.
    """
    row_weight = F.col("label")
    is_occurrence = F.col("occurrence")
    return (
        _explode_term_events(
            reviews, F.lit(1) if weight is None else weight, *sentinels
        )
        .groupBy("term")
        .agg(
            F.sum(F.when(is_occurrence, row_weight).otherwise(0)).alias("term_count"),
            F.sum(F.when(is_occurrence, 0).otherwise(row_weight)).alias("doc_freq"),
        )
    )


def term_and_rating_statistics(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``term_statistics`` and the ``review_count`` per ``rating`` in a single pass."""
    statistics = materialize(
        term_statistics(reviews, None, F.concat(F.lit(" "), "rating"))
    )
    is_rating = F.col("term").startswith(" ")
    by_rating = statistics.filter(is_rating).groupBy(
        F.col("term").cast("double").alias("rating")
    )
    return statistics.filter(~is_rating), by_rating.agg(
        F.sum("doc_freq").alias("review_count")
    )


def term_statistics_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute ``term_statistics`` with an additional count column named after each sentiment.

    Each holds the term's occurrences for that sentiment, or the review count for ``CORPUS_TERM``.
    """
    is_occurrence = F.col("occurrence")
    should_count = is_occurrence | (F.col("term") == CORPUS_TERM)
    sentiment_code = F.array_position(F.array(*map(F.lit, SENTIMENTS)), sentiment())
    sentiment_counts = [
        F.count_if(should_count & (F.col("label") == code)).alias(name)
        for code, name in enumerate(SENTIMENTS, start=1)
    ]
    return (
        _explode_term_events(reviews, sentiment_code)
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("term_count"),
            F.count_if(~is_occurrence).alias("doc_freq"),
            *sentiment_counts,
        )
    )


def top_term_statistics(statistics: DataFrame, size: int) -> DataFrame:
    """Return the ``CORPUS_TERM`` row followed by the ``size`` most frequent terms, in order."""
    observed_terms = statistics.filter(F.col("doc_freq") > 0)
    return top_n_rows(
        observed_terms,
        [F.col("term") != CORPUS_TERM, *frequency_sort_order()],
        size + 1,
    )


def build_vocabulary(reviews: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the top ``size`` terms as ``term_index`` (0-based), ``term`` and ``term_count``."""
    top_terms = top_n_rows(term_counts(reviews), frequency_sort_order(), size)
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("term_count"), "term", "term_count"))
    )
    return (
        top_terms.agg(ranked.alias("ranked"))
        .select(F.posexplode("ranked").alias("term_index", "entry"))
        .select("term_index", "entry.term", "entry.term_count")
    )


def rank_terms(reviews: DataFrame) -> tuple[DataFrame, int]:
    """Return all term statistics with a frequency-ranked ``term_index``, and the review count."""
    statistics = checkpoint(term_statistics(reviews))
    is_corpus = F.col("term") == CORPUS_TERM
    doc_count = statistics.filter(is_corpus).agg(F.sum("doc_freq")).first()[0] or 0
    ranked = with_offset(statistics.filter(~is_corpus), frequency_sort_order())
    return ranked.withColumnRenamed("offset", "term_index").drop("total"), doc_count
