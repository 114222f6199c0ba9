"""Cleaning, labelling and counting reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import array_literal
from starsift.functions.numbers import is_finite
from starsift.functions.ratings import sentiment


def is_complete() -> Column:
    """Check whether a review has a product id and a finite rating. Text is optional."""
    rating = F.col("rating")
    return F.col("product_id").isNotNull() & rating.isNotNull() & is_finite(rating)


def fill_missing_text(reviews: DataFrame) -> DataFrame:
    """Replace null ``text`` values with empty strings."""
    return reviews.withColumn("text", F.coalesce("text", F.lit("")))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop incomplete reviews and fill missing text. Other columns pass through unvalidated."""
    return fill_missing_text(reviews).filter(is_complete())


def count_cleaning_outcomes(reviews: DataFrame) -> DataFrame:
    """Return the ``review_count`` per cleaning ``outcome``, using the first rule that matches."""
    outcome = (
        F.when(F.col("product_id").isNull(), "dropped_no_product")
        .when(F.col("rating").isNull(), "dropped_no_rating")
        .when(~is_complete(), "dropped_rating_not_finite")
        .when(F.col("text").isNull(), "kept_text_filled")
        .otherwise("kept")
    )
    return reviews.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("review_count")
    )


def with_row_id(df: DataFrame, id_col: str = "uid") -> DataFrame:
    """Add a unique, non-negative 64-bit id that depends on no column and needs no shuffle."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def with_sentiment(reviews: DataFrame) -> DataFrame:
    """Add a ``sentiment`` column derived from the rating."""
    return reviews.withColumn("sentiment", sentiment())


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Return the ``review_count`` of complete reviews per ``rating``, by ascending rating."""
    counts = (
        reviews.filter(is_complete())
        .groupBy("rating")
        .agg(F.count("*").alias("review_count"))
    )
    return counts.orderBy("rating")


def length_quantiles(reviews: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute nearest-rank ``review_length`` percentiles of non-empty texts for each rating.

    Lengths are small integers, so a histogram is cheaper than a quantile sketch, merges in parallel
    and is exact. The window processes one row per distinct length, not one per review.
    """
    rating_window = Window.partitionBy("rating")
    threshold = F.col("review_count") * F.col("pct")
    scaled_cumsum = 100 * F.col("up_to_here")
    return (
        reviews.filter(is_complete() & (F.col("text") != ""))
        .groupBy("rating", F.length("text").alias("review_length"))
        .count()
        .withColumn(
            "up_to_here", F.sum("count").over(rating_window.orderBy("review_length"))
        )
        .withColumn("review_count", F.sum("count").over(rating_window))
        .withColumn("pct", F.explode(array_literal(percentiles, "int")))
        .filter(
            (scaled_cumsum >= threshold)
            & (scaled_cumsum - 100 * F.col("count") < threshold)
        )
        .select("rating", "pct", "review_count", "review_length")
    )
