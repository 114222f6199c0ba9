"""Correlation between product price and review length.

Correlations are computed over *points*: one per catalogue row with a finite price, pairing that
``price`` with the product's ``avg_review_length``. Reviews are aggregated to one row per product
before the join, so heavily reviewed products neither skew the join nor carry extra weight.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import finite_or_null, is_finite
from starsift.functions.statistics import pearson
from starsift.functions.text import text_length
from starsift.operators.reviews import is_complete, with_sentiment
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import with_offset
from starsift.plans.scratch import materialize

LENGTH, PRICE = AXES = ("avg_review_length", "price")


def review_lengths(
    reviews: DataFrame, *group_cols: str, count_empty: bool = False
) -> DataFrame:
    """Aggregate reviews by product and any additional ``group_cols``.

    Returns ``review_count``, ``text_count``, ``avg_review_length`` and ``mean_rating``. Unrated
    reviews are included. Null texts are excluded from the mean length, as are empty ones unless
    ``count_empty`` is set.
    """
    length = F.length("text") if count_empty else text_length("text")
    return reviews.groupBy("product_id", *group_cols).agg(
        F.count("*").alias("review_count"),
        F.count(length).alias("text_count"),
        F.avg(length).alias(LENGTH),
        F.avg(finite_or_null(F.col("rating"))).alias("mean_rating"),
    )


def filter_priced_products(products: DataFrame) -> DataFrame:
    """Return catalogue rows with a non-null product id and a finite price."""
    return products.filter(F.col("product_id").isNotNull() & is_finite(F.col(PRICE)))


def join_with_prices(lengths: DataFrame, products: DataFrame) -> DataFrame:
    """Join non-null per-product ``lengths`` to priced products, keeping all columns."""
    non_null_lengths = lengths.filter(F.col(LENGTH).isNotNull())
    return lookup_join(
        filter_priced_products(products), non_null_lengths, ["product_id"]
    )


def length_price_points(
    reviews: DataFrame, products: DataFrame, count_empty: bool = False
) -> DataFrame:
    """Build the (length, price) points, keeping the catalogue columns for traceability."""
    lengths = review_lengths(reviews, count_empty=count_empty)
    return join_with_prices(lengths.select("product_id", LENGTH), products)


def pearson_agg_columns(x: str = LENGTH, y: str = PRICE) -> list[Column]:
    """Return the ``pair_count`` and ``pearson_r`` aggregate expressions."""
    return [F.count("*").alias("pair_count"), pearson(x, y).alias("pearson_r")]


def compute_pearson_correlation(points: DataFrame) -> DataFrame:
    """Return one row with ``pearson_r`` (null if undefined) and ``pair_count``."""
    return points.agg(*pearson_agg_columns()).select("pearson_r", "pair_count")


def compute_moments(points: DataFrame) -> DataFrame:
    """Return one row with the count, raw sums and means of length (x) and price (y)."""
    x, y = map(F.col, AXES)
    sums = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    return points.agg(
        F.count("*").alias("pair_count"),
        *(F.sum(value).alias(f"sum_{name}") for name, value in sums.items()),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
    )


def correlate_by_category(points: DataFrame) -> DataFrame:
    """Compute the mean length, mean price and Pearson correlation for each category."""
    pair_count, pearson_r = pearson_agg_columns()
    category = F.explode(F.array_distinct(F.array_compact("categories"))).alias(
        "category"
    )
    return (
        points.select(category, *AXES)
        .groupBy("category")
        .agg(
            pair_count,
            F.avg(LENGTH).alias("mean_length"),
            F.avg(PRICE).alias("mean_price"),
            pearson_r,
        )
    )


def correlate_by_sentiment(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per sentiment, using only that sentiment's review lengths."""
    non_empty_reviews = with_sentiment(
        reviews.filter(is_complete() & (F.col("text") != ""))
    )
    # At most three entries per product, one for each sentiment.
    lengths = (
        review_lengths(non_empty_reviews, "sentiment")
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("sentiment", LENGTH)).alias("lengths"))
    )
    return (
        lookup_join(
            filter_priced_products(products).select("product_id", PRICE),
            lengths,
            ["product_id"],
        )
        .select(PRICE, F.inline("lengths"))
        .groupBy("sentiment")
        .agg(*pearson_agg_columns())
    )


def compute_correlation_matrix(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute pairwise correlations of length, rating, price and review count on rated products."""
    measures = {
        "avg_length": LENGTH,
        "avg_rating": "mean_rating",
        "price": PRICE,
        "review_count": "review_count",
    }
    rated = review_lengths(reviews).filter(F.col("mean_rating").isNotNull())
    cells = [
        F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            *pearson_agg_columns(measures[measure_a], measures[measure_b]),
        )
        for measure_a, measure_b in combinations(measures, 2)
    ]
    points = join_with_prices(rated, products)
    return points.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def compute_spearman_correlation(points: DataFrame) -> DataFrame:
    """Return one row with ``spearman_rho`` and ``pair_count``, using average ranks for ties.

    Only distinct values are ranked, so even a very common price contributes one row to the sort.
    """
    ranked = points = materialize(points.select(*AXES))
    for axis in AXES:
        values = with_offset(points.groupBy(axis).count(), [axis], weight="count")
        rank = (F.col("offset") + (F.col("count") + 1) / 2).alias(f"{axis}_rank")
        ranks = values.select(axis, "count", rank)
        ranked = lookup_join(ranked, ranks, [axis], frequency="count").drop("count")
    rho = pearson(*(f"{axis}_rank" for axis in AXES))
    return ranked.agg(rho.alias("spearman_rho"), F.count("*").alias("pair_count"))
