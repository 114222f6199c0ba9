"""Queries for analysing the correlation between review length and price."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import (
    correlation,
    products,
    resampling,
    scatter,
    stability,
    trend,
)
from starsift.queries import sql
from starsift.queries.inputs import load_points
from starsift.sources import tables


def _read_reviews_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read_reviews(spark, data_dir), tables.read_products(spark, data_dir)


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean review length in characters."""
    return correlation.review_lengths(tables.read_reviews(spark, data_dir)).drop(
        "mean_rating"
    )


AVG_REVIEW_LENGTH_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.LENGTHS}
SELECT product_id, review_count, text_count, avg_review_length FROM lengths"""


def length_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each priced catalogue row to its mean review length, keeping the source keys."""
    return load_points(spark, data_dir).select(
        "doc_key", "product_id", *correlation.AXES
    )


LENGTH_PRICE_JOIN_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS}
SELECT doc_key, product_id, avg_review_length, price FROM points"""


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of mean review length and price from the source tables."""
    return correlation.compute_pearson_correlation(load_points(spark, data_dir))


PEARSON_CORRELATION_SQL = f"WITH {sql.REVIEW_SOURCE}, {sql.POINTS} {sql.COEFFICIENT}"


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sums and means underlying the correlation coefficient."""
    return correlation.compute_moments(load_points(spark, data_dir))


PAIR_MOMENTS_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS}
SELECT count(*) AS pair_count, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * x) AS sum_xx,
       sum(y * y) AS sum_yy, sum(x * y) AS sum_xy, avg(x) AS mean_x, avg(y) AS mean_y
FROM (SELECT avg_review_length AS x, price AS y FROM points)"""


def correlation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length-price correlation for each product category."""
    return correlation.correlate_by_category(load_points(spark, data_dir))


CORRELATION_BY_CATEGORY_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS}
SELECT category, count(*) AS pair_count, avg(avg_review_length) AS mean_length,
       avg(price) AS mean_price, {sql.PEARSON} AS pearson_r
FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM points) GROUP BY category"""


def correlation_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation separately for positive, neutral and negative reviews."""
    return correlation.correlate_by_sentiment(
        *_read_reviews_and_products(spark, data_dir)
    )


CORRELATION_BY_SENTIMENT_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.CLEAN_REVIEWS},
lengths AS (
    SELECT product_id, sentiment, avg(length(text)) AS avg_review_length
    FROM kept WHERE text <> '' GROUP BY ALL)
SELECT sentiment, count(*) AS pair_count, {sql.PEARSON} AS pearson_r
FROM lengths JOIN products ON asin = product_id WHERE isfinite(price) GROUP BY sentiment"""


def product_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of product price, review length, rating and review count."""
    return correlation.compute_correlation_matrix(
        *_read_reviews_and_products(spark, data_dir)
    )


PRODUCT_CORRELATION_MATRIX_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS},
measures AS (
    SELECT doc_key, unnest(['avg_length', 'avg_rating', 'price', 'review_count']) AS measure,
           unnest([avg_review_length, mean_rating, price, review_count]) AS amount
    FROM points WHERE mean_rating IS NOT NULL),
pairs (measure_a, measure_b) AS (
    VALUES ('avg_length', 'avg_rating'), ('avg_length', 'price'), ('avg_length', 'review_count'),
           ('avg_rating', 'price'), ('avg_rating', 'review_count'), ('price', 'review_count'))
SELECT measure_a, measure_b, count(a.amount) AS pair_count,
       {sql.pearson_sql("a.amount", "b.amount")} AS pearson_r
FROM pairs LEFT JOIN measures a ON a.measure = measure_a
LEFT JOIN measures b ON b.measure = measure_b AND b.doc_key = a.doc_key
GROUP BY measure_a, measure_b"""


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation, which is robust to price and length outliers."""
    return correlation.compute_spearman_correlation(load_points(spark, data_dir))


RANK_CORRELATION_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS},
ranks AS (
    SELECT (rank() OVER by_length + count(*) OVER by_length) / 2 AS x,
           (rank() OVER by_price + count(*) OVER by_price) / 2 AS y
    FROM points WINDOW by_length AS (ORDER BY avg_review_length), by_price AS (ORDER BY price))
SELECT {sql.pearson_sql("x", "y")} AS spearman_rho, count(*) AS pair_count FROM ranks"""


def correlation_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each point's leave-one-out influence on the correlation coefficient."""
    return stability.influence(load_points(spark, data_dir))


CORRELATION_INFLUENCE_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS}
SELECT doc_key, product_id, (SELECT {sql.PEARSON} FROM points) AS pearson_r,
       CASE WHEN min(avg_review_length) OVER rest < max(avg_review_length) OVER rest
             AND min(price) OVER rest < max(price) OVER rest
            THEN corr(avg_review_length, price) OVER rest END AS r_without
FROM points
WINDOW rest AS (
    ORDER BY doc_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""


def correlation_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers iteratively and report the correlation at each iteration."""
    return stability.trim_outliers(load_points(spark, data_dir))


def correlation_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the correlation's standard error and 95% confidence interval (1000 resamples)."""
    return resampling.bootstrap(load_points(spark, data_dir))


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per grid cell so that a catalogue of any size can be plotted."""
    return scatter.density_grid(load_points(spark, data_dir))


SCATTER_DENSITY_GRID_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS}
SELECT (floor(avg_review_length / 50) * 50)::BIGINT AS length_from, floor(price) AS price_from,
       count(*) AS point_count
FROM points GROUP BY ALL"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1000 points for plotting."""
    return scatter.sample(load_points(spark, data_dir))


def price_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on length and return each point's fitted price."""
    return trend.trend_line(load_points(spark, data_dir))


PRICE_TREND_LINE_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.POINTS},
lines AS (
    SELECT *, min(avg_review_length) OVER () < max(avg_review_length) OVER () AS sloped,
           if(sloped, regr_slope(price, avg_review_length) OVER (), NULL) AS slope,
           if(sloped, regr_intercept(price, avg_review_length) OVER (), NULL) AS intercept
    FROM points)
SELECT doc_key, avg_review_length, price, intercept + slope * avg_review_length AS fitted_price,
       slope, intercept
FROM lines"""


def robust_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on length that is robust to price outliers."""
    return trend.robust_trend_line(load_points(spark, data_dir))


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products are included in the correlation and why the rest are excluded."""
    return products.coverage_audit(*_read_reviews_and_products(spark, data_dir))


JOIN_COVERAGE_AUDIT_SQL = f"""
WITH {sql.REVIEW_SOURCE}, {sql.LENGTHS},
listings AS (
    SELECT asin AS product_id, count(*) AS listed, count(*) FILTER (isfinite(price)) AS priced
    FROM products GROUP BY asin)
SELECT product_id, coalesce(review_count, 0) AS review_count, coalesce(listed, 0) AS product_rows,
       CASE WHEN review_count IS NULL THEN 'no_reviews' WHEN listed IS NULL THEN 'not_in_catalogue'
            WHEN text_count = 0 THEN 'no_text' WHEN priced = 0 THEN 'no_price'
            ELSE 'used' END AS status,
       if(status = 'used', priced, 0) AS point_count
FROM lengths FULL JOIN listings USING (product_id) WHERE product_id IS NOT NULL"""


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reviewed product with its ratings, sentiment, review length and price."""
    return products.scorecard(*_read_reviews_and_products(spark, data_dir))


PRODUCT_SCORECARD_SQL = f"""
WITH {sql.REVIEW_SOURCE}
SELECT product_id, count(*) AS review_count, avg(rating) FILTER (isfinite(rating)) AS mean_rating,
       {sql.SENTIMENT_COUNTS}, avg(length(nullif(text, ''))) AS avg_review_length,
       (SELECT min(price) FROM products WHERE asin = product_id AND isfinite(price)) AS lowest_price
FROM (SELECT *, {sql.SENTIMENT} AS sentiment FROM source)
WHERE product_id IS NOT NULL GROUP BY product_id"""
