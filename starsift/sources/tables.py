"""Readers for the source tables, stored as ``<name>.parquet`` in a single directory.

The source schema identifies products by ``asin`` and prefixes review fields with ``review_``.
Downstream code uses the canonical names ``review_id``, ``product_id``, ``rating`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift import storage

# The columns that the library reads from each table.
SCHEMAS = {
    "reviews": "id long, asin string, review_rating double, review_text string, "
    "unix_review_time long",
    "products": "doc_key string, asin string, price double, title string, "
    "categories array<string>",
    "review_changes": "change_id long, op string, id long, asin string, review_rating double, "
    "review_text string, changed_at timestamp, received_at timestamp",
    "review_csv_lines": "line_no long, file_name string, raw_line string",
    "product_json_lines": "line_no long, raw_line string",
    "browse_requests": "request_id long, page_num string, page_size string, filter_name string, "
    "review_id long, search_text string, feature_length string",
}

# Maps source review column names to their canonical names.
REVIEW_COLUMN_MAPPING = {
    "id": "review_id",
    "asin": "product_id",
    "review_rating": "rating",
    "review_text": "text",
}
REVIEW_COLUMNS = list(REVIEW_COLUMN_MAPPING.values())
REVIEW_SCHEMA = "review_id long, product_id string, rating double, text string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its source column names."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(data_dir, f"{name}.parquet")
    )


def read_dated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with ``unix_review_time``, the review date in Unix epoch seconds."""
    return read_table(spark, data_dir, "reviews").withColumnsRenamed(
        REVIEW_COLUMN_MAPPING
    )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per review: ``review_id``, ``product_id``, ``rating`` and ``text``."""
    return read_dated_reviews(spark, data_dir).select(REVIEW_COLUMNS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per catalogue document. ``doc_key`` is unique; ``product_id`` may repeat."""
    return read_table(spark, data_dir, "products").withColumnRenamed(
        "asin", "product_id"
    )


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log of inserts, updates and deletes. Events may be late or duplicated."""
    return read_table(spark, data_dir, "review_changes").withColumnsRenamed(
        REVIEW_COLUMN_MAPPING
    )


def read_review_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the physical lines of a raw CSV dump of the reviews."""
    return read_table(spark, data_dir, "review_csv_lines")


def read_catalogue_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the physical lines of a raw JSON export of the catalogue."""
    return read_table(spark, data_dir, "product_json_lines")


def browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page request log. Parameters are unvalidated and requests may be duplicated."""
    return read_table(spark, data_dir, "browse_requests")
