"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift import storage
from starsift.models.tfidf import TfidfModel
from starsift.operators.changes import filter_inserts, deduplicate_changes
from starsift.operators.correlation import length_price_points
from starsift.operators.reviews import clean_reviews
from starsift.plans.scratch import create_workspace
from starsift.plans.sizing import repartition_if_small
from starsift.sources import tables


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned reviews, partitioned for text processing."""
    return repartition_if_small(
        clean_reviews(tables.read_reviews(spark, data_dir)), "review_id"
    )


def load_and_fit_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TfidfModel]:
    """Return the cleaned reviews and a TF-IDF model fitted on all of them."""
    reviews = corpus(spark, data_dir)
    return reviews, TfidfModel.fit(reviews)


def load_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated inserts from the change log without cleaning them."""
    return deduplicate_changes(filter_inserts(tables.review_changes(spark, data_dir)))


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the (mean review length, price) data points."""
    return length_price_points(
        tables.read_reviews(spark, data_dir), tables.read_products(spark, data_dir)
    )


def create_job_paths(spark: SparkSession) -> tuple[str, str]:
    """Create a workspace and return its staging and output paths."""
    workspace = create_workspace(spark, "job")
    return storage.join(workspace, "staging"), storage.join(workspace, "output")
