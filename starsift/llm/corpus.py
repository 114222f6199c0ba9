"""Corpus table readers and the document column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import storage
from starsift.plans.sizing import repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning across cores if the file is too small to split."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("text")


def text_digest() -> Column:
    """Return the SHA-256 hash of the document text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32)).alias("digest")
