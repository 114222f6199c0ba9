"""Checkpointing of intermediate results in long-running jobs.

Each step is written to the cluster's shared storage, so losing an executor means recomputing at
most the current step. A step's shuffle files are cleaned up once it is written, and its table is
deleted when the job ends.

Checkpointing also helps with skew: adaptive query execution splits a join's hot keys only if neither
side comes directly from an aggregate on the join key, so such aggregates are written out first.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from starsift import storage
from starsift.plans.scratch import create_workspace

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class IntermediateStore:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_workspace(spark, "steps")
        self._tables = storage.ManagedDirectories(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._tables.release()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within the context."""
        return self._write(df, self._tables.claim(self._new_path()))

    def store_and_measure(self, df: DataFrame, *aggregates: Column) -> tuple:
        """Materialize ``df`` and return it, followed by each aggregate's value (0 if null)."""
        stored = self.store(df)
        return stored, *(value or 0 for value in stored.agg(*aggregates).first())

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that it outlives the context, until the application ends."""
        return self._write(df, self._new_path())

    def _new_path(self) -> str:
        return storage.join(self._folder, uuid.uuid4().hex)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with _override_spark_conf(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
