"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[storage.ManagedDirectories | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the Spark context.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = storage.create_temp_dir(
            spark, f"file:{tempfile.gettempdir()}", "starsift"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create a temporary directory in shared storage for the lifetime of the application."""
    return storage.create_temp_dir(spark, get_checkpoint_dir(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared storage and read it back.

    Unlike a checkpoint, the table has a known size and supports column pruning.
    """
    spark = rows.sparkSession
    if scope := _scope.get():
        path = scope.claim(
            storage.join(get_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
        )
    else:
        path = storage.join(create_workspace(spark, "table"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up tables materialised in this context on exit, rather than at application shutdown."""
    scope = storage.ManagedDirectories(spark)
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        scope.release()
