"""Size checks for choosing between query plans for small and large inputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes read per task when scanning a large input.
TASK_BYTES = 128 * 1024 * 1024

# Minimum on-disk bytes that justify a separate task for compute-heavy work.
_MIN_BYTES_PER_TASK = 256 * 1024

# At this many on-disk bytes per core, a scan has enough splits without repartitioning.
_SPLITTABLE_BYTES_PER_CORE = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and is huge if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input across cores if it is too small to split. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, num_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or num_bytes >= num_cores * _SPLITTABLE_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions, unique_key)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few local rows, e.g. model parameters."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
