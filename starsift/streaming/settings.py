"""Default Spark settings for streaming queries. Values set on the session take precedence."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with the stream, so keep it on executor disks rather than on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def _single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local mode settings: one state store per core, no forking on checkpoint renames."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults to the session. Queries started in the block keep them."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults |= _single_machine_settings(spark)
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
