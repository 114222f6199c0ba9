"""Model broadcasting for executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

MAX_MODEL_BYTES = 256 * 1024 * 1024


class _PickledPayload(bytes):
    """Pre-pickled bytes that unpickle directly to the original object."""

    def __reduce_ex__(self, _protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with the kernel code it needs.

    The model's size is fixed by its parameters. Each Python worker loads it once and caches it
    across tasks.
    """
    payload = _PickledPayload(cloudpickle.dumps(model))
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"a model of {len(payload)} bytes is too large to broadcast")
    return spark.sparkContext.broadcast(payload)
