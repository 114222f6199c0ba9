"""Pack small records into binary rows to shuffle between text batches (sheets) and key buckets.

Spark's shuffle cost is mostly per row, so all records for a destination are packed into one row.
Every record has a ``key`` and the id of the ``sheet`` that requested it.
"""

import numpy as np
import pyarrow as pa

from starsift.llm.kernels.ragged import to_binary_rows, from_binary_rows, run_offsets

REQUEST_SCHEMA = "bucket int, records binary"
RESPONSE_SCHEMA = "sheet int, records binary, bucket int"


def sort_and_group(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``columns`` and the offsets of each group of equal rows."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    return order, run_offsets(*(column[order] for column in columns))


def make_records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from ``fields``, taking its length from the first field."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per destination bucket."""
    return _pack_records(records, "bucket", buckets)


def pack_by_sheet(records: np.ndarray, bucket: int) -> pa.Table:
    """Pack a bucket's response records into one row per requesting sheet."""
    packed = pa.table(_pack_records(records, "sheet", records["sheet"]))
    return packed.append_column("bucket", [np.full(len(packed), bucket, np.int32)])


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack the records from all rows into a single structured array."""
    return from_binary_rows(packed["records"], dtype)[0]


def _pack_records(
    records: np.ndarray, key_col: str, keys: np.ndarray
) -> pa.RecordBatch:
    # Downcast the keys, since NumPy uses radix sort for integers of up to 16 bits.
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order].astype(np.int32)
    offsets = run_offsets(keys)
    return pa.record_batch(
        {
            key_col: keys[offsets[:-1]],
            "records": to_binary_rows(records.take(order), offsets),
        }
    )
