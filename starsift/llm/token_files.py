"""Read and write a corpus as compressed token ids, in files that can be decoded in parallel.

A token file directory contains:

- ``blocks/``: groups of whole documents in ascending ``doc_id`` order, each encoded as an
  independent block (``kernels.rans``) and stored with its document ids and lengths. Parquet is only
  the container: it lets Spark commit the files safely on any storage, split them, and skip blocks
  by id.
- ``manifest.json``: the corpus-wide frequency table shared by all blocks, and each shard's token
  count. It is written last, so a directory without it is incomplete.
"""

import json
import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import storage
from starsift.errors import ResultNotReadyError
from starsift.llm.kernels.encoding import ID_TYPE, Encoder
from starsift.llm.kernels.ragged import (
    to_binary_rows,
    from_binary_rows,
    to_list_rows,
    lengths_to_offsets,
    slice_by_bytes,
)
from starsift.llm.kernels.rans import BlockCoder, scale_counts
from starsift.llm.sharing import broadcast_model
from starsift.llm.steps import IntermediateStore
from starsift.llm.tokenization import encode_documents
from starsift.plans.sizing import task_count

FORMAT = "starsift-rans-1"
BLOCK_TOKENS = 2**20

_SHARD_TOKENS = 2**27
_BLOCKS_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block binary"
)
# Blocks are already compressed, and so large that the writer must check the page size every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    path: str,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode each document, append ``end_id`` and write the token ids to a new directory.

    A null or empty text encodes to just ``end_id``. A document longer than ``block_tokens`` gets
    its own block. Every row is written: null ids sort first, and rows with the same id are ordered
    by a hash of their tokens. Other columns are ignored. An empty corpus reads back as empty.
    """
    spark = docs.sparkSession
    if not storage.is_missing_or_empty(spark, path):
        raise FileExistsError(f"{path} is not empty")
    vocab_size = max(encoder.id_count, end_id + 1)
    id_type = np.dtype("<u2") if vocab_size <= 2**16 else ID_TYPE
    with IntermediateStore(spark) as intermediates:
        encoded = encode_documents(docs, encoder, end_id, id_type=id_type)
        # The unique row id lets even a large group of identical rows be split across shards.
        tiebreakers = {
            "content": F.xxhash64("ids"),
            "serial": F.monotonically_increasing_id(),
        }
        encoded = intermediates.store(
            encoded.select("doc_id", "ids").withColumns(tiebreakers)
        )
        counts = _count_ids(encoded, id_type, vocab_size)
        frequencies = scale_counts(counts)
        total_tokens = int(counts.sum())
        parallelism = min(task_count(spark), total_tokens // block_tokens + 1)
        num_shards = max(parallelism, math.ceil(total_tokens / _SHARD_TOKENS))
        sorted_docs = (
            encoded.repartitionByRange(num_shards, "doc_id", *tiebreakers)
            .sortWithinPartitions("doc_id", *tiebreakers)
            .select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
        )
        blocks = _encode_blocks(
            sorted_docs, id_type, frequencies, block_tokens
        ).withColumns(
            {
                "first_doc_id": F.array_min("doc_ids"),
                "last_doc_id": F.array_max("doc_ids"),
            }
        )
        blocks.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            storage.join(path, "blocks")
        )

    shard_tokens = dict(
        _read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    if sum(shard_tokens.values()) != total_tokens:
        raise OSError(
            f"{path} holds {sum(shard_tokens.values())} of {total_tokens} tokens"
        )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "shard_tokens": [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=0) + 1)
        ],
        "frequencies": frequencies.tolist(),
    }
    storage.write_text(spark, storage.join(path, "manifest.json"), json.dumps(manifest))


def read_token_files(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Given ``doc_range``, an inclusive id range,
    only the blocks and segments containing those documents are decoded. A corrupt block fails the
    job that reads it.
    """
    manifest_path = storage.join(path, "manifest.json")
    if not storage.exists(spark, manifest_path):
        raise ResultNotReadyError(f"{path} holds no finished token files")
    manifest = json.loads(storage.read_text(spark, manifest_path))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the unknown format {manifest['format']}")
    shard_starts = list(accumulate(manifest["shard_tokens"], initial=0))
    metadata_bc = broadcast_model(
        spark, (np.array(manifest["frequencies"]), shard_starts)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, shard_offsets = metadata_bc.value
        coder = BlockCoder(frequencies)
        for row in (row for batch in batches for row in batch.to_struct_array()):
            first = row["first"].as_py()
            stop = row["stop"].as_py()
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())[
                first : stop + 1
            ]
            ids = coder.decode(row["block"].as_py(), offsets[0], offsets[-1])
            block_offset = (
                shard_offsets[row["shard"].as_py()] + row["start_in_shard"].as_py()
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values[first:stop],
                    "start": block_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_rows(ids, offsets - offsets[0]),
                }
            )

    blocks, first, stop = _read_blocks(spark, path), F.lit(0), F.size("doc_ids")
    if doc_range:
        min_id, max_id = doc_range
        blocks = blocks.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
        first = stop - F.size(F.filter("doc_ids", lambda doc_id: doc_id >= min_id))
        stop = stop - F.size(F.filter("doc_ids", lambda doc_id: doc_id > max_id))
    matching_blocks = blocks.withColumns({"first": first, "stop": stop}).filter(
        "first < stop"
    )
    return matching_blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{_BLOCKS_SCHEMA}, first_doc_id long, last_doc_id long"
    return spark.read.schema(schema).parquet(storage.join(path, "blocks"))


def _count_ids(encoded: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count each token id. A task emits one partial count per id, regardless of its input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                ids, _ = from_binary_rows(batch["ids"][row_slice], id_type)
                local_counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {
                "id": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _encode_blocks(
    sorted_docs: DataFrame,
    id_type: np.dtype,
    frequencies: np.ndarray,
    block_tokens: int,
) -> DataFrame:
    """Compress each shard's documents into blocks, preserving input order."""
    frequencies_bc = broadcast_model(sorted_docs.sparkSession, frequencies)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(frequencies_bc.value)
        tokens_written = 0
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["ids"], block_tokens * id_type.itemsize
            ):
                ids, offsets = from_binary_rows(batch["ids"][row_slice], id_type)
                single_row_offsets = np.array([0, len(offsets) - 1])
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start_in_shard": [tokens_written],
                        "n_tokens": [len(ids)],
                        "doc_ids": to_list_rows(
                            batch["doc_id"][row_slice], single_row_offsets
                        ),
                        "lengths": to_list_rows(np.diff(offsets), single_row_offsets),
                        "block": [coder.encode(ids)],
                    }
                )
                tokens_written += len(ids)

    return sorted_docs.mapInArrow(encode, _BLOCKS_SCHEMA)
