"""Encode documents as token ids."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm import corpus
from starsift.llm.kernels.encoding import ID_TYPE, Encoder
from starsift.llm.kernels.ragged import to_binary_rows, concat_ranges, slice_by_bytes
from starsift.llm.sharing import broadcast_model

_SLICE_BYTES = 4 * 1024 * 1024


def load_encoder(
    file_name: str, directory: str | None = None, special_as_text: bool = False
) -> Encoder:
    """Load an encoder from a ``tokenizers`` JSON file.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable. Only the driver needs the
    file. With ``special_as_text``, special token strings in a document are encoded as ordinary
    text, so they cannot be mistaken for a document boundary.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
    return Encoder(path.read_text(encoding="utf-8"), special_as_text)


def encode_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int | None = None,
    chunk_length: int | None = None,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each text in full, without a shuffle, and append ``end_id`` if given.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (the bytes of an ``id_type`` array). A document is a single chunk unless
    it exceeds ``chunk_length``; then it is split into chunks of that length, except that the first
    may be shorter.

    Null text is treated as empty. Every input row is encoded, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored.
    """
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder_bc.value.encode(
                    batch["text"][row_slice].to_pylist()
                )
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                doc_lengths = np.diff(offsets)
                max_length = chunk_length or max(1, doc_lengths.max())
                chunk_counts = np.maximum(1, -(-doc_lengths // max_length))
                doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                end = (
                    doc_lengths[doc_idx]
                    - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_length
                )
                start = np.maximum(0, end - max_length)
                chunk_offsets = np.append(offsets[doc_idx] + start, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": to_binary_rows(
                            ids.astype(id_type, copy=False), chunk_offsets
                        ),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(corpus.doc_id(), corpus.text_bytes()).mapInArrow(encode, schema)
