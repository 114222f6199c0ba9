"""Detect licence notices in documents using prioritised signature rules."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm import corpus
from starsift.llm.kernels.ragged import slice_by_bytes
from starsift.llm.kernels.signatures import Rule, Scanner
from starsift.llm.license_rules import RULES
from starsift.llm.sharing import broadcast_model

_SCAN_SCHEMA = (
    "doc_id long, n_words long, detections array<struct<label: string, start_word: long, "
    "end_word: long, confidence: double, plain_name: boolean, rule: int>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each input row.

    A detection has a ``label``, a ``start_word`` and an ``end_word`` (zero-based, end exclusive),
    the index and ``confidence`` of its ``rule``, and a ``plain_name`` flag for plain licence names.
    ``labels`` are distinct and sorted. ``score`` is the highest confidence, or 0 if nothing is
    detected.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each text is scanned in full,
    without a shuffle, and null text is treated as empty. Null and duplicate IDs pass through, and
    other columns are ignored.
    """
    broadcast_scanner = broadcast_model(docs.sparkSession, Scanner(rules))
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                result_columns = broadcast_scanner.value.scan(
                    batch["text"][rows].to_pylist()
                )
                yield pa.record_batch(
                    [batch["doc_id"][rows], *result_columns], schema=schema
                )

    scanned_df = docs.select(corpus.doc_id(), corpus.text_bytes()).mapInArrow(
        scan_batches, _SCAN_SCHEMA
    )
    return scanned_df.withColumns(
        {
            "labels": distinct_labels(F.col("detections")),
            "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
        }
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))
