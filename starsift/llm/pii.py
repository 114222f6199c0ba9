"""Detection and redaction of personally identifiable information (PII).

Addresses and numbers that pass format validation are always detected. In addition, permissive
patterns generate overlapping candidate spans, boosted trees score each on its format and context,
and a calibrated threshold per kind selects those to redact. Inference requires no shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.llm import corpus
from starsift.llm.kernels.boosting import BoostedTrees
from starsift.llm.kernels.network import fit_temperature, sigmoid
from starsift.llm.kernels.pii_spans import (
    KINDS,
    TRIGGER_PATTERN,
    Detector,
    extract_span_features,
    find_candidate_spans,
    redact,
)
from starsift.llm.kernels.ragged import to_matrix, slice_by_bytes
from starsift.llm.sharing import broadcast_model
from starsift.plans.scratch import materialize
from starsift.plans.top import hash_sample

MAX_TRAINING_SPANS = 100_000

# Assumed cost of a missed span relative to a false positive (an unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double, validated: boolean>>"
_THRESHOLDS = np.arange(1, 20) / 20


def fit_detector(
    examples: DataFrame,
    max_training_spans: int = MAX_TRAINING_SPANS,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> Detector:
    """Train a detector on texts labelled with the ``spans`` (``start``, ``end``) of all their PII.

    A candidate is positive if more than half of it lies within a labelled span. At most
    ``max_training_spans`` candidates are used: three quarters train the trees, and the rest
    calibrate the temperature and thresholds. Null spans are treated as empty, and examples are
    deduplicated. Raises ``ValueError`` unless there are both positive and negative candidates.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                candidates = [
                    {
                        "key": f"{example['draw']} {span}",
                        "kind": span.kind,
                        "right": any(
                            2
                            * (
                                min(span.end, labelled_span["end"])
                                - max(span.start, labelled_span["start"])
                            )
                            > span.end - span.start
                            for labelled_span in example["spans"] or ()
                        ),
                        "features": list(
                            map(float, extract_span_features(example["text"], span))
                        ),
                    }
                    for example in batch[row_slice].to_pylist()
                    for span in find_candidate_spans(example["text"])
                ]
                if candidates:
                    yield pa.RecordBatch.from_pylist(candidates)

    labelled_spans = F.filter("spans", lambda span: span["start"] < span["end"]).alias(
        "spans"
    )
    texts = (
        examples.select(_valid_text(), labelled_spans)
        .distinct()
        .withColumn("draw", F.xxhash64("*"))
    )
    schema = "key string, kind string, right boolean, features array<double>"
    candidates = materialize(texts.mapInArrow(generate_candidates, schema))
    sample = hash_sample(
        candidates, "key", max_training_spans, candidates.count()
    ).toArrow()
    labels, kinds = sample["right"].to_numpy(), sample["kind"].to_numpy()
    if labels.all() or not labels.any():
        raise ValueError("the examples must hold both personal data and look-alikes")

    features = to_matrix(sample["features"], len(sample["features"][0]))
    is_held_out = np.arange(len(labels)) % 4 == 3
    trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
    logits, labels, kinds = (
        trees.logits(features[is_held_out]),
        labels[is_held_out],
        kinds[is_held_out],
    )
    temperature = fit_temperature(logits, labels)
    scores = sigmoid(logits / temperature)
    thresholds = {
        kind: _select_min_cost_threshold(
            scores[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return Detector(trees, temperature, thresholds)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII detected in each row's full text.

    Each span has a ``kind``, a ``start`` and an ``end`` (code points, end exclusive), a ``score``,
    and a ``validated`` flag that is set if it passes format validation. Spans are ordered by start
    and may overlap. Null and empty texts have no spans.
    """
    return docs.withColumn(
        "spans", _map_pii_spans(docs, detector, lambda _, spans: spans, _SPANS_TYPE, [])
    )


def redact_pii(
    docs: DataFrame, detector: Detector, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    If ``length_column`` exists, it is updated to the length of the redacted text. Rows without PII,
    including those with null text, and all other columns are unchanged.
    """
    redacted = _map_pii_spans(docs, detector, redact, "string", None)
    updates = {"text": F.coalesce(redacted, "text")}
    if length_column in docs.columns:
        length = F.length(redacted).cast(docs.schema[length_column].dataType)
        updates[length_column] = F.coalesce(length, length_column)
    return docs.withColumns(updates)


def _valid_text() -> Column:
    return F.make_valid_utf8(corpus.text()).alias("text")


def _map_pii_spans(
    docs: DataFrame,
    detector: Detector,
    transform: Callable,
    result_type: str,
    default: object,
) -> Column:
    """Return a column of ``transform(text, spans)`` for texts with PII, otherwise ``default``."""
    detector_bc = broadcast_model(docs.sparkSession, detector)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_detector(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row_slice in slice_by_bytes(texts):
            candidate_indices = (
                np.flatnonzero(
                    pc.match_substring_regex(texts[row_slice], TRIGGER_PATTERN)
                )
                + row_slice.start
            )
            candidate_texts = texts.take(candidate_indices).to_pylist()
            for i, text, spans in zip(
                candidate_indices,
                candidate_texts,
                detector_bc.value.detect(candidate_texts),
                strict=True,
            ):
                if spans:
                    results[i] = transform(text, spans)
        return pa.array(results, arrow_type)

    return apply_detector(_valid_text())


def _select_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the theoretical optimum."""
    predictions = scores >= _THRESHOLDS[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        _THRESHOLDS[
            np.lexsort((abs(_THRESHOLDS - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )
