"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import pii, queries
from starsift.llm.kernels.boosting import BoostedTrees
from starsift.llm.kernels.pii_spans import redact, find_validated_spans
from starsift.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_doc_df,
    read_rows,
    with_edge_case_rows,
)

REDACTIONS = {
    "\N{GRINNING FACE} mail jo.x+1@mail.example.org.": "\N{GRINNING FACE} mail [EMAIL].",
    "write to maria [at] example [dot] org today": "write to [EMAIL] today",
    "from 10.0.0.255 and 2001:db8:85a3::8a2e": "from [IP] and [IP]",
    "paid with 4111 1111 1111 1111 today": "paid with [CARD] today",
    "both 4981021525375367 192.0.2.104 leaked": "both [CARD] [IP] leaked",
    "ring +44 20 7946 0958 or (415) 555-0132": "ring [PHONE] or [PHONE]",
    "Phone: 4155550132": "Phone: [PHONE]",
    "her SSN is 078-05-1120": "her SSN is [NATIONAL_ID]",
    "send it to DE89 3704 0044 0532 0130 00 now": "send it to [IBAN] now",
    "she was born 1984-03-17": "she was born [BIRTH_DATE]",
    'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "Order 4155550132 has shipped",
    "it was released 1984-03-17 at 12:30:45",
    "see commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
    "Version 2.0, or 999.1.1.1, sold 83000000 copies",
]

TEXT_FRAGMENTS = [
    *"0149@.+- ()a_é",
    "255",
    "256",
    "4111111111111111",
    "1.2.3",
    "b.c",
    "555 0132",
]


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_luhn_valid(digits):
    weighted = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if validator(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [span[:3] for span in find_validated_spans(text)] == find_reference_spans(
        text
    )


@pytest.mark.parametrize("run", ["a", "7", "7 ", "a@", "+1 (", "1."])
def test_detection_takes_linear_time_on_repetitive_input(detector, run):
    text = f"{run * 100_000} x@example.org"
    start_time = time.process_time()
    assert detector.detect([text])[0][-1]["end"] == len(text)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("text", [*REDACTIONS, *NON_PII_TEXTS])
def test_redacts_based_on_format_and_context(detector, text):
    assert redact(text, detector.detect([text])[0]) == REDACTIONS.get(text, text)


def test_precision_and_recall_on_unseen_examples(spark, detector):
    texts, labeled_spans = zip(
        *generate_synthetic_examples(spark, 2000, seed=1).collect()
    )
    predicted = np.array([bool(spans) for spans in detector.detect(texts)])
    has_pii = np.array([bool(spans) for spans in labeled_spans])
    assert predicted[has_pii].mean() > 0.97 and has_pii[predicted].mean() > 0.97


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((trees.logits(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_redaction_changes_only_pii_in_edge_case_rows(spark, detector):
    padding = "word " * 600_000
    redactions = REDACTIONS | {f"{padding}x@example.org": f"{padding}[EMAIL]"}
    rows = with_edge_case_rows([*redactions, *NON_PII_TEXTS])
    redacted_df = pii.redact_pii(make_doc_df(spark, rows), detector)
    assert_rows(
        redacted_df,
        [
            (doc_id, redactions.get(text, text), *CLASHING_COLUMNS)
            for doc_id, text in rows
        ],
    )
    detections = pii.detect_pii(make_doc_df(spark, rows), detector).collect()
    assert [bool(row.spans) for row in detections] == [
        text in redactions for _, text in rows
    ]
    assert detections[0].spans == [("email", 7, 30, 1.0, True)]


def test_rejects_single_class_training_data(spark):
    examples_df = create_local_df(
        spark, [(None, None), ("order 4155550132", None)], EXAMPLE_SCHEMA
    )
    with pytest.raises(ValueError, match="look-alikes"):
        pii.fit_detector(examples_df)


def test_pii_report_matches_reference_on_sample_corpus(spark, sample_corpus):
    rows = queries.personal_data_report(spark, sample_corpus).collect()
    report = {row.doc_id: row for row in rows}
    for doc_id, text in read_rows(sample_corpus, "documents", "doc_id", "text"):
        spans, row = find_reference_spans(text), report.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", text)
    assert not report
