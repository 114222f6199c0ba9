"""Candidate PII span detection, feature extraction, scoring and redaction.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starsift.llm.kernels.boosting import BoostedTrees
from starsift.llm.kernels.network import sigmoid

VALIDATED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*VALIDATED_KINDS, "birth_date", "device", "iban", "national_id", "secret")

# Prefilter: every candidate contains a match, so texts without one can be skipped.
TRIGGER_PATTERN = r"[0-9@]|[\[( ]dot[\]) ]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Permissive patterns that favour recall. A match must not be adjacent to a letter or digit.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])", re.ASCII))
    for kind, pattern in (
        (
            "email",
            r"[\w.+-]{1,40}+ ?[\[( ]at[\]) ] ?[\w-]{1,40}( ?[\[( ]dot[\]) ] ?\w{2,20}){1,3}",
        ),
        ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"\d{12,19}"),
        ("card", r"\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{4})?"),
        ("phone", r"(?:\+\d{1,3} ?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"),
        ("phone", r"0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{5,8}"),
        ("phone", r"\d{7,11}"),
        ("birth_date", r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"),
        ("device", r"[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}"),
        ("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
        ("national_id", r"\d{3}-\d\d-\d{4}|[A-Z]{2}\d{6}[A-D]"),
        ("secret", r"(?=[\w-]{0,80}\d)(?=[\w-]{0,80}[A-Za-z])[\w-]{16,128}"),
    )
]
_TRIGGER_REGION_PATTERN = re.compile(
    f"(?:{TRIGGER_PATTERN})(?:(?s:.){{0,260}}?(?:{TRIGGER_PATTERN}))*+"
)
_TRIGGER_MARGIN_CHARS = 130

# Nearby keywords that help classify a span: one group per PII kind, then one for non-PII.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach courriel correo",
    "ip": "ip ipv6 address client visitor login host",
    "card": "card visa mastercard amex credit debit account karte carte tarjeta",
    "phone": "phone tel telephone mobile cell call fax telefon téléphone teléfono",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "device": "mac device adapter hardware",
    "iban": "iban bank transfer konto compte cuenta",
    "national_id": "ssn social insurance taxpayer passport",
    "secret": "token key secret password passwd bearer credential passwort",
    "impersonal": "order invoice tracking serial part isbn sku model version build commit checksum "
    "sha hash revision ticket reference total population timestamp released published updated",
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_ALPHANUMERIC_PATTERN = re.compile(r"[A-Za-z0-9]+")
_CUES_BEFORE, _CUES_AFTER = 28, 14


class Candidate(NamedTuple):
    """A span in code points. ``shape`` is the candidate pattern's index, or None if validated."""

    kind: str
    start: int
    end: int
    shape: int | None = None


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an alphanumeric IBAN, which is 1 for valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def find_validated_spans(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass its validation."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Candidate("email", start, min_start)
    for match in _IPV4_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Candidate("ip", *match.span())
    for match in _DIGIT_RUN_PATTERN.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Candidate("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Candidate("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Candidate]:
    """Yield spans that match a candidate PII pattern. Candidates may overlap."""
    for region in _TRIGGER_REGION_PATTERN.finditer(text):
        start = max(0, region.start() - _TRIGGER_MARGIN_CHARS)
        end = region.end() + _TRIGGER_MARGIN_CHARS
        for pattern_idx, (kind, pattern) in enumerate(_CANDIDATE_PATTERNS):
            for match in pattern.finditer(text, start, end):
                yield Candidate(kind, *match.span(), pattern_idx)


def extract_span_features(text: str, span: Candidate) -> list[float]:
    """Return a candidate's format features followed by its context features."""
    value = text[span.start : span.end]
    groups = _ALPHANUMERIC_PATTERN.findall(value)
    digits = _extract_digits(value)
    compact = "".join(groups)
    before = text[max(0, span.start - _CUES_BEFORE) : span.start]
    after = text[span.end : span.end + _CUES_AFTER]
    context_words = set(_LETTERS_PATTERN.findall(f"{before} {after}".lower()))
    keyword_hits = [
        not context_words.isdisjoint(keywords) for keywords in _CONTEXT_KEYWORD_SETS
    ]
    return [
        *(span.shape == pattern_idx for pattern_idx in range(len(_CANDIDATE_PATTERNS))),
        len(value),
        len(digits),
        len(groups),
        max(map(len, groups)),
        len(set(compact)),
        any(map(str.isupper, value)),
        any(map(str.islower, value)),
        not compact.strip(string.hexdigits),
        sum(a.isdigit() != b.isdigit() for a, b in pairwise(compact)) / len(compact),
        value[0] in "+(0",
        "." in value,
        passes_luhn(digits),
        iban_remainder(compact) == 1,
        keyword_hits[list(CONTEXT_KEYWORDS).index(span.kind)],
        any(keyword_hits[:-1]),
        keyword_hits[-1],
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(("#", "$", "€", "/")),
    ]


class Detector(NamedTuple):
    """Boosted trees with a calibration temperature and a probability threshold per PII kind."""

    trees: BoostedTrees
    temperature: float
    thresholds: dict[str, float]

    def detect(self, texts: list[str]) -> list[list[dict]]:
        """Return each text's spans to redact, sorted by start, dropping nested unvalidated ones."""
        detections = [
            [(span, 1.0) for span in find_validated_spans(text)] for text in texts
        ]
        candidates = [
            (i, span)
            for i, text in enumerate(texts)
            for span in find_candidate_spans(text)
        ]
        for start in range(0, len(candidates), 4096):
            batch = candidates[start : start + 4096]
            logits = self.trees.logits(
                np.array([extract_span_features(texts[i], span) for i, span in batch])
            )
            for (i, span), score in zip(
                batch, sigmoid(logits / self.temperature), strict=True
            ):
                if score >= self.thresholds[span.kind]:
                    detections[i].append((span, float(score)))
        return [list(_drop_nested_spans(spans)) for spans in detections]


def _drop_nested_spans(scored_spans: list[tuple[Candidate, float]]) -> Iterator[dict]:
    max_end = 0
    scored_spans.sort(key=lambda pair: (pair[0].start, -pair[0].end, -pair[1]))
    for (kind, start, end, pattern_idx), score in scored_spans:
        if (validated := pattern_idx is None) or end > max_end:
            yield {
                "kind": kind,
                "start": start,
                "end": end,
                "score": score,
                "validated": validated,
            }
        max_end = max(max_end, end)


def redact(text: str, spans: list[dict]) -> str:
    """Replace each span, or group of overlapping spans, with a ``[KIND]`` placeholder."""
    parts, max_end = [], 0
    for span in spans:
        if span["start"] >= max_end:
            parts += [text[max_end : span["start"]], f"[{span['kind'].upper()}]"]
        max_end = max(max_end, span["end"])
    return "".join([*parts, text[max_end:]])
