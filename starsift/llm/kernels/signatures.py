"""Match prioritised regex rules against texts, searching only near each rule's keyword."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.kernels.words import NOT_ALPHANUMERIC, split_words

# A match must not extend more than this many words from its keyword.
PROXIMITY_WORDS = 32

_GAP_PATTERN = r"(?: [^ ]+){0,6}? "


class Rule(NamedTuple):
    """A regex over normalised words. A rule without a ``label`` only suppresses other matches.

    The matches of a rule marked ``always`` are never suppressed.
    """

    label: str | None
    keyword: str
    pattern: str
    confidence: float
    always: bool = False


class _Match(NamedTuple):
    start: int
    end: int
    rule: int


class Scanner:
    """Applies rules that are given in descending order of priority."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        patterns = (rule.pattern.replace(" ... ", _GAP_PATTERN) for rule in rules)
        self._patterns = [re.compile(f" (?:{pattern})(?= )") for pattern in patterns]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[rule.keyword.encode()].append(rule_id)
        self._keywords = pa.array(rule_ids_by_keyword, pa.binary())
        self._gated = list(rule_ids_by_keyword.values())

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[dict]]]:
        """Return each text's word count and its detections, ordered by start word."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        keyword_ids = (
            pc.index_in(words.values, value_set=self._keywords).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(keyword_ids >= 0)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        is_boundary = (np.diff(positions) > 2 * PROXIMITY_WORDS) | (
            np.diff(text_indices) > 0
        )

        detections = [[] for _ in texts]
        for cluster in filter(
            len, np.split(np.arange(len(positions)), np.flatnonzero(is_boundary) + 1)
        ):
            text_index, hits = text_indices[cluster[0]], positions[cluster]
            start = max(words.offsets[text_index], hits[0] - PROXIMITY_WORDS)
            stop = min(words.offsets[text_index + 1], hits[-1] + PROXIMITY_WORDS + 1)
            excerpt = b" ".join([b"", *words.values[start:stop].to_pylist(), b""])
            rule_ids = [
                rule_id
                for keyword_id in set(keyword_ids[hits])
                for rule_id in self._gated[keyword_id]
            ]
            first_word = start - words.offsets[text_index]
            matches = self._matches(
                excerpt.decode(errors="replace"), first_word, rule_ids
            )
            detections[text_index] += self._unsuppressed(matches)
        return np.diff(words.offsets), detections

    def _matches(
        self, excerpt: str, first_word: int, rule_ids: list[int]
    ) -> Iterator[_Match]:
        for rule_id in rule_ids:
            word_offset, char_offset = int(first_word), 0
            for match in self._patterns[rule_id].finditer(excerpt):
                word_offset += excerpt.count(" ", char_offset, match.start())
                char_offset = match.start()
                yield _Match(word_offset, word_offset + match[0].count(" "), rule_id)

    def _unsuppressed(self, matches: Iterator[_Match]) -> Iterator[dict]:
        """Yield detections left to right, dropping matches contained in a higher-priority match."""
        active: list[_Match] = []
        for match in sorted(
            matches, key=lambda match: (match.start, -match.end, match.rule)
        ):
            active = [other for other in active if other.end > match.start]
            is_contained = any(
                other.end >= match.end and other.rule < match.rule for other in active
            )
            active.append(match)
            rule = self._rules[match.rule]
            if rule.label and (rule.always or not is_contained):
                yield {
                    "label": rule.label,
                    "start_word": match.start,
                    "end_word": match.end,
                    "confidence": rule.confidence,
                    "plain_name": rule.always,
                    "rule": match.rule,
                }
