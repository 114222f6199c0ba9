"""Tests for license detection on synthetic notices, and for prefilter false negatives."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starsift.llm.kernels.signatures import Rule, Scanner
from starsift.llm.license_rules import RULES
from starsift.llm.licenses import scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpora import make_doc_df, with_edge_case_rows

NOTICES = {
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by cc-by-nc",
    "Namensnennung - Weitergabe unter gleichen Bedingungen": "cc-by-sa",
    "Attribution - Pas d\N{RIGHT SINGLE QUOTATION MARK}Utilisation Commerciale": "cc-by-nc",
    "Atribución-NoComercial-CompartirIgual 4.0": "cc-by-nc-sa",
    "the GNU Affero General Public License": "agpl",
    "the GNU Lesser General Public License": "lgpl",
    "under the Lesser GPL v3": "lgpl",
    "dual licensed: GPLv2 or MPL-2.0": "gpl mpl",
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font "
    "Software": "ofl",
    "with no Invariant Sections, no Front-Cover Texts": "gfdl",
    "the Simplified BSD License": "bsd-2-clause",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Copyright (c) 2019 Somebody. Tous droits réservés.": "copyright rights-reserved",
    "This photo is not in the public domain.": "",
    "It is not licensed under the GPL, but it is GPL-compatible.": "",
    "This is not released under the MIT License.": "mit",
    "Ein Fahrer mit Lizenz kam mit dem Bus.": "",
    "We permit license plates; cc: Byron; the Apache tribes; artistic license.": "",
}


def detect_licenses(text, rules=RULES):
    return Scanner(rules).scan([text.encode()])[1][0]


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(notice):
    assert (
        sorted({match["label"] for match in detect_licenses(notice)})
        == NOTICES[notice].split()
    )


def test_every_pattern_alternative_contains_rule_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        top_level_pattern = rule.pattern
        while "(" in top_level_pattern:
            top_level_pattern = re.sub(r"\([^()]*\)", " ", top_level_pattern)
        for alternative in top_level_pattern.split("|"):
            assert rule.keyword in re.split("[ ?}]", alternative), rule


@settings(
    max_examples=400,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.sampled_from(RULES), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    regex = rule.pattern.replace(" ... ", " one two three four five six ").replace(
        ".", "\N{PRIME}"
    )
    regex = re.sub(r"\\[wS]", "x", regex).replace(r"\d", "1")
    notice = data.draw(st.from_regex(regex, fullmatch=True))
    filler = "filler " * 100
    detections = detect_licenses(
        f"{filler}{notice} {filler}", [rule._replace(label="found")]
    )
    assert detections[0]["start_word"] == 100


def test_match_is_suppressed_only_by_enclosing_higher_priority_match():
    patterns = {
        "inner": "b",
        "outer": "a b c",
        "contained": "b c",
        "overlapping": "b c d",
    }
    rules = [Rule(label, "b", pattern, 0.5) for label, pattern in patterns.items()]
    spans = [
        (d["label"], d["start_word"], d["end_word"])
        for d in detect_licenses("x a b c d", rules)
    ]
    assert spans == [("outer", 1, 4), ("overlapping", 2, 5), ("inner", 2, 3)]


def test_scan_handles_edge_cases_and_matches_at_both_ends_of_long_text(spark):
    long_text = "MIT license " + "filler " * 400_000 + "cc-by cc_BY"
    rows = with_edge_case_rows(["under the Apache", "License", long_text])
    scanned_df = scan_licenses(make_doc_df(spark, rows).coalesce(1))
    word_pattern = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
    word_counts = [
        (doc_id, len(word_pattern.findall(text or ""))) for doc_id, text in rows
    ]
    assert_rows(scanned_df.select("doc_id", "n_words"), word_counts)
    matched_df = scanned_df.filter("score > 0").select(
        "doc_id", "detections.start_word", "labels"
    )
    assert_rows(matched_df, [(2, [0, 400_002, 400_004], ["cc-by", "mit"])])
