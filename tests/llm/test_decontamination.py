"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random
import re

import pytest

from starsift.llm import decontamination
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.helpers import physical_plan, recorded_plans
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_doc_df,
    random_text,
    with_edge_case_rows,
)

QUESTION = "What is the airspeed of an unladen swallow flying north in May?"


def make_item_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items):
    tokens = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        n = min(10, len(item))
        ngrams = {tuple(item[start : start + n]) for start in range(len(item) - n + 1)}
        for start in range(len(tokens) if item else 0):
            if tuple(tokens[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    return len(tokens), list(zip(starts, ends)), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "shard_bytes", [2**27, 40_000], ids=["one scan", "several scans"]
)
def test_find_contamination_matches_brute_force_on_edge_cases(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    essay = random_text(rng, 600)
    items = [
        (2, QUESTION),
        (10, QUESTION),
        (10, "two WORDS"),
        (3, essay),
        (None, "any id"),
    ]
    items += [(4, None), (5, "?!"), (6, "école"), (7, "la " * 12), (2, QUESTION)]
    texts = [
        f"{random_text(rng, offset)} {QUESTION.upper()}"
        for offset in (0, 245, 250, 256, 40_000)
    ]
    texts += [
        QUESTION[:-13],
        essay[700:2500],
        "la " * 30,
        "two words two words, and two",
    ]
    rows = with_edge_case_rows(texts)
    result_df = decontamination.find_contamination(
        make_doc_df(spark, rows), make_item_df(spark, items)
    )
    assert_rows(
        result_df,
        [(doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows],
    )


def test_removes_only_contaminated_spans_or_documents(spark):
    cleaned_texts = {
        f'"Quiz: {QUESTION}" Answer below.': '"Quiz: Answer below.',
        QUESTION: "",
        f"({QUESTION}) Été, {QUESTION}": "(Été, ",
    }
    rows = with_edge_case_rows(cleaned_texts)
    items_df = make_item_df(spark, [(1, QUESTION)])
    cleaned_df = decontamination.remove_contaminated_spans(
        make_doc_df(spark, rows), items_df
    )
    assert_rows(
        cleaned_df,
        [
            (doc_id, cleaned_texts.get(text, text), *CLASHING_COLUMNS)
            for doc_id, text in rows
        ],
    )
    filtered_df = decontamination.drop_contaminated(make_doc_df(spark, rows), items_df)
    assert_rows(
        filtered_df,
        [(*row, *CLASHING_COLUMNS) for row in rows if row[1] not in cleaned_texts],
    )


def test_empty_benchmark_finds_no_contamination(spark):
    docs_df = make_doc_df(spark, [(1, "a b")])
    items_df = make_item_df(spark, [])
    assert_rows(decontamination.find_contamination(docs_df, items_df), [(1, 2, [], [])])


def test_ngram_lookup_uses_broadcast_joins_and_no_python_udfs(spark, as_if_large):
    docs_df = make_doc_df(spark, [(1, QUESTION)])
    items_df = make_item_df(spark, [(1, QUESTION)])
    with recorded_plans() as plans:
        final_plan = physical_plan(
            decontamination.find_contamination(docs_df, items_df)
        )
    assert (
        plans[-1].count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plans[-1]
    )
    assert not re.search("Python|Pandas|Arrow|RDD", "".join([*plans, final_plan]))
