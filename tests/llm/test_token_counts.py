"""Tests for the token length histogram and derived statistics against per-document counts."""

import random
from collections import Counter

import pytest

from starsift.llm import token_counts
from starsift.plans.scratch import materialize
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import make_doc_df, random_text, with_edge_case_rows

LENGTHS = [*range(1, 91), 0, 5, 5, 5, 4095, 4096, 4096, 4097, 50_000, 2**31]


@pytest.fixture(scope="module")
def profile(spark):
    histogram_df = create_local_df(
        spark, Counter(LENGTHS).items(), "length long, n_docs long"
    )
    return materialize(token_counts.length_profile(histogram_df))


def test_histogram_counts_every_row_without_truncation(spark, encoder, ids_of):
    rows = with_edge_case_rows(["same", "same", random_text(random.Random(0), 60_000)])
    histogram_df = token_counts.length_histogram(make_doc_df(spark, rows), encoder)
    assert_rows(histogram_df, Counter(len(ids_of(text)) for _, text in rows).items())


def test_suffix_sums_accumulate_across_length_buckets(profile):
    expected = [
        (
            length,
            LENGTHS.count(length),
            max((other + 1 for other in LENGTHS if other < length), default=0),
            sum(other >= length for other in LENGTHS),
            sum(other for other in LENGTHS if other >= length),
            len(LENGTHS),
            sum(LENGTHS),
            sum(other <= length for other in LENGTHS) / len(LENGTHS),
            sum(min(other, length) for other in LENGTHS),
        )
        for length in set(LENGTHS)
    ]
    assert_rows(profile, expected)


def test_truncation_stats_support_arbitrary_context_limits(profile):
    limits = [0, 5, 2048, 4096, 8192, 2**31, 2**40]
    expected = [
        (
            limit,
            sum(length > limit for length in LENGTHS),
            sum(min(length, limit) for length in LENGTHS),
            sum(max(0, length - limit) for length in LENGTHS),
        )
        for limit in limits
    ]
    assert_rows(token_counts.truncation_stats(profile, limits), expected)


def test_every_percentile_is_exact(profile):
    expected = [(pct / 100, sorted(LENGTHS)[max(0, pct - 1)]) for pct in range(101)]
    assert_rows(
        token_counts.length_quantiles(profile, [quantile for quantile, _ in expected]),
        expected,
    )


def test_rejects_out_of_range_quantiles_and_limits(profile):
    with pytest.raises(ValueError):
        token_counts.length_quantiles(profile, [1.5])
    with pytest.raises(ValueError):
        token_counts.truncation_stats(profile, [-1])
