"""Edge case tests for column expressions."""

import math
import sys
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions.arrays import array_literal, value_counts
from starsift.functions.numbers import plain_decimal, whole_number
from starsift.functions.ratings import sentiment
from starsift.functions.text import abbreviate, text_length, tokens
from starsift.plans.sizing import create_local_df
from tests.helpers import collect_column
from tests.shops import EMOJI, EDGE_CASE_TEXTS

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {value_type}")
    return collect_column(
        df.select(expression(F.col("value")).alias("result")), "result"
    )


def test_tokens_match_str_split_on_every_code_point(spark):
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    texts = [
        "x".join(map(chr, code_points[i : i + 4096]))
        for i in range(0, len(code_points), 4096)
    ]
    texts += [text for text in EDGE_CASE_TEXTS if text is not None]
    assert evaluate_expression(spark, tokens, texts) == [text.split() for text in texts]


def test_length_counts_code_points_and_is_null_for_empty_text(spark):
    lengths = {f"a{EMOJI}": 2, "\r\n": 2, " ": 1, "": None, None: None}
    assert evaluate_expression(spark, text_length, lengths) == list(lengths.values())


def test_abbreviates_only_texts_exceeding_width(spark):
    actual = evaluate_expression(
        spark, lambda text: abbreviate(text, 5), ["", "12345", EMOJI * 6]
    )
    assert actual == ["", "12345", f"{EMOJI * 2}..."]


def test_sentiment_has_inclusive_bounds_and_is_null_for_invalid_ratings(spark):
    labels = {
        2.5: "negative",
        -1.0: "negative",
        2.51: "neutral",
        3.49: "neutral",
        3.5: "positive",
        9.0: "positive",
        None: None,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
    }
    assert evaluate_expression(spark, sentiment, labels, "double") == list(
        labels.values()
    )
    assert evaluate_expression(spark, sentiment, ["5", "null", "NaN"]) == [
        "positive",
        None,
        None,
    ]


def test_numbers_are_parsed_strictly(spark):
    invalid = [
        "",
        "1e3",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "NaN",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    decimals = evaluate_expression(spark, plain_decimal, ["5", "-04.50", *invalid])
    assert decimals == [5, -4.5, *[None] * len(invalid)]
    invalid += ["-1", "1.0", "1234567890"]
    assert evaluate_expression(spark, whole_number, ["0", "007", *invalid]) == [
        0,
        7,
        *[None] * len(invalid),
    ]


@few_examples
@given(st.lists(st.lists(st.integers(0, 5)), min_size=1))
def test_value_counts_match_counter(spark, arrays):
    expected = [sorted(Counter(values).items()) for values in arrays]
    assert evaluate_expression(spark, value_counts, arrays, "array<int>") == expected


@few_examples
@given(st.lists(st.text()), st.lists(st.floats(allow_nan=False, allow_infinity=False)))
def test_array_literals_round_trip_losslessly(spark, texts, numbers):
    arrays = array_literal([*texts, *EDGE_CASE_TEXTS], "string"), array_literal(
        numbers, "double"
    )
    assert spark.range(1).select(*arrays).first() == (
        [*texts, *EDGE_CASE_TEXTS],
        numbers,
    )
