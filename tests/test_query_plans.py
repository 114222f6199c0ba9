"""Tests for the physical plans that the main queries would use on large tables."""

import re

import pytest

from starsift.models.tfidf import build_feature_table
from starsift.queries.inputs import corpus
from tests.helpers import physical_plan, settings


def test_feature_plan_tokenizes_once_without_shuffles_or_python_udfs(
    spark, awkward_shop
):
    plan = physical_plan(build_feature_table(corpus(spark, awkward_shop)))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_replace") == 1
