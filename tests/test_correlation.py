"""Tests for length-price statistics on hand-computed, degenerate and ill-conditioned cases."""

import numpy as np
import pytest

from starsift.operators import correlation
from starsift.queries import correlation as queries
from starsift.sources import tables
from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import NO_COALESCE_CONF, make_point_df, settings


def test_points_and_moments_match_hand_computed_values(spark, tiny_shop):
    points_df = queries.length_price_join(spark, tiny_shop).select(*correlation.AXES)
    assert_rows(
        points_df, [(11.0, 10.0), (10.0, 4.0), (11.0, 2.0), (9.0, 8.0), (9.0, 9.0)]
    )
    moments = [(5, 50.0, 33.0, 504.0, 265.0, 325.0, 10.0, 6.6)]
    assert_rows(queries.pair_moments(spark, tiny_shop), moments)
    assert_rows(queries.pearson_correlation(spark, tiny_shop), [(-0.363889, 5)], 1e-6)


def test_empty_texts_can_count_as_length_zero(spark, tiny_shop):
    reviews_df = tables.read_reviews(spark, tiny_shop)
    products_df = tables.read_products(spark, tiny_shop)
    points_df = correlation.length_price_points(
        reviews_df, products_df, count_empty=True
    )
    assert_rows(
        correlation.compute_pearson_correlation(points_df), [(0.712461, 5)], 1e-6
    )


@pytest.mark.parametrize(
    "pairs", [[], [(1, 2)], [(5, 1), (5, 2)], [(x, 900.1) for x in range(997)]], ids=len
)
def test_undefined_correlation_is_null(spark, pairs):
    points_df = make_point_df(spark, pairs).repartition(13)
    assert correlation.compute_pearson_correlation(points_df).collect() == [
        (None, len(pairs))
    ]


@pytest.mark.parametrize("shift, scale", [(1e9, 1), (0, 1e-9), (-1e6, 1e3)])
def test_correlation_is_invariant_to_price_shift_and_scale(spark, shift, scale):
    pairs = np.random.default_rng(0).integers(0, 50, (200, 2))
    transformed_df = make_point_df(spark, [(x, y * scale + shift) for x, y in pairs])
    assert_rows(
        correlation.compute_pearson_correlation(transformed_df),
        [(brute_force.pearson(pairs), 200)],
        1e-8,
    )


def test_rank_correlation_averages_ties_across_partitions(spark):
    pairs = np.random.default_rng(0).zipf(1.5, (300, 2))
    ranks = [[((v < x).sum() + (v <= x).sum() + 1) / 2 for x in v] for v in pairs.T]
    with settings(spark, NO_COALESCE_CONF):
        result_df = correlation.compute_spearman_correlation(
            make_point_df(spark, pairs)
        )
        assert_rows(result_df, [(brute_force.pearson(np.transpose(ranks)), 300)])


def test_outlier_trim_matches_numpy_reference(spark, shop):
    pairs = np.array(list(brute_force.compute_points(shop).values()))
    expected = []
    while not expected or len(pairs) < expected[-1][1]:
        expected.append((len(expected), len(pairs), brute_force.pearson(pairs)))
        pairs = pairs[
            (np.abs(pairs - pairs.mean(axis=0)) <= 4 * pairs.std(axis=0)).all(axis=1)
        ]
    assert_rows(queries.correlation_outlier_trim(spark, shop), expected)


def assert_huber_optimum(result_df, pairs):
    count, slope, intercept, loss = result_df.first()
    x, y = np.array(pairs, dtype=float).T
    residuals = y - intercept - slope * x
    clipped = np.clip(residuals, -2, 2)
    assert count == len(pairs)
    assert loss == pytest.approx(
        np.mean(clipped * (residuals - clipped / 2)), rel=1e-12, abs=1e-9
    )
    gradient = [clipped.mean(), np.mean(clipped * (x - x.mean()) / x.std())]
    assert gradient == pytest.approx([0, 0], abs=1e-7)


def test_robust_trend_converges_to_huber_optimum(spark, shop):
    pairs = list(brute_force.compute_points(shop).values())
    assert_huber_optimum(queries.robust_price_trend(spark, shop), pairs)


def assert_matches_bootstrap(result, pairs):
    pairs, rng = np.array(pairs), np.random.default_rng(0)
    estimates = [
        brute_force.pearson(rng.choice(pairs, len(pairs))) for _ in range(5000)
    ]
    assert result[:2] == (len(pairs), pytest.approx(brute_force.pearson(pairs)))
    assert result.std_error == pytest.approx(np.std(estimates), rel=0.15)
    assert 0.01 < np.mean(np.less(estimates, result.ci_low)) < 0.05
    assert 0.95 < np.mean(np.less(estimates, result.ci_high)) < 0.99


def test_bootstrap_matches_naive_resampling(spark, shop):
    result = queries.correlation_bootstrap(spark, shop).first()
    assert_matches_bootstrap(result, list(brute_force.compute_points(shop).values()))
