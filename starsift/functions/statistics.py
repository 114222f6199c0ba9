"""Correlation expressions that return null when undefined, never an error or a spurious value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.numbers import clip, finite_or_null

# Scales down values whose squares would overflow. A power of two leaves the mantissa unchanged.
_OVERFLOW_SCALE_FACTOR = 2.0**-560


def is_non_constant(value: Column | str) -> Column:
    """Return whether any two values in a group differ. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation_from_covariance(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Compute Pearson's r from a covariance and two variances, or the equivalent centred sums."""
    denominator = finite_or_null(F.sqrt(variance_x) * F.sqrt(variance_y))
    return clip(F.try_divide(covariance, denominator), -1.0, 1.0)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r over a group; null for fewer than two pairs or a constant column.

    On each row, ``x`` and ``y`` must both be non-null or both be null. Spark's ``corr`` is not used
    because on a constant column it raises under ANSI mode or returns floating-point noise. A column
    whose variance overflows is scaled down.
    """

    def correlate(a: Column, b: Column) -> Column:
        return correlation_from_covariance(
            F.covar_pop(a, b), F.var_pop(a), F.var_pop(b)
        )

    candidates = [
        correlate(x, y),
        correlate(x, _scale_down(y)),
        correlate(_scale_down(x), y),
    ]
    return F.when(is_non_constant(x) & is_non_constant(y), F.coalesce(*candidates))


def overflow_safe_aggregate(
    agg_func: Callable[[Column], Column], value: Column | str
) -> Column:
    """Compute a mean or standard deviation without overflowing near the largest double."""
    return F.coalesce(
        finite_or_null(agg_func(value)),
        agg_func(_scale_down(value)) / _OVERFLOW_SCALE_FACTOR,
    )


def _scale_down(value: Column | str) -> Column:
    return F.try_multiply(value, F.lit(_OVERFLOW_SCALE_FACTOR))
