"""Column expressions for validating numbers and parsing them from untrusted strings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"

# Every double of at least this magnitude is an integer.
_DOUBLE_INTEGRAL_THRESHOLD = float(2**52)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input.

    Written as a range predicate so that it can be pushed down to file scans.
    """
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range from ``low`` to ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_as_double(value: Column) -> Column:
    """Return the floor as a double, including for values outside the 64-bit integer range."""
    return F.when(
        F.abs(value) < _DOUBLE_INTEGRAL_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def rank_key(score: Column | str, decimals: int) -> Column:
    """Return a sort key that treats scores equal to ``decimals`` decimal places as ties.

    This stops floating-point error from affecting ranks, at a fraction of the cost of ``round``.
    """
    return F.rint(F.try_multiply(score, F.lit(10.0**decimals)))


def plain_decimal(text: Column) -> Column:
    """Parse a string like ``5`` or ``-4.5`` as a double; null for exponents, NaN or other input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as a long; null for any other input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
