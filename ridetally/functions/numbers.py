"""Numeric column helpers for values that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, least, lit, rint, when

# Doubles at or above this magnitude have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(name: str) -> Column:
    """Check that a column is positive and finite, using comparisons that push down to Parquet."""
    value = col(name)
    return (value > 0) & (value < math.inf)


def finite_or_zero(name: str) -> Column:
    return when(is_finite(name), col(name)).otherwise(0.0)


def int_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division without casting to double, so large counts stay exact."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return int_div(dividend + (divisor - 1), divisor)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the given bounds. Null maps to ``lower`` and NaN to ``upper``."""
    return least(greatest(value, lit(lower)), lit(upper))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round with ties away from zero, e.g. 10.125 to 10.13."""
    return F.round(value, places)


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round with ties to even, matching pandas exactly, e.g. 10.125 to 10.12.

    pandas scales in binary floating point first and rounds 8.345 to 8.35, whereas ``bround``
    works on the decimal digits and returns 8.34.
    """
    scale = 10.0**places
    return when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, rint(value * scale) / scale
    ).otherwise(value)
