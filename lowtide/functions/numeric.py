"""Numeric helpers for missing values, safe division and bias-adjusted moments."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to each ratio feature's denominator, so that zero gives a large value instead of an error.
RATIO_EPSILON = 2.0**-52


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio feature; return null if an operand is null or the quotient is not finite."""
    return finite(F.try_divide(numerator, denominator + RATIO_EPSILON))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or an operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals to avoid bigint overflow."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def sample_kurtosis(n: Column, population_excess: Column) -> Column:
    """Convert Spark's population excess kurtosis to the bias-adjusted sample estimate G2."""
    n = n.cast("double")
    return F.when(
        n >= 4, (n - 1) * ((n + 1) * population_excess + 6) / ((n - 2) * (n - 3))
    )
