"""Ratios that are safe from division-by-zero errors."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide


def smoothed_ratio(
    numerator: Column | str, denominator: str, smoothing: float
) -> Column:
    """Divide by ``denominator + smoothing``, which keeps the ratio finite when the denominator is 0."""
    return try_divide(numerator, col(denominator) + smoothing)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
