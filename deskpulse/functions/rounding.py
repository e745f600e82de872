"""Exact decimal rounding of ratios, half away from zero.

Means and percentages are computed from integer sums and counts so that a value
like 201/200 rounds to 1.01 exactly, whatever the binary value of the quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, digits: int, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, digits)`` half away from zero, as a double.

    Both inputs are integer columns.  The result is null when either is null or
    the denominator is zero.
    """
    m = 10 ** digits
    num = numerator.cast("bigint") * F.lit(scale * m)
    den = F.nullif(denominator.cast("bigint"), F.lit(0))
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return (F.signum(num) * magnitude).cast("double") / F.lit(float(m))


def rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """Mean ``total / count`` rounded half away from zero; null when count is zero."""
    return rounded_ratio(total, count, digits)


def rounded_percent(part: Column, whole: Column, digits: int) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when whole is zero."""
    return rounded_ratio(part, whole, digits, scale=100)
