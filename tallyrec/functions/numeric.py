"""Arithmetic that is safe under ANSI mode."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the rating scale.
MIN_STARS = 1.0
MAX_STARS = 5.0

# Wide enough for sums and differences of 64-bit integers.
WIDE_INTEGER = "decimal(38,0)"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def safe_ratio(numerator: Column, denominator: Column, default: float) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def clamp(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp ``value`` to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def difference_with_tolerance(left: Column, right: Column, n_terms: Column) -> Column:
    """Return ``left - right``, or exactly 0 if it is within the rounding error of summing ``n_terms`` values."""
    tolerance = 4 * sys.float_info.epsilon * F.sqrt(n_terms) * F.abs(left)
    return F.when(F.abs(left - right) <= tolerance, 0.0).otherwise(left - right)


def round_to(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimal places, with ties rounded away from zero.

    Spark's built-in rounding converts doubles via a decimal string, which is too slow to run on every item pair.
    """
    scaled = F.abs(value) * float(10**places)
    return F.when(
        scaled < 2**52, F.floor(scaled + 0.5) * F.signum(value) / 10**places + 0.0
    ).otherwise(value)


def wide_sum(value: Column) -> Column:
    """Aggregate 64-bit integers into an exact decimal sum, which may exceed 64 bits."""
    return F.sum(value.cast(WIDE_INTEGER))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def round_mean(total: Column, count: Column) -> Column:
    """Return the mean ``total / count`` of integers to two decimal places, with ties rounded away from zero.

    Uses integer arithmetic, because floating-point error can round a value near a tie in the wrong
    direction. Returns null when ``count`` is 0.
    """
    remainder = (total % count).cast("bigint")
    rounding_offset = F.when(remainder < 0, -count).otherwise(count)
    hundredths = integer_divide(remainder * 200 + rounding_offset, count * 2)
    mean = integer_divide(total, count) + hundredths.cast("decimal(3,0)") / 100
    return F.when(count > 0, mean.cast("double"))


def hash_fraction(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic uniform value in (0, 1), so that task retries produce the same values."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
