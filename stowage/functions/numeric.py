"""Arithmetic with well-defined behavior for overflow, NaN and infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Check for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating toward zero. The ``/`` operator would cast to double."""
    return call_function("div", dividend, lit(divisor))


def floor_double(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a bigint, which can overflow."""
    below_threshold = F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD
    return when(below_threshold, floor(value).cast("double")).otherwise(value)


def difference_as_double(value: Column, origin: Column) -> Column:
    """Return ``value - origin`` as a double, subtracting before casting unless that overflows."""
    exact_diff = try_subtract(value, origin).cast("double")
    return coalesce(exact_diff, value.cast("double") - origin.cast("double"))


def exact_sum(value: Column, scale: int) -> Column:
    """Sum decimals at precision 38. Spark's ``sum`` only widens the input precision by 10."""
    return F.sum(value.cast(DecimalType(38, scale)))


def exact_mean(value: Column, value_type: DecimalType) -> Column:
    """Average decimals of up to 18 digits, preserving the type and rounding half away from zero.

    ``avg`` rounds to four extra decimal places, so rounding its result would cause double rounding.
    """
    scale_factor = 10**value_type.scale
    total = exact_sum(value * scale_factor, 0)
    count = F.count(value)
    magnitude = integer_divide(F.abs(total) * 2 + count, when(count > 0, count * 2))
    unscaled_mean = when(total < 0, -magnitude).otherwise(magnitude)
    return (unscaled_mean.cast(DecimalType(19, 0)) / scale_factor).cast(value_type)


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``key`` and ``seed``.

    Unlike ``rand``, the result is stable across retries, repartitioning and reruns.
    """
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
