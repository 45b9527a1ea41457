"""Arithmetic expressions with well-defined handling of division by zero, nulls and non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0 or either operand is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide like `safe_divide`, but return 0 instead of null."""
    return coalesce_zero(safe_divide(numerator, denominator))


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over the rows that match the condition, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(F.when(condition, F.col(column))))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`, or null if `base` is 0."""
    return safe_divide(value - base, base) * 100


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact floor division of non-negative integers."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact ceiling division of non-negative integers."""
    return floor_div(dividend.cast("long") + divisor - 1, divisor)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.when(F.abs(value) < math.inf, value)
