"""Null-safe arithmetic and basic statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so this one comparison excludes both.
    return F.when(F.abs(value) < math.inf, value)


def safe_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def percent_where(condition: Column) -> Column:
    """Aggregate: return the percentage of rows matching a condition, or null for empty input."""
    return safe_percent(F.count_if(condition), F.count("*"))


def lift_pct(treated: Column, untreated: Column) -> Column:
    """Return the percent lift of ``treated`` over ``untreated``, or null if ``untreated`` is 0."""
    return 100 * (F.try_divide(treated, untreated) - 1)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_constant(value: Column | str) -> Column:
    """Aggregate: check whether all values are equal. Unlike a zero-variance check, it is exact."""
    return F.min(value) == F.max(value)


def sample_skewness(value: Column) -> Column:
    """Aggregate: return bias-corrected skewness; null for fewer than 3 values, 0 if constant."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(is_constant(value), 0.0).otherwise(corrected))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even sizes."""
    size = F.size(values)
    return (values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]) / 2


def array_sum(values: Column) -> Column:
    """Sum an integer array, treating null elements as 0."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, zero))
