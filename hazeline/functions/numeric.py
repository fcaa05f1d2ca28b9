"""Means, rounding and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    count_if,
    covar_pop,
    rint,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

SUM_TYPE = DecimalType(28, 6)


def mean_from_total(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a decimal with scale 16, or null if the count is zero."""
    return try_divide(total.cast(SUM_TYPE), count)


def exact_mean(values: Column) -> Column:
    """Compute the mean of a decimal column, rounded to the nearest double.

    The sum is exact, so the result does not depend on partitioning, equal means produce equal
    doubles, and floating-point error cannot push a mean across a band boundary.
    """
    return mean_from_total(F.sum(values), F.count(values)).cast("double")


def mean_of_means(means: Column) -> Column:
    """Compute the unweighted mean of ``exact_mean`` results as a decimal.

    Each input has up to 1e-13 of floating-point error. Rounding to 12 places removes it, so
    ranking and rounding handle exact ties and halfway values correctly.
    """
    return F.round(avg(means.cast(DecimalType(28, 15))), 12)


def round_to_tenth(value: Column) -> Column:
    """Round a double to one decimal place using half-even rounding."""
    return rint(value * 10) / 10


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative doubles to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def rmse(predicted: Column, actual: Column) -> Column:
    """Compute the root mean squared error, treating floating-point noise below 1e-6 as 0."""
    error = sqrt(avg(F.pow(predicted - actual, 2)))
    return when(error < 1e-6, 0.0).otherwise(error)


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if there are fewer than ``min_pairs`` pairs or either column is constant.
    Spark's built-in ``corr`` raises an error on a constant column in ANSI mode.
    """
    paired_x = when(y.isNotNull(), x.cast("double"))
    paired_y = when(x.isNotNull(), y.cast("double"))
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    correlation = try_divide(covar_pop(paired_x, paired_y), stddev_product)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return when(
        both_vary & (pair_count(x, y) >= min_pairs), clamp(correlation, -1.0, 1.0)
    )


def descending_sort_key(value: Column) -> Column:
    """Reverse integer sort order with bitwise NOT; negation would overflow at the minimum value."""
    return bitwise_not(value)
