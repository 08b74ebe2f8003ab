"""Statistics for short series stored in array columns. Arrays must have at least two elements and no nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.functions.text import bind


def array_sum(series: Column) -> Column:
    """Return the sum of the array elements."""
    return F.aggregate(series, F.lit(0.0), lambda acc, x: acc + x)


def mean(series: Column) -> Column:
    """Return the mean of the array elements."""
    return array_sum(series) / F.size(series)


def stddev(series: Column) -> Column:
    """Return the population standard deviation of the array elements."""
    squared_deviations = bind(
        mean(series), lambda avg: F.transform(series, lambda x: (x - avg) * (x - avg))
    )
    return F.sqrt(array_sum(squared_deviations) / F.size(series))


def slope(series: Column) -> Column:
    """Return the least-squares slope of the values against their array index."""
    length = F.size(series)
    weighted_values = F.transform(series, lambda x, i: x * (i - (length - 1) / 2))
    return 12 * array_sum(weighted_values) / (length * (length * length - 1))


def squared_distance(series: Column, other: Column) -> Column:
    """Return the squared Euclidean distance between two series of the same length."""
    return array_sum(
        F.zip_with(series, other, lambda left, right: (left - right) * (left - right))
    )
