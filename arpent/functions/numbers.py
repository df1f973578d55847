"""Arithmetic on prices and areas that may be null, zero or non-finite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating it."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(value), value)


def unit_price(price: Column, area: Column) -> Column:
    """Compute the price per square metre; null if it is not finite, e.g. when the area is 0."""
    return finite_or_null(F.try_divide(price, area))


def round_price(value: Column) -> Column:
    """Round to whole euros using half-even (banker's) rounding."""
    return F.rint(value).try_cast("bigint")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
