"""Predicates and conversions for prices and volumes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf


def is_positive(column: str) -> Column:
    """Check that a float32 price or volume is finite and positive, in a form that supports predicate pushdown."""
    return (F.col(column) > F.lit(0).cast("float")) & (
        F.col(column) < F.lit(math.inf).cast("float")
    )


def positive_or_zero(column: str) -> Column:
    """Return the value as a double if it is finite and positive, otherwise 0, so that it is safe to sum."""
    return F.when(is_positive(column), F.col(column).cast("double")).otherwise(0.0)


def overflows_float32(value: Column) -> Column:
    """Check whether a finite double overflows to infinity when cast to float32."""
    return is_finite(value) & ~is_finite(value.cast("float"))


def differs_by_more_than(price: Column, base: Column, percent: float) -> Column:
    """Check whether ``price`` deviates from ``base`` by more than the given percentage of ``base``.

    Multiplying instead of dividing keeps the comparison exact for float32 prices and integer percentages.
    """
    return (
        F.abs(price.cast("double") - base.cast("double")) * 100
        > base.cast("double") * percent
    )
