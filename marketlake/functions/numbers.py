"""Comparisons and arithmetic that handle nulls and zeros safely."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be safely stored or negated."""
    return condition.eqNullSafe(True)


def strictly_between(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether the value lies inside the open interval."""
    low, high = bounds
    return (value > low) & (value < high)


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark sorts above all numbers."""
    return F.abs(value) < math.inf


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Check null-safe equality within a relative tolerance."""
    equal = left.eqNullSafe(right)
    if not tolerance:
        return equal
    return equal | null_as_false(
        F.abs(left - right) <= F.greatest(F.abs(left), F.abs(right)) * tolerance
    )


def percent_change(old: Column, new: Column) -> Column:
    """Return the percent change from `old` to `new`; null if either is null or `old` is 0."""
    return F.try_divide(new - old, old) * 100


def percent_change_or_zero(old: Column, new: Column) -> Column:
    """Return `percent_change`, or 0 where it is null."""
    return F.coalesce(percent_change(old, new), F.lit(0.0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum the value over the rows that match the condition; 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))
