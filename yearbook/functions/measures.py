"""Numeric column expressions. Undefined results are null to avoid errors in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity.

    Uses a range predicate so that it can be pushed down to the Parquet scan.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.nanvl(value, F.lit(None))


def percent_change(first: Column, last: Column) -> Column:
    """Return the percent change, or null if `first` is zero. The denominator is signed: -10 to -5 gives -50."""
    return nan_to_null(F.try_divide(last - first, first) * 100)


def first_to_last_growth(value_col: str) -> Column:
    """Aggregate: compute the percent change from the earliest to the latest non-null `value_col` in a series."""
    year = F.when(F.col(value_col).isNotNull(), F.col("year"))
    return percent_change(F.min_by(value_col, year), F.max_by(value_col, year))


def by_year(value_col: str = "value") -> Column:
    """Aggregate: build a map from year to non-null `value_col`. Each group must have at most one row per year."""
    return F.map_from_entries(
        F.collect_list(
            F.when(F.col(value_col).isNotNull(), F.struct("year", value_col))
        )
    )


def growth_class(percent: Column, flat: float = 1.0, fast: float = 5.0) -> Column:
    """Classify percent growth: within `flat` of zero is stagnant, and `fast` or more is accelerated."""
    return (
        F.when(percent.isNull(), "undefined")
        .when(percent < -flat, "declining")
        .when(percent <= flat, "stagnant")
        .when(percent < fast, "moderate")
        .otherwise("accelerated")
    )


def below_bound(value: Column, bound: Column) -> Column:
    """Check whether a finite value is below its lower bound. A null or NaN bound means unbounded."""
    return F.coalesce(finite_or_null(value) < nan_to_null(bound), F.lit(False))


def above_bound(value: Column, bound: Column) -> Column:
    """Check whether a finite value is above its upper bound. A null or NaN bound means unbounded."""
    return F.coalesce(finite_or_null(value) > nan_to_null(bound), F.lit(False))


def varies(value: Column | str) -> Column:
    """Aggregate: check whether a group has multiple distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the median given the two middle values, or null if they are opposite infinities."""
    return F.when(low == high, low).otherwise(nan_to_null((low + high) / 2))


def median_of_sorted(values: Column) -> Column:
    """Return the median of an array sorted in ascending order, or null if it is empty."""
    size = F.size(values)
    return midpoint(
        F.get(values, F.shiftright(size - 1, 1)), F.get(values, F.shiftright(size, 1))
    )
