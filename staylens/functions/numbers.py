"""Numeric cleaning and safe arithmetic that returns null instead of raising or propagating NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    coalesce,
    exists,
    exp,
    expr,
    isnull,
    java_method,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from staylens.functions.core import ColumnOrName, to_column, quoted, evaluate_once


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return coalesce(F.abs(to_column(value).cast("double")) < math.inf, lit(False))


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), to_column(value))


def magnitude(name: str) -> Column:
    """Return a column's absolute value, or null if it is non-finite or negation overflows."""
    value = quoted(name)
    return expr(
        f"if(abs(double({value})) < double('inf'), abs(try_subtract(0, {value})), NULL)"
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero or null."""
    return try_divide(to_column(numerator) * 100.0, denominator)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = to_column(value) if where is None else when(where, to_column(value))
    return coalesce(F.sum(value), lit(0))


def all_finite(values: ColumnOrName, length: int) -> Column:
    """Check whether an array has exactly ``length`` elements, all of them finite."""
    is_complete = (size(values) == length) & ~exists(values, isnull)
    is_bounded = is_finite(array_min(values)) & is_finite(array_max(values))
    return coalesce(is_complete & is_bounded, lit(False))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of an array's maximum, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def softmax(scores: ColumnOrName) -> Column:
    """Convert decision scores to probabilities, subtracting the maximum to avoid overflow."""
    exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
    return evaluate_once(
        exp_scores, lambda arr: transform(arr, lambda x: x / array_sum(arr))
    )


def chi_square_sf(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Compute the chi-square survival function using Spark's bundled Apache Commons Math."""
    return java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        to_column(dof) / 2.0,
        to_column(statistic) / 2.0,
    ).cast("double")
