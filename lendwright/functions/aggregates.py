"""Aggregate expressions with explicit NULL handling. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from lendwright.functions.scalar import holds, indicator


def named(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name, preserving order, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if all values are NULL."""
    return coalesce(F.sum(value), lit(0))


def share_if(condition: Column) -> Column:
    """Return the fraction of rows that meet the condition. Rows where it is NULL count in the denominator."""
    return avg(indicator(condition))


def any_row(condition: Column) -> Column:
    """Return whether any row meets the condition; never NULL."""
    return holds(bool_or(condition))


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation over non-NULL pairs, or NULL if either side is constant across those pairs."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    coefficient = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return when(has_variance, coefficient / greatest(F.abs(coefficient), lit(1.0)))
