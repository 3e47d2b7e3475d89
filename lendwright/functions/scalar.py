"""Row-level column expressions with the library's null-handling rules.

Arithmetic propagates NULL and never raises on division by zero. Conditions evaluate to false on NULL.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    try_divide,
    when,
)

DAYS_PER_YEAR = 365


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Resolve a string to the column with that exact name. Return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def constant(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict of any size as a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def zero_to_null(value: Column | str) -> Column:
    """Replace zero with NULL."""
    return nullif(column(value), lit(0))


def non_finite_to_null(value: Column | str) -> Column:
    """Replace NaN and infinity with NULL."""
    value = column(value)
    return when(F.abs(value) < math.inf, value)


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as floating point, returning NULL when the divisor is zero."""
    return try_divide(dividend, divisor)


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as floating point, returning 0 when undefined, as is conventional for classification metrics."""
    return coalesce(safe_ratio(dividend, divisor), lit(0.0))


def days_to_years(days: Column | str) -> Column:
    """Convert a day offset (negative in the past) to years ago. Subtracting from zero avoids a negative zero."""
    return (lit(0.0) - column(days)) / DAYS_PER_YEAR


def clip(
    value: Column | str, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves NULL."""
    clipped = value = column(value)
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = when(value > upper, upper).otherwise(clipped)
    return clipped


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating NULL as false."""
    return coalesce(condition, lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return holds(condition).cast("bigint")


def membership_flag(value: Column | str, members: Sequence[str]) -> Column:
    """Return 1 if the value exactly matches any of ``members``, otherwise 0."""
    return indicator(column(value).isin(*members))


def bucketize(value: Column | str, edges: Sequence[float]) -> Column:
    """Return the bucket index (the number of edges at or below the value), or -1 for NULL."""
    value = column(value)
    bucket_index = sum(
        (indicator(value >= edge) for edge in edges), lit(0).cast("bigint")
    )
    return when(value.isNull(), -1).otherwise(bucket_index)
