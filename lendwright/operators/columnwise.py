"""Compute the same statistics for many columns in a single pass.

Unpivoting keeps the query plan small enough for code generation regardless of table width, and spreads the final
aggregation of the columns across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, posexplode

from lendwright.functions.scalar import constant, quoted
from lendwright.operators.frames import pad_bins


def columns_to_array(columns: Sequence[str], dtype: str) -> Column:
    """Combine the columns into an array of ``dtype``. Values that cannot be cast become NULL."""
    elements = ", ".join(f"TRY_CAST({quoted(name)} AS {dtype})" for name in columns)
    return expr(f"CAST(array({elements}) AS array<{dtype}>)")


def cells(
    df: DataFrame, columns: Sequence[str], dtype: str, beside: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of column index (``group``) and ``value``, keeping the ``beside`` columns."""
    return df.select(
        posexplode(columns_to_array(columns, dtype)).alias("group", "value"), *beside
    )


def get_group_name(names: Sequence[str]) -> Column:
    """Look up each row's ``group`` index in ``names``."""
    return get(constant(list(names), "array<string>"), col("group").cast("int"))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    name_col: str,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Return one row per numeric column, with its name in ``name_col`` and the aggregates of its ``value``.

    Each column is padded with one NULL so that it appears even for empty input. The aggregates must ignore NULLs.
    """
    unpivoted_df = pad_bins(cells(df, columns, "double", beside), "group", len(columns))
    summary_df = unpivoted_df.groupBy("group").agg(*aggregates)
    return summary_df.select(
        get_group_name(columns).alias(name_col), *summary_df.columns[1:]
    )
