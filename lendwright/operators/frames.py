"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwright.functions.scalar import quoted


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_like(df: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the schema of a batch or streaming DataFrame."""
    return create_small_dataframe(df.sparkSession, [], df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def ensure_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as typed NULLs. Column names are matched case-insensitively."""
    existing_names = {name.lower() for name in df.columns}
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name.lower() not in existing_names
    }
    return df.withColumns(missing_cols) if missing_cols else df


def align_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns in order, dropping the rest. Missing columns and failed casts become NULL."""
    cast_exprs = (
        f"TRY_CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in column_types.items()
    )
    return ensure_columns(df, column_types).selectExpr(*cast_exprs)


def pad_bins(df: DataFrame, bin_col: str, num_bins: int) -> DataFrame:
    """Append one row per zero-based bin index, with all other columns NULL, so that grouping includes empty bins."""
    return df.unionByName(
        df.sparkSession.range(0, num_bins, numPartitions=1).toDF(bin_col),
        allowMissingColumns=True,
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key: str | list[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows with a matching key and inserting the rest."""
    return (
        target_df.join(updates_df.select(key), key, "left_anti")
        .unionByName(updates_df)
        .select(*map(quoted, target_df.columns))
    )
