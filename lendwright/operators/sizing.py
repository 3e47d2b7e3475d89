"""Size-based broadcast and repartitioning helpers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

SMALL_TABLE_BYTES = 8 * 1024 * 1024
_SCAN_PARTITION_BYTES = 128 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without a job. It tracks file sizes for scans but is far too high for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for a single task."""
    return estimate_size_bytes(df) <= SMALL_TABLE_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if is_small(df) else df


@contextmanager
def measured(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for a ``with`` block, so Spark knows its actual size and can broadcast it if it is small."""
    df.persist()
    try:
        df.count()
        yield df.select("*")
    finally:
        df.unpersist()


def repartition_if_small(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
    """Repartition a DataFrame whose scan is too small to use every core. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= parallelism * _SCAN_PARTITION_BYTES:
        return df
    return df.repartition(parallelism, *partition_columns)
