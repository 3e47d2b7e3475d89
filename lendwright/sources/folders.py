"""Read input tables by folder path, for use in the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from lendwright.schemas import TABLE_COLUMNS
from lendwright.sources.files import SharedPath
from lendwright.sources.tables import ParquetFolder, Tables, read_all
from lendwright.sources.warehouse import Warehouse


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a folder as a warehouse if it contains staged tables, or as a plain Parquet folder otherwise."""
    if not SharedPath(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder {folder}.")
    is_warehouse = any(
        name in TABLE_COLUMNS for name in SharedPath(spark, folder).names()
    )
    return Warehouse(spark, folder) if is_warehouse else ParquetFolder(spark, folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return open_tables(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return read_all(open_tables(spark, folder), *names)
