"""Read input tables by name and validate them against their declared schemas."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from lendwright.functions.scalar import quoted
from lendwright.operators.frames import create_small_dataframe
from lendwright.schemas import (
    CORE_COLUMNS,
    LABELLED_APPLICATIONS,
    NEW_APPLICATIONS,
    get_required_columns,
    get_table_schema,
)
from lendwright.session import map_concurrently
from lendwright.sources.files import SharedPath

log = logging.getLogger(__name__)


class TableNotFoundError(FileNotFoundError):
    """Raised when a source does not contain the requested table."""


class Tables(Protocol):
    """A source of input tables, such as a Parquet folder, a warehouse or a database."""

    @property
    def spark(self) -> SparkSession: ...

    def read(self, name: str) -> DataFrame:
        """Read a table. Implementations must raise ``TableNotFoundError`` if it does not exist."""

    def revision(self, names: Sequence[str]) -> str | None:
        """Return a fingerprint that changes whenever any of these tables changes, or None if unsupported."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Lowercase column names, cast columns to their declared types and replace NaN with NULL.

    Columns not used by any feature keep their types. A missing required column raises ``ValueError`` here,
    before any job runs. Tables without a declared schema are returned unchanged.
    """
    declared_types = CORE_COLUMNS.get(table)
    if declared_types is None:
        return df
    missing_columns = set(get_required_columns(table)) - {
        name.lower() for name in df.columns
    }
    if missing_columns:
        raise ValueError(
            f"Table {table} lacks the columns {', '.join(sorted(missing_columns))}."
        )

    def build_column_expr(name: str, source_type: str) -> str:
        target_type = declared_types.get(name.lower(), source_type)
        expr = (
            f"nanvl({quoted(name)}, NULL)"
            if source_type in ("float", "double")
            else quoted(name)
        )
        expr = expr if target_type == source_type else f"CAST({expr} AS {target_type})"
        return f"{expr} AS {quoted(name.lower())}"

    return df.selectExpr(
        *(build_column_expr(name, source_type) for name, source_type in df.dtypes)
    )


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of files.

    Streams process a backlog in micro-batches of ``bytes_per_batch``, which limits the work lost on interruption.
    """

    spark: SparkSession
    path: str
    bytes_per_batch: int = 256 * 1024**3

    def read(self, name: str) -> DataFrame:
        if self._location(name).is_empty():
            raise TableNotFoundError(f"The folder {self.path} holds no {name}.parquet.")
        return conform_to_schema(
            self.spark.read.parquet(self._location(name).path), name
        )

    def revision(self, names: Sequence[str]) -> str:
        """Hash the paths, sizes and modification times of the tables' files without opening them."""
        existing_paths = [
            location.path
            for location in map(self._location, names)
            if location.exists()
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(existing_paths)
        )
        return str(
            files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table using its declared schema: existing files first, then new files as they arrive."""
        reader = self.spark.readStream.schema(get_table_schema(name)).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        location = self._location(name).path
        if self._location(name).is_file():
            # The file source requires a folder or a glob, so use a glob that matches only this file.
            location = f"{self.path}/{{{name}}}.parquet"
        return conform_to_schema(reader.parquet(location), name)

    def _location(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}.parquet")


@dataclass(frozen=True)
class DataFrameTables:
    """A table source backed by caller-provided DataFrames."""

    spark: SparkSession
    frames: Mapping[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        if name not in self.frames:
            raise TableNotFoundError(f"No table {name} was given.")
        return conform_to_schema(self.frames[name], name)

    def revision(self, names: Sequence[str]) -> None:
        return None


@dataclass(frozen=True)
class CatalogTables:
    """A table source backed by a database in the session's catalog."""

    spark: SparkSession
    database: str

    def read(self, name: str) -> DataFrame:
        qualified_name = f"{self.database}.{quoted(name)}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise TableNotFoundError(f"The catalog holds no {qualified_name}.")
        return conform_to_schema(self.spark.table(qualified_name), name)

    def revision(self, names: Sequence[str]) -> None:
        return None


def read_or_empty(source: Tables, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its declared schema if it does not exist."""
    try:
        return source.read(name)
    except TableNotFoundError:
        log.warning("There is no %s, so it counts as empty.", name)
        return create_small_dataframe(source.spark, [], get_table_schema(name))


def read_all(source: Tables, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, because schema inference can trigger a Spark job for each."""
    return map_concurrently(source.spark, source.read, names)


def union_datasets(labelled_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union labelled and new applications, adding a ``dataset`` column set to 'train' and 'test' respectively."""
    return labelled_df.select(lit("train").alias("dataset"), "*").unionByName(
        new_df.select(lit("test").alias("dataset"), "*"), allowMissingColumns=True
    )


def read_all_applications(source: Tables) -> DataFrame:
    """Read the labelled and new applications into one DataFrame."""
    return union_datasets(*read_all(source, LABELLED_APPLICATIONS, NEW_APPLICATIONS))
