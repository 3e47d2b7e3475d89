"""Pipeline stage 1: load a delivery's CSV files into the staging tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql.functions import count

from lendwright.schemas import DELIVERY_FILES, TABLE_COLUMNS
from lendwright.session import map_concurrently
from lendwright.sources.csv_files import CsvFile
from lendwright.sources.files import SharedPath
from lendwright.sources.quarantine import OUTCOME_COLUMN, commit_outcomes
from lendwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Typing:
    """Rules for resolving the column types of a delivery.

    Attributes:
        declared: Fixed column types by table. A line is rejected if a field does not match its declared type.
        infer_undeclared: Whether to infer the narrowest compatible type for undeclared columns instead of reading
            them as strings. Inference costs one extra scan per file with such columns. Neither option rejects lines.
        decimal_integers: Whether BIGINT columns also accept ``12.0``, which is how many tools export nullable integers.
    """

    declared: Mapping[str, Mapping[str, str]] = field(
        default_factory=TABLE_COLUMNS.copy
    )
    infer_undeclared: bool = True
    decimal_integers: bool = False

    def of(self, file: CsvFile, table: str) -> dict[str, str]:
        """Return the data type used to read each column of the file."""
        type_overrides = {"bigint": "double"} if self.decimal_integers else {}
        declared = {
            name: type_overrides.get(dtype, dtype)
            for name, dtype in self.declared.get(table, {}).items()
        }
        return (
            file.inferred_types(declared)
            if self.infer_undeclared
            else file.declared_types(declared)
        )


INFERRED_TYPES = Typing()
UNDECLARED_AS_STRING = Typing(infer_undeclared=False)


class FileLoadResult(NamedTuple):
    """Load result for one expected file. ``table_rows`` is None if its table has never been loaded."""

    file_name: str
    table_name: str
    status: str
    rows_loaded: int
    rows_rejected: int
    table_rows: int | None


FILE_LOAD_SCHEMA = "file_name string, table_name string, status string, rows_loaded bigint, rows_rejected bigint, table_rows bigint"


def stage_delivery(
    folder: str, warehouse: Warehouse, typing: Typing = INFERRED_TYPES
) -> list[FileLoadResult]:
    """Overwrite the staging table for each expected file in ``folder``.

    A missing file is reported as skipped and its table is left unchanged. Unexpected files are ignored.
    """
    delivery_path = SharedPath(warehouse.spark, folder)
    if not delivery_path.exists():
        raise FileNotFoundError(f"There is no delivery at {folder}.")
    delivered_files = delivery_path.names()

    def load_file(file_name: str) -> FileLoadResult:
        table = DELIVERY_FILES[file_name]
        if file_name in delivered_files:
            status = "loaded"
            counts = stage_file(f"{folder}/{file_name}", table, warehouse, typing)
            log.info(
                "Loaded %s into %s: %d rows, %d lines rejected.",
                file_name,
                table,
                *counts,
            )
        else:
            status, counts = "skipped", (0, 0)
            log.warning(
                "%s has no %s, so %s keeps its content.", folder, file_name, table
            )
        table_rows = warehouse.read(table).count() if warehouse.exists(table) else None
        return FileLoadResult(file_name, table, status, *counts, table_rows)

    return map_concurrently(warehouse.spark, load_file, DELIVERY_FILES)


def stage_file(
    path: str, table: str, warehouse: Warehouse, typing: Typing = INFERRED_TYPES
) -> tuple[int, int]:
    """Overwrite a table and its quarantine from a CSV file in one write; return the accepted and rejected line counts.

    Declared columns come first, filled with NULL if missing from the file, followed by any undeclared columns. The
    file's column names are stored in the table metadata as ``header``.
    """
    file = CsvFile.open(warehouse.spark, path)
    declared = typing.declared.get(table, {})
    column_types = typing.of(file, table)
    if missing_columns := [name for name in declared if name not in column_types]:
        log.warning(
            "%s lacks the columns %s, which will be NULL.",
            path,
            ", ".join(missing_columns),
        )
    folder = warehouse.new_folder(table)
    observation = Observation()
    observed_df = file.read(column_types).observe(
        observation,
        count("*").alias("lines"),
        count("rejected_reason").alias("rejected"),
    )
    observed_df.write.partitionBy(OUTCOME_COLUMN).parquet(warehouse.path(folder))
    commit_outcomes(
        warehouse, table, folder, {**declared, **column_types}, header=file.columns
    )
    return (
        observation.get["lines"] - observation.get["rejected"],
        observation.get["rejected"],
    )
