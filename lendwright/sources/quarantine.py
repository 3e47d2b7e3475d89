"""Store accepted and rejected CSV lines in a single write, keeping a table consistent with its quarantine table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from lendwright.functions.scalar import quoted
from lendwright.sources.warehouse import Version, Warehouse

OUTCOME_COLUMN = "load_outcome"
REJECTION_COLUMNS = {
    "rejected_reason": "string",
    "rejected_column": "string",
    "rejected_line": "string",
}


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rejected lines for ``table``."""
    return f"{table}_rejected"


def with_load_outcome(
    validated_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Select ``columns`` from validated lines, plus any rejection details and the ``OUTCOME_COLUMN`` partition key."""
    is_rejected = col("reason").isNotNull()
    return validated_df.select(
        *columns,
        col("reason").alias("rejected_reason"),
        col("bad_column").alias("rejected_column"),
        when(is_rejected, col("line_text")).alias("rejected_line"),
        when(is_rejected, "rejected").otherwise("accepted").alias(OUTCOME_COLUMN),
    )


def commit_outcomes(
    warehouse: Warehouse,
    table: str,
    folder: str,
    column_types: Mapping[str, str],
    key_columns: Sequence[str] = (),
    **notes: Any,
) -> None:
    """Commit the two partitions of ``folder`` as the table and its quarantine table, which includes ``key_columns``."""

    def build_version(columns: Mapping[str, str], outcome: str) -> Version:
        schema = StructType.fromDDL(
            ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
        )
        return Version(
            folder, schema.jsonValue(), {OUTCOME_COLUMN: outcome}, notes=notes
        )

    quarantine_columns = {
        name: column_types[name] for name in key_columns
    } | REJECTION_COLUMNS
    warehouse.commit(
        get_quarantine_table_name(table), build_version(quarantine_columns, "rejected")
    )
    warehouse.commit(table, build_version(column_types, "accepted"))
