"""Stream delivered CSV lines into staging tables."""

from pyspark.sql.streaming import StreamingQuery

from lendwright.schemas import DELIVERY_FILES, TABLE_COLUMNS
from lendwright.sources.archive import Archive, values_by_header
from lendwright.sources.quarantine import (
    OUTCOME_COLUMN,
    commit_outcomes,
    with_load_outcome,
)
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming.sinks import get_append_folder, start_append_stream

_LINE_METADATA_COLUMNS = {"line_id": "bigint", "delivery": "bigint"}


def get_stream_table_name(file_name: str) -> str:
    """Return the name of the staging table for lines streamed from files named ``file_name``."""
    return f"{DELIVERY_FILES[file_name]}_arrivals"


def stage_lines(
    archive: Archive, file_name: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append lines streamed from files named ``file_name`` to a typed staging table, and quarantine malformed ones.

    Unlike in the batch load, each delivery is appended to the previous ones. Both tables are partitions of one sink,
    so they stay in sync.
    """
    source_table = DELIVERY_FILES[file_name]
    target_table = get_stream_table_name(file_name)
    staged_df = with_load_outcome(
        archive.named(file_name).checked_lines(),
        [*_LINE_METADATA_COLUMNS, *values_by_header(source_table)],
    )
    if not warehouse.exists(target_table):
        commit_outcomes(
            warehouse,
            target_table,
            get_append_folder(target_table),
            _LINE_METADATA_COLUMNS | TABLE_COLUMNS[source_table],
            list(_LINE_METADATA_COLUMNS),
        )
    return start_append_stream(
        staged_df, warehouse, target_table, interval, [OUTCOME_COLUMN]
    )
