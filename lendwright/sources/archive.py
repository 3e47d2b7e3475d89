"""The delivery archive: CSV deliveries stored as a file metadata table and a table of raw lines.

Lines can be profiled and validated in place, or restored as folders of CSV files for the loader.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    broadcast,
    col,
    explode,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from lendwright.functions.csv_fields import validate_lines, split_lines, cast_fields
from lendwright.functions.scalar import constant
from lendwright.operators.frames import create_small_dataframe
from lendwright.operators.sizing import broadcast_if_small
from lendwright.schemas import (
    ARCHIVED_FILES,
    ARCHIVED_LINES,
    DELIVERY_FILES,
    TABLE_COLUMNS,
)
from lendwright.sources.csv_files import FIELD_KINDS, count_field_kinds, inferred_type
from lendwright.sources.files import SharedPath
from lendwright.sources.tables import Tables, read_all

LINES_PER_PART = 2_000_000
FILES_PER_JOB = 1_000


@dataclass(frozen=True)
class Archive:
    """``files`` holds each file's delivery, name and header; ``lines`` (batch or streaming) holds its data lines."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(cls, tables: Tables) -> "Archive":
        return cls(*read_all(tables, ARCHIVED_FILES, ARCHIVED_LINES))

    def named(self, *file_names: str) -> "Archive":
        """Filter the archive by exact file name."""
        return Archive(
            self.files.filter(col("file_name").isin(*file_names)), self.lines
        )

    def column_types(self) -> DataFrame:
        """Return one row per file and header column, with its field counts by kind and its inferred type."""
        headers_df = self.files.select("file_id", _split_header().alias("header"))
        lines_df = self.lines.join(broadcast_if_small(headers_df), "file_id")
        counts_df = count_field_kinds(
            split_lines(lines_df), size("header"), by=["file_id"]
        )
        columns_df = headers_df.select(
            "file_id", posexplode("header").alias("position", "column_name")
        )
        column_counts_df = columns_df.join(
            counts_df, ["file_id", "position"], "left"
        ).fillna(0)
        return column_counts_df.select(
            "file_id",
            (col("position") + 1).cast("bigint").alias("column_number"),
            "column_name",
            *(f"{kind}_fields" for kind in FIELD_KINDS),
            inferred_type().alias("inferred_type"),
        )

    def checked_lines(self) -> DataFrame:
        """Split the lines of the expected delivery files and validate each against its own file's header."""
        types_by_file = {
            file_name: TABLE_COLUMNS[table]
            for file_name, table in DELIVERY_FILES.items()
        }
        declared = constant(types_by_file, "map<string, map<string, string>>")[
            col("file_name")
        ]

        def get_positions(dtype: str) -> Column:
            return array_compact(
                transform(
                    _split_header(),
                    lambda name, i: when(declared[lower(name)] == dtype, i),
                )
            )

        layout = {
            "header": _split_header(),
            "integers": get_positions("bigint"),
            "doubles": get_positions("double"),
        }
        files_df = self.named(*DELIVERY_FILES).files.withColumns(
            {**layout, "columns": transform(_split_header(), lower)}
        )
        return validate_lines(
            self.lines.join(broadcast_if_small(files_df), "file_id"), *map(col, layout)
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines that the loader would reject, with the rejection reason."""
        rejected_df = self.checked_lines().filter(col("reason").isNotNull())
        return rejected_df.select(
            "line_id", "delivery", "file_name", "reason", "bad_column", "line_text"
        )

    def restore(self, root: str) -> dict[int, str]:
        """Restore deliveries as CSV folders under the new folder ``root``; return their paths by ascending delivery.

        Each job writes up to ``FILES_PER_JOB`` files. A file with more than ``LINES_PER_PART`` lines becomes a folder
        of part files, each with a header, so that no single task has to write a large file.
        """
        deliveries = set()
        remaining_df = self.files.orderBy("file_id")
        while files := remaining_df.take(FILES_PER_JOB):
            self._restore_files(files, root)
            deliveries.update(file.delivery for file in files)
            remaining_df = self.files.filter(
                col("file_id") > files[-1].file_id
            ).orderBy("file_id")
        return {
            delivery: _get_delivery_folder(root, delivery)
            for delivery in sorted(deliveries)
        }

    def _restore_files(self, files: list[Row], root: str) -> None:
        lines_df = self.lines.filter(
            col("file_id").isin([file.file_id for file in files])
        )
        line_counts = dict(lines_df.groupBy("file_id").count().collect())
        part_counts = {
            file.file_id: math.ceil(line_counts.get(file.file_id, 1) / LINES_PER_PART)
            for file in files
        }
        temp_folder = f"{root}/_parts/from-{files[0].file_id}"
        _write_parts(lines_df, files, part_counts, temp_folder)
        for file in files:
            if "/" in file.file_name:
                raise ValueError(f"{file.file_name!r} is not a plain file name.")
            partition_path = SharedPath(
                self.files.sparkSession, f"{temp_folder}/file_id={file.file_id}"
            )
            source = (
                partition_path
                if part_counts[file.file_id] > 1
                else partition_path.only_part()
            )
            source.move_to(
                f"{_get_delivery_folder(root, file.delivery)}/{file.file_name}"
            )


def values_by_header(table: str) -> list[Column]:
    """Extract a table's declared columns from :meth:`Archive.checked_lines`; NULL if missing from a file's header."""
    types = TABLE_COLUMNS[table]
    return cast_fields(
        {name: (array_position("columns", name) - 1).cast("int") for name in types},
        types,
    )


def _get_delivery_folder(root: str, delivery: int) -> str:
    return f"{root}/delivery-{delivery}"


def _split_header() -> Column:
    return split("header_line", ",")


def _write_parts(
    lines_df: DataFrame, files: list[Row], part_counts: dict[int, int], path: str
) -> None:
    """Hash-partition each file's lines into part files, each written by one task and starting with the header."""
    layout_rows, task_count = [], 0
    for file in files:
        layout_rows.append(
            (file.file_id, file.header_line, task_count, part_counts[file.file_id])
        )
        task_count += part_counts[file.file_id]
    layout_df = create_small_dataframe(
        lines_df.sparkSession,
        layout_rows,
        "file_id bigint, header string, first_task int, parts int",
    )

    header_task_id = explode(
        sequence("first_task", col("first_task") + col("parts") - 1)
    )
    headers_df = layout_df.select(
        "file_id", header_task_id.alias("task"), col("header").alias("line_text")
    )
    task_id = col("first_task") + pmod(F.hash("line_id"), "parts")
    records_df = lines_df.join(broadcast(layout_df), "file_id").select(
        "file_id", task_id.alias("task"), "line_text", "line_id"
    )
    partitioned_df = headers_df.unionByName(
        records_df, allowMissingColumns=True
    ).repartitionById(task_count, "task")
    sorted_df = partitioned_df.sortWithinPartitions(
        "file_id", col("line_id").asc_nulls_first()
    )
    sorted_df.select("file_id", "line_text").write.partitionBy("file_id").text(path)
