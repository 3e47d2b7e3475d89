"""Versioned storage for named outputs, each of which is updated atomically.

Overwriting a Parquet folder in place leaves a partial table if the job fails, and prevents the job from reading the
table it replaces. Instead, every write goes to a new folder, and a small numbered commit record makes it current::

    <root>/scores_test/data-3f9c.../part-*.parquet
    <root>/scores_test/versions/00000002.json

Previous versions remain readable for running jobs, and this module never deletes them. Each output
supports only one writer at a time.
"""

import bisect
import dataclasses
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lendwright.operators.frames import upsert_rows
from lendwright.scratch import new_scratch_path
from lendwright.sources.files import SharedPath
from lendwright.sources.tables import TableNotFoundError, conform_to_schema

MAX_PENDING_UPSERTS = 8


@dataclass(frozen=True)
class Version:
    """A snapshot of an output. Folder paths are relative to the warehouse root, so the warehouse can be moved.

    Attributes:
        folder: The location of the data files.
        schema: The schema as JSON, if the output is a table.
        partition: The partition that holds the table, if a single write produced several tables.
        key: The merge key column for ``upserts``.
        upserts: Folders of changed rows to apply on top of ``folder``, oldest first.
        notes: Metadata committed atomically with the data.
    """

    folder: str
    schema: dict[str, Any] | None = None
    partition: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    upserts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Warehouse:
    """A versioned store of tables, models and exports under ``root``, which must be accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark))

    def exists(self, name: str) -> bool:
        return self.version_number(name) > 0

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return conform_to_schema(self.rows_of(self.current(name)), name)

    def revision(self, names: Sequence[str]) -> str:
        """Return a fingerprint built from each output's latest data folder, which is unique to each write."""
        versions = (self.current(name) for name in names if self.exists(name))
        return " ".join([version.folder, *version.upserts][-1] for version in versions)

    def notes(self, name: str) -> dict[str, Any]:
        """Return an output's commit metadata, or an empty dict if the output does not exist."""
        return self.current(name).notes if self.exists(name) else {}

    def location(self, name: str) -> str:
        """Return the full path of an output's current folder."""
        return self.path(self.current(name).folder)

    def replace(self, name: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite a table with ``rows`` and return the stored rows. ``rows`` may be derived from the same table."""
        version = self.write(name, rows, **notes)
        self.commit(name, version)
        return self.rows_of(version)

    def upsert(self, name: str, updates_df: DataFrame, key: str) -> DataFrame:
        """Upsert ``updates_df`` into a table by ``key`` and return the stored updates."""
        updates_version = self.write(name, updates_df)
        self.commit(name, self.with_upsert(name, updates_version, key))
        return self.rows_of(updates_version)

    def with_upsert(self, name: str, updates_version: Version, key: str) -> Version:
        """Return an uncommitted version of the table with ``updates_version`` applied and its metadata merged in.

        The table is compacted only when the number of pending upserts exceeds ``MAX_PENDING_UPSERTS``.
        """
        if not self.exists(name):
            return updates_version
        current_version = self.current(name)
        upserts = [*current_version.upserts, updates_version.folder]
        notes = current_version.notes | updates_version.notes
        version = dataclasses.replace(
            current_version, key=key, upserts=upserts, notes=notes
        )
        return (
            self.write(name, self.rows_of(version), **notes)
            if len(upserts) > MAX_PENDING_UPSERTS
            else version
        )

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the next version of an output."""
        return f"{name}/data-{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame, **notes: Any) -> Version:
        """Write rows without committing them, so they can be validated first."""
        version = Version(self.new_folder(name), rows.schema.jsonValue(), notes=notes)
        rows.write.parquet(self.path(version.folder))
        return version

    def rows_of(self, version: Version) -> DataFrame:
        """Read a specific version of a table, merging any pending upserts."""
        partition_columns = [
            StructField(name, StringType()) for name in version.partition
        ]
        reader = self.spark.read.schema(
            StructType([*StructType.fromJson(version.schema), *partition_columns])
        )
        df = reader.parquet(self.path(version.folder))
        for name, value in version.partition.items():
            df = df.filter(col(name) == value).drop(name)
        if not version.upserts:
            return df
        update_dfs = (reader.parquet(self.path(folder)) for folder in version.upserts)
        return upsert_rows(
            df,
            reduce(
                lambda acc, updates_df: upsert_rows(acc, updates_df, version.key),
                update_dfs,
            ),
            version.key,
        )

    def commit(self, name: str, version: Version) -> None:
        """Commit a fully written version, making it current."""
        self._record(name, self.version_number(name) + 1).create_text(
            json.dumps(dataclasses.asdict(version))
        )

    def commit_all(self, versions: Mapping[str, Version]) -> None:
        """Commit related outputs in order, after all of them have been written."""
        for name, version in versions.items():
            self.commit(name, version)

    def current(self, name: str) -> Version:
        """Return the latest committed version."""
        number = self.version_number(name)
        if number == 0:
            raise TableNotFoundError(f"The warehouse at {self.root} holds no {name}.")
        return Version(**json.loads(self._record(name, number).read_text()))

    def version_number(self, name: str) -> int:
        """Return the latest version number, or 0 if none. Uses binary search because streams create many commits."""

        def is_unused(number: int) -> bool:
            return not self._record(name, number).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _record(self, name: str, number: int) -> SharedPath:
        return SharedPath(self.spark, self.path(f"{name}/versions/{number:08d}.json"))
