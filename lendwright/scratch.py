"""Working space in the folder that ``spark.checkpoint.dir`` names, where losing an executor loses nothing.

Tables that only a job's own steps read go into a ``Scratch`` and are removed when it ends. A table that a returned
DataFrame goes on reading is ``stored``, and removed when the Spark application ends.
"""

import io
import uuid
import zipfile
from functools import cache
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendwright.sources.files import RunScopedFolder, SharedPath


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, where that is unset, one inside Spark's SQL warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            configured_dir
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/lendwright-checkpoints"
        )
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving its partitions."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage whose contents are deleted when the application ends."""
    return f"{_get_application_folder(spark).path}/{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, so that repeated scans benefit from column pruning."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


class Scratch:
    """Context manager for temporary tables and folders that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = RunScopedFolder(
            spark, _get_application_folder(spark).path, "job"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like ``stored``, but keep the data only until the ``with`` block exits."""
        return _materialize_to_parquet(rows, self.new_path())


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so that Python tasks can import it on executors where it is not installed."""
    buffer = io.BytesIO()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    zip_path = SharedPath(spark, f"{new_scratch_path(spark)}.zip")
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


@cache
def _get_application_folder(spark: SparkSession) -> RunScopedFolder:
    folder = RunScopedFolder(spark, get_checkpoint_root(spark), "scratch")
    folder.remove_at_exit()
    return folder


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
