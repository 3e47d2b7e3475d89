"""Publish outputs under fixed names for downstream tools that are unaware of the versioned warehouse."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendwright.functions.scalar import quoted
from lendwright.plans.feature_store import LABELLED_FEATURES
from lendwright.plans.scoring import LABELLED_SCORES, NEW_SCORES
from lendwright.session import map_concurrently
from lendwright.sources.files import RunScopedFolder, SharedPath
from lendwright.sources.submission import write_submission_parts
from lendwright.sources.tables import Tables

EXPORTED_TABLES = (LABELLED_FEATURES, LABELLED_SCORES, NEW_SCORES)
SUBMISSION_FILE = "submission_auc.csv"
BACKUP_FOLDER = "_replaced"


def export_outputs(
    outputs: Tables,
    folder: str,
    database: str | None = None,
    submitted: DataFrame | None = None,
) -> None:
    """Publish a run's feature table, both score tables and submission.

    Each table is written as Parquet to ``<folder>/<name>`` and registered as a view of that name in ``database``
    (default: the session's current database). The ``submitted`` scores (default: ``scores_test``) are written to the
    single file ``<folder>/submission_auc.csv``. All four outputs are written before any is moved into place, so a
    failed write changes nothing. Replaced outputs are backed up under ``_replaced``.
    """
    spark, submitted = outputs.spark, (
        outputs.read(NEW_SCORES) if submitted is None else submitted
    )
    temp_folder = RunScopedFolder(spark, folder, "_draft")

    def write_output(name: str) -> SharedPath:
        path = SharedPath(spark, f"{temp_folder.path}/{name}")
        if name == SUBMISSION_FILE:
            write_submission_parts(submitted, path.path, single_part=True)
            return path.only_part()
        outputs.read(name).write.parquet(path.path)
        return path

    try:
        names = (*EXPORTED_TABLES, SUBMISSION_FILE)
        _replace_outputs(
            spark,
            dict(zip(names, map_concurrently(spark, write_output, names))),
            folder,
        )
    finally:
        temp_folder.remove()
    for name in EXPORTED_TABLES:
        view = f"{database}.{name}" if database else name
        location = SharedPath(spark, f"{folder}/{name}").uri()
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quoted(location)}"
        )


def _replace_outputs(
    spark: SparkSession, temp_paths: Mapping[str, SharedPath], folder: str
) -> None:
    backup_folder = f"{folder}/{BACKUP_FOLDER}/{uuid.uuid4().hex}"
    for name, source in temp_paths.items():
        target = SharedPath(spark, f"{folder}/{name}")
        backup = SharedPath(spark, f"{backup_folder}/{name}")
        if target.exists():
            target.move_to(backup.path)
        try:
            source.move_to(target.path)
        finally:
            if backup.exists() and not target.exists():
                backup.move_to(target.path)
