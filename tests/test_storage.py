import math
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lendwright import schemas
from lendwright.operators.frames import create_small_dataframe
from lendwright.scratch import Scratch, get_checkpoint_root, new_scratch_path, stored
from lendwright.session import map_concurrently
from lendwright.sources.files import SharedPath
from lendwright.sources.folders import open_tables
from lendwright.sources.submission import read_submission, write_submission
from lendwright.sources.tables import CatalogTables, ParquetFolder, conform_to_schema
from lendwright.sources.warehouse import MAX_PENDING_UPSERTS, Warehouse
from tests.odd_tables import SCORES
from tests.support import assert_same_rows, rows_of


def test_conform_to_schema_lowercases_names_casts_types_and_nulls_nan(spark):
    raw_df = create_small_dataframe(
        spark,
        [(1, math.nan, math.nan)],
        "SK_ID_CURR int, Legacy_PD float, `Extra.Note` double",
    )
    conformed_df = conform_to_schema(raw_df, schemas.SCORECARD)
    assert conformed_df.dtypes == [
        ("sk_id_curr", "bigint"),
        ("legacy_pd", "double"),
        ("extra.note", "double"),
    ]
    assert rows_of(conformed_df) == [(1, None, None)]


def test_conform_to_schema_rejects_missing_required_columns(spark):
    with pytest.raises(ValueError, match="months_balance, status"):
        conform_to_schema(spark.range(1).toDF("sk_id_bureau"), schemas.BUREAU_MONTHS)


def test_reads_tables_from_folder_warehouse_or_catalog(spark, odd_folder, warehouse):
    scorecard_df = ParquetFolder(spark, odd_folder).read(schemas.SCORECARD)
    warehouse.replace(schemas.SCORECARD, scorecard_df)
    scorecard_df.write.saveAsTable(schemas.SCORECARD)
    for tables in (
        open_tables(spark, odd_folder),
        open_tables(spark, warehouse.root),
        CatalogTables(spark, "default"),
    ):
        assert_same_rows(tables.read(schemas.SCORECARD), scorecard_df)


def test_replace_can_read_from_target_table(spark, warehouse):
    assert not warehouse.exists("numbers")
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace(
        "numbers", warehouse.read("numbers").selectExpr("id * 10 AS tens")
    )
    assert_same_rows(warehouse.read("numbers"), [(0,), (10,), (20,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace(
            "numbers",
            spark.range(50).selectExpr("if(id = 49, raise_error('stopped'), id) AS id"),
        )
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,), (2,)])


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="scores_test"):
        warehouse.read("scores_test")


def test_warehouse_is_relocatable(spark, warehouse, tmp_path):
    warehouse.replace("numbers", spark.range(2))
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in warehouse_copy.read("numbers").inputFiles())
    assert warehouse_copy.read("numbers").count() == 2


def test_upserts_keep_latest_row_per_key_before_and_after_compaction(spark, warehouse):
    expected = {}
    for batch_index in range(MAX_PENDING_UPSERTS + 3):
        changes = {batch_index % 3: batch_index, 100 + batch_index: None}
        expected |= changes
        warehouse.upsert(
            "latest",
            create_small_dataframe(spark, changes.items(), "key bigint, turn bigint"),
            "key",
        )
        if batch_index in (2, MAX_PENDING_UPSERTS):
            assert_same_rows(warehouse.read("latest"), expected.items())
    assert len(warehouse.current("latest").upserts) == 1
    assert_same_rows(warehouse.read("latest"), expected.items())


@pytest.mark.parametrize("single_file", [False, True])
def test_submission_overwrites_previous_and_round_trips_values(
    spark, warehouse, single_file
):
    rows = [
        (2**63 - 1 - index, score) for index, score in enumerate([*SCORES, 1 / 3, None])
    ]
    scores_df = create_small_dataframe(
        spark, rows, "sk_id_curr bigint, pd_default double"
    ).repartition(3)
    write_submission(scores_df.withColumn("pd_default", lit(0.9)), warehouse)
    path = Path(write_submission(scores_df, warehouse, single_file))
    parts = [path] if single_file else list(path.glob("*.csv"))
    assert {part.read_text().splitlines()[0] for part in parts} == {"SK_ID_CURR,TARGET"}
    assert sorted(rows_of(read_submission(warehouse))) == sorted(rows)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )


def test_checkpoint_root_falls_back_to_warehouse_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "hdfs://shared/warehouse"},
    )
    assert get_checkpoint_root(session).startswith("hdfs://shared/warehouse/")


def test_scratch_context_deletes_only_its_own_tables_on_failure(spark):
    retained_df = stored(spark.range(3))
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        files = [
            SharedPath(spark, file)
            for file in scratch.store(spark.range(5)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_concurrent_jobs_inherit_scheduler_pool(spark):
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert (
            map_concurrently(
                spark, spark.sparkContext.getLocalProperty, ["spark.scheduler.pool"] * 2
            )
            == ["nightly"] * 2
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)
