import dataclasses
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from lendwright import schemas
from lendwright.features.sql import NEW_FEATURE_TABLE
from lendwright.model.forest import DEFAULT_MODEL, DefaultModel, ForestSettings
from lendwright.plans import full_run, queries, scoring, training
from lendwright.plans.export import EXPORTED_TABLES, export_outputs
from lendwright.plans.feature_store import LABELLED_FEATURES, build_feature_table
from lendwright.plans.full_run import FullRun
from lendwright.sources.archive import Archive
from lendwright.sources.sql import build_accepted_rows_sql
from lendwright.sources.submission import read_submission
from lendwright.sources.tables import DataFrameTables, ParquetFolder
from lendwright.sources.warehouse import Warehouse
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    compute_pairwise_auc,
    rows_of,
    run_sql,
    write_input_tables,
)

SMALL_FOREST = ForestSettings(trees=8, max_depth=4)


def assert_risk_matches_score(rows) -> None:
    for row in rows:
        assert 0 <= row.pd_default <= 1
        assert row.risk_bucket == (
            "Low"
            if row.pd_default < 0.05
            else "Medium" if row.pd_default < 0.2 else "High"
        )
        assert row.expected_loss == (
            None if row.amt_credit is None else row.pd_default * 0.45 * row.amt_credit
        )


@pytest.fixture(scope="module")
def tables(spark, odd_folder):
    return ParquetFolder(spark, odd_folder)


@pytest.fixture(scope="module")
def trained(spark, tables) -> Warehouse:
    """Return a warehouse after two training runs, so that every output has been overwritten once."""
    warehouse = Warehouse.scratch(spark)
    build_feature_table(tables, warehouse)
    for settings in (ForestSettings(trees=2, max_depth=1), SMALL_FOREST):
        training.train_and_submit(tables, warehouse, settings)
    return warehouse


def test_stored_outputs_match_scored_applicants(trained):
    scored_df = trained.read(training.SCORED_APPLICANTS)
    labelled_df = scored_df.filter("dataset = 'train'")
    new_df = scored_df.filter("dataset = 'test'")
    counts_df = scored_df.groupBy("dataset", "held_out").count()
    assert_same_rows(
        counts_df, [("train", False, 49), ("train", True, 13), ("test", False, 21)]
    )
    assert_risk_matches_score(scored_df.collect())
    assert_same_rows(
        trained.read(scoring.LABELLED_SCORES), labelled_df.select(scoring.SCORE_COLUMNS)
    )
    assert_same_rows(
        trained.read(scoring.NEW_SCORES), new_df.select(scoring.SCORE_COLUMNS)
    )
    assert_same_rows(
        read_submission(trained), new_df.select("sk_id_curr", "pd_default")
    )


def test_validation_tables_match_holdout_metrics(trained):
    holdout_rows = rows_of(
        trained.read(training.SCORED_APPLICANTS)
        .filter("held_out")
        .select("target", "pd_default")
    )
    recall = float(
        np.mean([score >= 0.5 for target, score in holdout_rows if target == 1])
    )
    assert_same_rows(
        trained.read(training.VALIDATION_SUMMARY),
        [(compute_pairwise_auc(holdout_rows), recall)],
    )
    assert trained.read(training.VALIDATION_REPORT).filter(
        "report_row = '1'"
    ).first().recall == pytest.approx(recall)
    assert trained.read(training.VALIDATION_CONFUSION).agg(F.sum("applicants")).first()[
        0
    ] == len(holdout_rows)


def test_separate_jobs_produce_the_same_scores(spark, odd_folder, trained):
    new_scores_df = trained.read(scoring.NEW_SCORES)
    assert_same_rows(
        queries.labelled_scores(spark, odd_folder, SMALL_FOREST),
        trained.read(scoring.LABELLED_SCORES),
    )
    assert_same_rows(
        queries.new_applicant_scores(spark, odd_folder, SMALL_FOREST), new_scores_df
    )
    expected_df = new_scores_df.selectExpr(
        "sk_id_curr", "pd_default AS before", "pd_default"
    )
    assert_same_rows(
        queries.saved_model_check(spark, odd_folder, SMALL_FOREST), expected_df
    )


def test_scoring_handles_missing_and_extra_columns(spark, tables, trained, warehouse):
    DefaultModel.load(trained).save(warehouse)
    dfs = {name: tables.read(name) for name in schemas.DELIVERY_FILES.values()}
    modified_df = (
        dfs[schemas.NEW_APPLICATIONS]
        .drop("amt_credit", "segment")
        .withColumn("channel", lit("web"))
    )
    scores_df = scoring.score_new_applicants(
        DataFrameTables(spark, dfs | {schemas.NEW_APPLICATIONS: modified_df}), warehouse
    )
    assert [
        (0 <= row.pd_default <= 1, row.expected_loss) for row in scores_df.collect()
    ] == [(True, None)] * 21


@pytest.mark.parametrize("source", ["warehouse", "folder"])
def test_training_never_scores_a_new_applicant_on_stale_history(
    spark, warehouse, tmp_path, source
):
    def write_source_tables(rows_by_table):
        if source == "folder":
            return ParquetFolder(
                spark, write_input_tables(tmp_path / "tables", rows_by_table)
            )
        for name, rows in rows_by_table.items():
            warehouse.replace(
                name, spark.createDataFrame(build_arrow_table(name, rows))
            )
        return warehouse

    base_data = {
        name: build_edge_case_tables()[name]
        for name in (schemas.LABELLED_APPLICATIONS, schemas.BUREAU_LOANS)
    }
    build_feature_table(
        write_source_tables(base_data | {schemas.NEW_APPLICATIONS: [(500,)]}), warehouse
    )
    tables = write_source_tables(
        base_data
        | {
            schemas.NEW_APPLICATIONS: [(777,)],
            schemas.BUREAU_LOANS: [(1, 777), (2, 777)],
        }
    )
    scored_df = training.train_and_submit(tables, warehouse, SMALL_FOREST)
    assert_same_rows(
        scored_df.filter("dataset = 'test'").select("sk_id_curr", "bureau_num_loans"),
        [(777, 2)],
    )
    assert_same_rows(
        warehouse.read(scoring.NEW_SCORES),
        scoring.score_new_applicants(tables, warehouse),
    )


def test_exported_outputs_keep_their_names_and_survive_a_failed_export(
    spark, trained, tmp_path
):
    export_dir = tmp_path / "published"
    outputs = {name: trained.read(name) for name in EXPORTED_TABLES}
    old_outputs = {name: df.limit(2).drop("segment") for name, df in outputs.items()}
    export_outputs(DataFrameTables(spark, old_outputs), str(export_dir))
    assert spark.table(LABELLED_FEATURES).count() == 2
    export_outputs(trained, str(export_dir))
    failing_df = outputs[scoring.LABELLED_SCORES].withColumn(
        "pd_default", raise_error("stopped").cast("double")
    )
    with pytest.raises(PySparkException, match="stopped"):
        export_outputs(
            DataFrameTables(spark, old_outputs | {scoring.LABELLED_SCORES: failing_df}),
            str(export_dir),
        )

    assert {path.name for path in export_dir.glob("[!._]*")} == {
        *EXPORTED_TABLES,
        "submission_auc.csv",
    }
    for name, df in outputs.items():
        assert_same_rows(pq.read_table(export_dir / name), df)
        assert_same_rows(spark.sql(f"SELECT * FROM {name}"), df)
    header, *lines = (export_dir / "submission_auc.csv").read_text().splitlines()
    assert (header, len(lines)) == ("SK_ID_CURR,TARGET", 21)


def test_default_model_reports_holdout_metrics_and_exceeds_min_auc(
    spark, sample_folder
):
    rows = queries.train_default_model(spark, sample_folder).collect()
    holdout_rows = [row for row in rows if row.held_out]
    auc = compute_pairwise_auc((row.target, row.pd_default) for row in holdout_rows)
    recall = np.mean([row.predicted for row in holdout_rows if row.target == 1])
    assert (len(rows), len(holdout_rows)) == (1200, 240)
    assert all(row.predicted == (row.pd_default >= 0.5) for row in rows)
    assert_same_rows({row[-2:] for row in rows}, [(auc, recall)])
    assert auc > 0.7


def test_new_applicants_with_a_safer_rating_get_lower_scores(spark, sample_folder):
    rows = queries.train_and_submit(spark, sample_folder).collect()
    ratings = dict(
        rows_of(
            run_sql(
                "SELECT sk_id_curr, ext_rating_2 FROM stg_application_test",
                sample_folder,
            )
        )
    )
    pairs = [
        (row.pd_default, ratings[row.sk_id_curr])
        for row in rows
        if row.dataset == "test"
    ]
    assert (len(rows), len(pairs)) == (1500, 300)
    assert_risk_matches_score(rows)
    assert (
        np.corrcoef(np.array([pair for pair in pairs if pair[1] is not None]).T)[0, 1]
        < -0.2
    )


def test_full_run_scores_every_staged_row_with_history_joined_by_id(
    spark, odd_folder, tmp_path
):
    staged_rows = {}
    for file_name, table in schemas.DELIVERY_FILES.items():
        is_latest = f"file_id = (SELECT max_by(file_id, delivery) FROM csv_files WHERE file_name = '{file_name}')"
        staged_rows[table] = [
            row[3:]
            for row in rows_of(
                run_sql(build_accepted_rows_sql(table, is_latest), odd_folder)
            )
        ]
    ids = [row[0] for row in staged_rows[schemas.NEW_APPLICATIONS]]
    assert None in ids and len(set(ids)) < len(ids)

    columns = ["sk_id_curr", "amt_credit", *queries.RUN_REVIEW_COLUMNS]
    scored_df = queries.files_to_scores_run(spark, odd_folder, SMALL_FOREST)
    assert_same_rows(
        scored_df.select(columns),
        run_sql(NEW_FEATURE_TABLE, write_input_tables(tmp_path, staged_rows)).select(
            columns
        ),
    )
    assert_risk_matches_score(scored_df.collect())


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, tables, warehouse, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    run = FullRun(
        "nightly",
        list(Archive.open(tables).restore(str(tmp_path / "deliveries")).values()),
        SMALL_FOREST,
    )
    for module, func_name in (
        (full_run, "build_feature_table"),
        (training, "write_submission"),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, func_name, raise_interrupted)
            run.execute(warehouse)
    assert run.execute(warehouse) == ["training"]
    assert run.execute(warehouse) == []
    versions = [
        warehouse.version_number(name)
        for name in (schemas.BUREAU_LOANS, LABELLED_FEATURES, DEFAULT_MODEL)
    ]
    assert versions == [len(run.deliveries), 1, 2]

    baseline_warehouse = Warehouse.scratch(spark)
    assert run.execute(baseline_warehouse) == ["staging", "features", "training"]
    for name in (scoring.LABELLED_SCORES, scoring.NEW_SCORES):
        assert_same_rows(warehouse.read(name), baseline_warehouse.read(name))
    with pytest.raises(ValueError, match="new id"):
        dataclasses.replace(run, deliveries=run.deliveries[:1]).execute(warehouse)
