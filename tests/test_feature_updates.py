import pytest

from lendwright import schemas
from lendwright.features.sql import LABELLED_FEATURE_TABLE, NEW_FEATURE_TABLE
from lendwright.model.forest import DefaultModel, ForestSettings
from lendwright.plans import feature_updates, rescoring, scoring, training
from lendwright.plans.feature_store import (
    LABELLED_FEATURES,
    LOAN_TOTALS,
    build_feature_table,
)
from lendwright.plans.feature_updates import apply_increment
from lendwright.plans.rescoring import rescore_increment
from lendwright.sources.tables import DataFrameTables, ParquetFolder
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming.queries import run_available_now
from lendwright.streaming.scoring import STREAMED_SCORES
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    run_sql,
    write_input_tables,
)

ALL_FEATURES_SQL = f"""
SELECT 'train' AS dataset, * FROM ({LABELLED_FEATURE_TABLE})
UNION ALL BY NAME
SELECT 'test' AS dataset, * FROM ({NEW_FEATURE_TABLE})
"""

SMALL_FOREST = ForestSettings(trees=8, max_depth=4)


@pytest.fixture
def batch(spark):
    """Return a factory that takes rows keyed by table name and builds a source with only those tables."""

    def create_source(rows_by_table):
        dfs = {
            name: spark.createDataFrame(build_arrow_table(name, rows))
            for name, rows in rows_by_table.items()
        }
        return DataFrameTables(spark, dfs)

    return create_source


def split_edge_case_tables(num_batches: int) -> list[dict]:
    return [
        {
            name: rows[start::num_batches]
            for name, rows in build_edge_case_tables().items()
        }
        for start in range(num_batches)
    ]


def stop(*_):
    raise InterruptedError


def test_out_of_order_increments_match_full_build(
    batch, odd_folder, warehouse, monkeypatch, request
):
    monkeypatch.setattr(feature_updates, "MAX_SEGMENTS", 1)
    first, second, third = map(batch, split_edge_case_tables(3))
    build_feature_table(first, warehouse)
    apply_increment("second", second, warehouse)
    request.getfixturevalue("as_if_large")
    merged_df = apply_increment("third", third, warehouse)
    assert_same_rows(
        merged_df.drop("merge_action"), run_sql(ALL_FEATURES_SQL, odd_folder)
    )
    assert len(warehouse.notes(LOAN_TOTALS)["segments"]) == 1


def test_increment_upserts_only_affected_applicants_and_is_idempotent(
    spark, batch, warehouse, monkeypatch
):
    base = {
        schemas.LABELLED_APPLICATIONS: [(1, 0), (1, 1), (2, 0), (3, 1)],
        schemas.PREVIOUS_APPLICATIONS: [(10, 1), (20, 2), (40, 4)],
        schemas.PAYMENTS: [(10, 1), (20, 1), (30, 1), (30, 2), (40, 1)],
    }
    # Add a payment for loan 10, an owner for orphaned loan 30, and an application for applicant 4, who has history.
    increment = {
        schemas.PAYMENTS: [(10, 2), (None, 1)],
        schemas.PREVIOUS_APPLICATIONS: [(30, 3)],
        schemas.NEW_APPLICATIONS: [(4,), (None,)],
    }
    build_feature_table(batch(base), warehouse)
    original_commit = Warehouse.commit
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Warehouse,
            "commit",
            lambda *args: stop() if args[1] == LOAN_TOTALS else original_commit(*args),
        )
        apply_increment("month", batch(increment), warehouse)

    for _ in range(2):
        assert_same_rows(
            apply_increment("month", batch(increment), warehouse)[
                "sk_id_curr", "merge_action", "inst_total_installments"
            ],
            [
                *[(1, "updated", 2)] * 2,
                (2, "kept", 1),
                (3, "updated", 2),
                (4, "inserted", 1),
                (None, "kept", None),
            ],
        )
    (upsert_path,) = warehouse.current(LABELLED_FEATURES).upserts
    assert_same_rows(
        spark.read.parquet(warehouse.path(upsert_path)).select("sk_id_curr"),
        [(1,), (1,), (3,)],
    )


def test_increment_is_not_reapplied_after_rebuild(batch, warehouse):
    base = {
        schemas.LABELLED_APPLICATIONS: [(1, 0)],
        schemas.PREVIOUS_APPLICATIONS: [(10, 1)],
    }
    increment = {schemas.PAYMENTS: [(10, 1)]}
    build_feature_table(batch(base), warehouse)
    assert (
        apply_increment("month", batch(increment), warehouse)
        .first()
        .inst_total_installments
        == 1
    )
    build_feature_table(batch(base | increment), warehouse)
    assert (
        apply_increment("month", batch(increment), warehouse)
        .first()
        .inst_total_installments
        == 1
    )


def test_rescoring_streaming_and_training_include_increment(
    spark, batch, odd_folder, warehouse, tmp_path, monkeypatch
):
    base, increment = split_edge_case_tables(2)
    tables = ParquetFolder(spark, write_input_tables(tmp_path / "earlier", base))
    build_feature_table(tables, warehouse)
    initial_scores_df = training.train_and_submit(tables, warehouse, SMALL_FOREST)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rescoring, "replace_score_tables", stop)
        rescore_increment("month", batch(increment), warehouse)

    rescored_df = rescore_increment("month", batch(increment), warehouse)
    all_features_df = spark.createDataFrame(run_sql(ALL_FEATURES_SQL, odd_folder))
    expected = scoring.build_score_table(
        DefaultModel.load(warehouse), all_features_df
    ).collect()
    assert_same_rows(rescored_df.select(scoring.SCORE_COLUMNS), expected)
    assert_same_rows(scoring.read_stored_scores(warehouse).drop("dataset"), expected)
    assert_same_rows(
        rescored_df.filter("pd_before IS NOT NULL").select(
            "sk_id_curr", "held_out", "pd_before", "bucket_before"
        ),
        initial_scores_df.select("sk_id_curr", "held_out", "pd_default", "risk_bucket"),
    )
    assert_same_rows(
        rescored_df.filter("pd_default != pd_before").select("merge_action").distinct(),
        [("updated",)],
    )

    streamed_df = run_available_now(STREAMED_SCORES, odd_folder, warehouse)
    assert_same_rows(streamed_df.drop("amt_credit"), warehouse.read(scoring.NEW_SCORES))
    assert_same_rows(
        training.train_and_submit(tables, warehouse, SMALL_FOREST).select(
            all_features_df.columns
        ),
        all_features_df,
    )
