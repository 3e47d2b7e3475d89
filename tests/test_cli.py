import json
from pathlib import Path

import pytest

from lendwright import cli
from lendwright.features.sql import POS_LOAN_FEATURES
from lendwright.sources.archive import Archive
from lendwright.sources.tables import ParquetFolder
from tests.support import assert_same_rows, run_sql

SMALL_FOREST_ARGS = ("--trees", "4", "--max-depth", "3")


@pytest.fixture
def lendwright(warehouse, capsys):
    def run_cli(*args: str) -> str:
        cli.main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture(scope="module")
def deliveries(spark, data_root, tmp_path_factory) -> list[str]:
    archive = Archive.open(ParquetFolder(spark, str(data_root / "sf0.001")))
    return list(archive.restore(str(tmp_path_factory.mktemp("deliveries"))).values())


def test_completed_run_is_skipped(lendwright, deliveries):
    command = (
        "run",
        *deliveries,
        "--run-id",
        "first",
        "--decimal-integers",
        *SMALL_FOREST_ARGS,
    )
    assert "staging, features, training" in lendwright(*command)
    assert "had finished" in lendwright(*command)


def test_jobs_can_read_a_parquet_folder(
    lendwright, odd_folder, empty_folder, warehouse
):
    assert "pd_distribution" in lendwright(
        "report", "--scorecard", "--tables", odd_folder
    )
    assert "71 columns" in lendwright("features", "--tables", odd_folder)
    assert "inserted" not in lendwright(
        "update", "--increment", "quiet month", "--tables", empty_folder
    )
    lendwright("stream", "pos_loan_features", "--tables", odd_folder)
    assert_same_rows(
        warehouse.read("pos_loan_features"), run_sql(POS_LOAN_FEATURES, odd_folder)
    )


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert (
        "evaluation.roc_auc\n    The exact area under the ROC curve."
        in capsys.readouterr().out
    )


def test_invalid_arguments_exit_with_error_message(lendwright):
    with pytest.raises(SystemExit, match="holds no scores_tset"):
        lendwright("show", "scores_tset")
    with pytest.raises(SystemExit, match="thresholds must rise"):
        lendwright("score", "--thresholds", "0.3", "0.1")
