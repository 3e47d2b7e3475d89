import math
import shutil

import pytest

from lendwright.features.sql import LABELLED_FEATURE_TABLE
from lendwright.portfolio import queries, reports, sql
from lendwright.sources.scorecard import read_scorecard_portfolio
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql


def test_risk_by_repayment_does_not_require_pos_or_credit_card_tables(
    spark, odd_folder, tmp_path
):
    shutil.copytree(
        odd_folder,
        tmp_path / "fewer",
        ignore=shutil.ignore_patterns("stg_pos_*", "stg_credit_card_*"),
    )
    report_df = queries.risk_by_repayment_history(spark, str(tmp_path / "fewer"))
    assert_same_rows(report_df, run_sql(sql.RISK_BY_REPAYMENT_HISTORY, odd_folder))
    assert len(queries.risk_by_repayment_history(spark, odd_folder).inputFiles()) == 6


def test_losses_can_be_grouped_by_any_columns(spark, odd_folder):
    grouped_df = reports.expected_loss_by_group(
        read_scorecard_portfolio(spark, odd_folder), by=["gender"]
    )
    expected = run_sql(
        f"SELECT gender, count(*), sum(expected_loss) FROM ({sql.PORTFOLIO}) GROUP BY 1",
        odd_folder,
    )
    assert_same_rows(
        grouped_df.select("gender", "applicants", "total_expected_loss"), expected
    )


def test_top_n_per_branch_applies_partial_limit_before_shuffle(spark, sample_folder):
    plan = get_physical_plan(queries.top_expected_loss_by_branch(spark, sample_folder))
    assert "row_number(), 10, Partial" in plan


def test_loss_quantiles_are_within_rank_error_bounds(spark, folder):
    statement = f"""
        SELECT segment, risk_bucket, list(expected_loss ORDER BY expected_loss)
        FROM ({sql.PORTFOLIO}) WHERE expected_loss IS NOT NULL GROUP BY ALL
    """
    losses_by_group = {row[:2]: row[2] for row in rows_of(run_sql(statement, folder))}
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_loss_quantiles(spark, folder))
    }
    assert estimates.keys() == losses_by_group.keys()
    for group, (size, *quantiles) in estimates.items():
        losses = losses_by_group[group]
        assert size == len(losses)
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.001) * size), 1)
            max_rank = min(math.ceil((prob + 0.001) * size), size)
            assert losses[min_rank - 1] <= estimate <= losses[max_rank - 1]


def test_approx_monthly_arrears_are_close_to_exact_counts(spark, folder):
    statement = """
        SELECT history, months_balance, count(*), count(DISTINCT sk_id_curr), count(DISTINCT sk_id_curr) FILTER (behind)
        FROM (
            SELECT 'bureau' AS history, months_balance, sk_id_curr, status IN ('1', '2', '3', '4', '5') AS behind
            FROM stg_bureau_balance JOIN stg_bureau USING (sk_id_bureau)
            UNION ALL
            SELECT 'pos', months_balance, sk_id_curr, sk_dpd > 0
            FROM stg_pos_cash_balance JOIN stg_previous_application USING (sk_id_prev)
        )
        WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL
        GROUP BY ALL
    """
    exact_rows = rows_of(run_sql(statement, folder))
    approx_rows = rows_of(queries.approx_monthly_arrears(spark, folder))
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.04)
