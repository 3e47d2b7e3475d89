import pytest

from lendwright import schemas
from lendwright.features import queries, sql
from lendwright.plans import queries as jobs
from lendwright.sources.tables import ParquetFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    query_name,
    run_sql,
    write_input_tables,
)

# Applicant 1 has a full history, applicant 2 has degenerate values and applicant 3 has no history.
# Loans 98 and 99 are orphaned (no matching applicant).
EXAMPLE_TABLES = {
    schemas.LABELLED_APPLICATIONS: [
        (1, 0, 120_000, 240_000, 12_000, 160_000, -14_600, -3650, 2),
        (2, 1, 0, 100_000, 5000, None, -10_950, 1095, 0),
        (3, 0, 60_000, 30_000, None, 0, -7300, None, 1),
    ],
    schemas.BUREAU_LOANS: [
        (10, 1, "Active", "Consumer credit", 1000, 400, 500, 0, -100),
        (11, 1, "Closed", "Mortgage", 3000, None, 300, 15, -300),
        (12, 2, "Other", "Other", None, None, 0, 0, -50),
    ],
    schemas.BUREAU_MONTHS: [
        (10, -1, "0"),
        (10, -2, "1"),
        (11, -3, "C"),
        (11, -4, None),
        (99, 0, "5"),
    ],
    schemas.PREVIOUS_APPLICATIONS: [
        (20, 1, "Approved", "Cash loans", 1000, -500),
        (21, 1, "Refused", "Consumer loans", 3000, -20),
        (22, 2, "Other", "Other", None, -70),
    ],
    schemas.PAYMENTS: [
        (20, 1, -120, -108, 100, 100),
        (20, 2, -90, -95, 100, 100),
        (20, 3, -60, -60, 100, 0),
        (20, 4, -30, None, 100, None),
        (21, 1, -10, -8, 50, 50),
        (98, 1, -10, 0, 50, 0),
    ],
    schemas.POS_MONTHS: [
        (20, -2, 6, "Active"),
        (20, -1, 0, "Completed"),
        (21, -1, 9, None),
        (98, -1, 30, "Active"),
    ],
    schemas.CARD_MONTHS: [
        (20, -2, 500, 1000, 200, 50, 30),
        (20, -1, -10, 0, 0, None, 10),
        (21, -1, 900, 1000, 200, 50, 60),
        (22, -1, 0, 0, 0, None, 0),
    ],
}

# Hand-computed values for applicants 1, 2 and 3, in feature table column order.
EXPECTED_FEATURES = {
    "income_to_credit_ratio": (0.5, None, 2),
    "annuity_to_income_ratio": (1.2, None, None),
    "credit_to_goods_ratio": (1.5, None, None),
    "age_years": (40, 30, 20),
    "employment_duration_years": (10, 0, None),
    "days_employed_ratio": (0.25, -0.1, None),
    "income_per_family_member": (60_000, None, 60_000),
    "bureau_num_loans": (2, 1, None),
    "bureau_active_loans": (1, 0, None),
    "bureau_closed_loans": (1, 0, None),
    "bureau_consumer_loans": (1, 0, None),
    "bureau_mortgage_loans": (1, 0, None),
    "bureau_total_credit_sum": (4000, 0, None),
    "bureau_total_debt_sum": (400, 0, None),
    "bureau_total_limit_sum": (800, None, None),
    "bureau_max_overdue_days": (15, 0, None),
    "bureau_avg_days_credit": (-200, -50, None),
    "bureau_min_days_credit": (-300, -50, None),
    "bureau_debt_to_limit_ratio": (0.5, None, None),
    "bb_months_on_books": (4, None, None),
    "bb_bad_months": (1, None, None),
    "bb_last_month": (-1, None, None),
    "bb_bad_month_share": (0.25, None, None),
    "prev_num_applications": (2, 1, None),
    "prev_num_approved": (1, 0, None),
    "prev_num_refused": (1, 0, None),
    "prev_avg_amt_credit": (2000, None, None),
    "prev_max_amt_credit": (3000, None, None),
    "prev_cash_loans": (1, 0, None),
    "prev_consumer_loans": (1, 0, None),
    "prev_days_decision_last": (-500, -70, None),
    "prev_approval_rate": (0.5, 0, None),
    "inst_total_installments": (5, 0, None),
    "inst_missed_installments": (1, 0, None),
    "inst_missed_installment_ratio": (0.125, None, None),
    "inst_avg_payment_delay_days": (3, None, None),
    "inst_max_payment_delay_days": (12, None, None),
    "inst_share_early_payments": (0.125, None, None),
    "pos_total_loans": (2, None, None),
    "pos_active_loans": (1, None, None),
    "pos_completed_loans": (1, None, None),
    "pos_avg_dpd": (6, None, None),
    "pos_max_dpd": (9, None, None),
    "pos_bad_status_months": (2, None, None),
    "pos_months_on_books": (3, None, None),
    "cc_total_cards": (2, 1, None),
    "cc_months_on_books": (3, 1, None),
    "cc_avg_utilization": (0.7, None, None),
    "cc_max_utilization": (0.9, None, None),
    "cc_overlimit_months": (1, 0, None),
    "cc_total_drawings": (400, 0, None),
    "cc_total_drawings_atm": (100, 0, None),
    "cc_cash_advance_share": (0.25, None, None),
}

SINGLE_TABLE_QUERIES = [
    (queries.application_features, sql.APPLICATION_FEATURES),
    (queries.bureau_features, sql.BUREAU_FEATURES),
    (queries.previous_application_features, sql.PREVIOUS_APPLICATION_FEATURES),
    (queries.installment_loan_features, sql.INSTALLMENT_LOAN_FEATURES),
    (queries.pos_loan_features, sql.POS_LOAN_FEATURES),
    (queries.card_account_features, sql.CARD_ACCOUNT_FEATURES),
]
JOIN_QUERIES = [
    (queries.bureau_balance_features, sql.BUREAU_BALANCE_FEATURES),
    (queries.payment_timing, sql.PAYMENT_TIMING),
    (queries.installment_features, sql.INSTALLMENT_FEATURES),
    (queries.pos_features, sql.POS_FEATURES),
    (queries.card_features, sql.CARD_FEATURES),
    (queries.reporting_features, sql.REPORTING_FEATURES),
    (queries.labelled_feature_table, sql.LABELLED_FEATURE_TABLE),
    (queries.new_feature_table, sql.NEW_FEATURE_TABLE),
    (jobs.stored_feature_table, sql.LABELLED_FEATURE_TABLE),
]


def test_all_features_match_worked_example(spark, tmp_path):
    features_df = queries.labelled_feature_table(
        spark, write_input_tables(tmp_path, EXAMPLE_TABLES)
    )
    assert features_df.columns == [
        *schemas.TABLE_COLUMNS[schemas.LABELLED_APPLICATIONS],
        *EXPECTED_FEATURES,
    ]
    rows = features_df.orderBy("sk_id_curr").collect()
    assert [row.amt_income_total for row in rows] == [120_000, None, 60_000]
    for name, expected in EXPECTED_FEATURES.items():
        assert tuple(row[name] for row in rows) == pytest.approx(expected), name


def test_ratio_is_null_on_double_overflow(spark, tmp_path):
    folder = write_input_tables(
        tmp_path, {schemas.LABELLED_APPLICATIONS: [(1, 0, 1e300, 1e-300)]}
    )
    assert (
        queries.application_features(spark, folder).first().income_to_credit_ratio
        is None
    )


@pytest.mark.parametrize(
    "query, statement", SINGLE_TABLE_QUERIES + JOIN_QUERIES, ids=query_name
)
def test_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query, statement, spark, folder)


@pytest.mark.parametrize("query, statement", JOIN_QUERIES, ids=query_name)
def test_matches_sql_with_salted_joins(
    spark, odd_folder, as_if_large, monkeypatch, query, statement
):
    monkeypatch.setattr("lendwright.operators.joins._MIN_SAMPLED_ROWS", 1)
    assert_matches_sql(query, statement, spark, odd_folder)


def test_feature_table_scans_each_table_once_and_avoids_expensive_operators(
    spark, sample_folder
):
    plan = get_physical_plan(queries.labelled_feature_table(spark, sample_folder))
    assert plan.count("FileScan") == 7
    for forbidden in (
        "decision_note",
        "Python",
        "Cartesian",
        "NestedLoop",
        "SortAggregate",
    ):
        assert forbidden not in plan


def test_unstaged_history_table_is_treated_as_empty(spark, tmp_path, warehouse):
    tables = ParquetFolder(spark, write_input_tables(tmp_path / "all", EXAMPLE_TABLES))
    staged_tables = {
        name: rows
        for name, rows in EXAMPLE_TABLES.items()
        if name != schemas.CARD_MONTHS
    }
    for name in staged_tables:
        warehouse.replace(name, tables.read(name))
    expected = run_sql(
        sql.LABELLED_FEATURE_TABLE,
        write_input_tables(tmp_path / "staged", staged_tables),
    )
    assert_same_rows(queries.labelled_feature_table(spark, warehouse.root), expected)
