import pytest

from lendwright.drilldown import queries, sql
from tests.support import assert_matches_sql, query_name


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stated_households, sql.STATED_HOUSEHOLDS),
        (queries.employment_days, sql.EMPLOYMENT_DAYS),
        (queries.bureau_loan_ages, sql.BUREAU_LOAN_AGES),
        (queries.card_month_utilization, sql.CARD_MONTH_UTILIZATION),
        (queries.bureau_month_arrears, sql.BUREAU_MONTH_ARREARS),
        (queries.pos_month_flags, sql.POS_MONTH_FLAGS),
        (queries.bureau_months_with_owner, sql.BUREAU_MONTHS_WITH_OWNER),
        (queries.pos_loans_with_owner, sql.POS_LOANS_WITH_OWNER),
        (
            queries.previous_applications_with_repayment,
            sql.PREVIOUS_APPLICATIONS_WITH_REPAYMENT,
        ),
        (queries.affordability_and_outside_debt, sql.AFFORDABILITY_AND_OUTSIDE_DEBT),
        (queries.booked_payments_per_loan, sql.BOOKED_PAYMENTS_PER_LOAN),
        (queries.outside_debt_by_credit_type, sql.OUTSIDE_DEBT_BY_CREDIT_TYPE),
        (queries.card_use_by_month, sql.CARD_USE_BY_MONTH),
        (queries.bureau_report_spans, sql.BUREAU_REPORT_SPANS),
        (queries.decisions_by_product, sql.DECISIONS_BY_PRODUCT),
        (queries.punctuality_by_installment, sql.PUNCTUALITY_BY_INSTALLMENT),
        (queries.card_warning_signs, sql.CARD_WARNING_SIGNS),
        (queries.pos_loan_states_by_age, sql.POS_LOAN_STATES_BY_AGE),
        (queries.cash_share_by_month, sql.CASH_SHARE_BY_MONTH),
        (queries.repaid_share_per_applicant, sql.REPAID_SHARE_PER_APPLICANT),
    ],
    ids=query_name,
)
def test_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query, statement, spark, folder)
