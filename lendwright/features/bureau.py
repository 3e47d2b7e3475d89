"""Credit bureau features from an applicant's loans at other lenders and their monthly reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from lendwright.functions.aggregates import named, total
from lendwright.functions.scalar import membership_flag, safe_ratio, zero_to_null
from lendwright.operators.rollup import aggregate_by_key, aggregate_by_applicant
from lendwright.schemas import APPLICANT_ID, BUREAU_LOAN_ID

# Monthly arrears statuses in increasing severity. The other statuses are 0 (paid), C (closed) and X (unknown).
ARREARS_STATUSES = ("1", "2", "3", "4", "5")


def arrears_flag() -> Column:
    """Return 1 if the monthly report shows arrears, otherwise 0."""
    return membership_flag("status", ARREARS_STATUSES)


def bureau_loan_aggregates() -> list[Column]:
    """Return per-applicant bureau loan aggregates: counts by status and type, debt, limits and overdue days."""
    status = col("credit_active")
    credit_type = col("credit_type")
    total_debt = total("amt_credit_sum_debt")
    total_limit = zero_to_null(F.sum("amt_credit_sum_limit"))
    return named(
        bureau_num_loans=count(BUREAU_LOAN_ID),
        bureau_active_loans=count_if(status == "Active"),
        bureau_closed_loans=count_if(status == "Closed"),
        bureau_consumer_loans=count_if(credit_type == "Consumer credit"),
        bureau_mortgage_loans=count_if(credit_type == "Mortgage"),
        bureau_total_credit_sum=total("amt_credit_sum"),
        bureau_total_debt_sum=total_debt,
        bureau_total_limit_sum=total_limit,
        bureau_max_overdue_days=F.max("credit_day_overdue"),
        bureau_avg_days_credit=avg("days_credit"),
        bureau_min_days_credit=F.min("days_credit"),
        bureau_debt_to_limit_ratio=safe_ratio(total_debt, total_limit),
    )


def bureau_month_totals(months: DataFrame) -> DataFrame:
    """Aggregate monthly reports into mergeable totals per bureau loan."""
    agg_exprs = named(
        bb_months=count("months_balance"),
        bb_arrears=F.sum(arrears_flag()),
        bb_month_max=F.max("months_balance"),
    )
    return aggregate_by_key(months, BUREAU_LOAN_ID, agg_exprs)


def bureau_month_aggregates() -> list[Column]:
    """Return per-applicant aggregates of months on books and in arrears, computed from per-loan totals."""
    total_months = F.sum("bb_months")
    arrears_months = F.sum("bb_arrears")
    return named(
        bb_months_on_books=total_months,
        bb_bad_months=arrears_months,
        bb_last_month=F.max("bb_month_max"),
        bb_bad_month_share=safe_ratio(arrears_months, total_months),
    )


def bureau_features(bureau_loans: DataFrame) -> DataFrame:
    """Return one feature row per applicant with a loan at another lender."""
    return aggregate_by_key(bureau_loans, APPLICANT_ID, bureau_loan_aggregates())


def bureau_balance_features(totals: DataFrame, bureau_loans: DataFrame) -> DataFrame:
    """Return one feature row per applicant with a loan in ``totals``, the output of :func:`bureau_month_totals`."""
    return aggregate_by_applicant(
        bureau_loans, BUREAU_LOAN_ID, [totals], bureau_month_aggregates(), "inner"
    )
