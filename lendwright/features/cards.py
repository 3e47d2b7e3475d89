"""Features from monthly credit card snapshots.

Two legacy column names are misleading: ``cc_overlimit_months`` counts months with a negative balance, and
``cc_min_payment_ratio`` is the mean payment amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from lendwright.functions.aggregates import named, total
from lendwright.functions.scalar import safe_ratio, zero_to_null
from lendwright.operators.rollup import aggregate_by_key, aggregate_by_applicant
from lendwright.schemas import LOAN_ID


def utilization() -> Column:
    """Return the monthly balance-to-limit ratio, or NULL if the limit is zero (a frozen card)."""
    return safe_ratio("amt_balance", "amt_credit_limit_actual")


def card_totals(months: DataFrame) -> DataFrame:
    """Aggregate monthly snapshots into mergeable totals per card."""
    monthly_utilization = utilization()
    agg_exprs = named(
        cc_months=count("months_balance"),
        cc_utilization=F.sum(monthly_utilization),
        cc_utilization_reports=count(monthly_utilization),
        cc_utilization_max=F.max(monthly_utilization),
        cc_negative_balances=count_if(col("amt_balance") < 0),
        cc_drawings=total("amt_drawings_current"),
        cc_cash_drawings=total("amt_drawings_atm_current"),
        cc_paid=F.sum("amt_payment_total_current"),
        cc_payment_reports=count("amt_payment_total_current"),
        cc_balance=total("amt_balance"),
        cc_limit=total("amt_credit_limit_actual"),
    )
    return aggregate_by_key(months, LOAN_ID, agg_exprs)


def _mean_utilization() -> Column:
    return safe_ratio("cc_utilization", "cc_utilization_reports")


def mean_card_payment() -> Column:
    """Compute a card's mean monthly payment from its totals."""
    return safe_ratio("cc_paid", "cc_payment_reports")


def card_account_features(totals: DataFrame) -> DataFrame:
    """Compute utilization, drawings and payment features per card from :func:`card_totals`."""
    feature_cols = named(
        cc_months_on_books=col("cc_months"),
        cc_avg_utilization=_mean_utilization(),
        cc_max_utilization=col("cc_utilization_max"),
        cc_overlimit_months=col("cc_negative_balances"),
        cc_total_drawings=col("cc_drawings"),
        cc_total_drawings_atm=col("cc_cash_drawings"),
        cc_min_payment_ratio=mean_card_payment(),
    )
    return totals.select(LOAN_ID, *feature_cols)


def card_aggregates() -> list[Column]:
    """Return per-applicant utilization and drawings aggregates, weighting cards equally; all NULL without a card."""
    drawings = F.sum("cc_drawings")
    cash_drawings = F.sum("cc_cash_drawings")
    return named(
        cc_total_cards=zero_to_null(count("cc_months")),
        cc_months_on_books=F.sum("cc_months"),
        cc_avg_utilization=avg(_mean_utilization()),
        cc_max_utilization=F.max("cc_utilization_max"),
        cc_overlimit_months=F.sum("cc_negative_balances"),
        cc_total_drawings=drawings,
        cc_total_drawings_atm=cash_drawings,
        cc_cash_advance_share=safe_ratio(cash_drawings, drawings),
    )


def card_features(totals: DataFrame, previous_applications: DataFrame) -> DataFrame:
    """Return one feature row per applicant with a card in ``totals``, the output of :func:`card_totals`."""
    return aggregate_by_applicant(
        previous_applications, LOAN_ID, [totals], card_aggregates(), "inner"
    )
