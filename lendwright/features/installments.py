"""Repayment features from payment records, per loan and per applicant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from lendwright.functions.aggregates import named, total
from lendwright.functions.scalar import clip, holds, safe_ratio
from lendwright.operators.joins import join_many_to_many
from lendwright.operators.rollup import aggregate_by_key, aggregate_by_applicant
from lendwright.schemas import APPLICANT_ID, LOAN_ID


def days_after_due() -> Column:
    """Return payment day minus due day: negative for early payments, NULL if either day is NULL."""
    return col("days_entry_payment") - col("days_instalment")


def is_missed() -> Column:
    """Return whether the payment is exactly zero. Partial and not-yet-posted payments do not count as missed."""
    return holds(col("amt_payment") == 0)


def payment_timing(payments: DataFrame, previous_applications: DataFrame) -> DataFrame:
    """Left join payments to previous applications and add days late, days early and a missed flag.

    Each payment appears once per matching row. Unmatched payments appear once, with a NULL applicant ID.
    """
    joined_df = join_many_to_many(
        payments, previous_applications.select(LOAN_ID, APPLICANT_ID), LOAN_ID, "left"
    )
    timing_cols = named(
        days_late=clip(days_after_due(), lower=0),
        days_early=clip(-days_after_due(), lower=0),
        is_missed=is_missed(),
    )
    return joined_df.select(APPLICANT_ID, *payments.columns, *timing_cols)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments into mergeable totals per loan. Duplicates and partial payments each count as a record."""
    offset_days = days_after_due()
    days_late = clip(offset_days, lower=0)
    agg_exprs = named(
        inst_records=count("*"),
        inst_numbered=count("num_instalment_number"),
        inst_paid=total("amt_payment"),
        inst_due=total("amt_instalment"),
        inst_missed=count_if(is_missed()),
        inst_dated=count(offset_days),
        inst_delay=F.sum(days_late.cast("double")),
        inst_delay_max=F.max(days_late),
        inst_early=count_if(offset_days < 0),
        inst_on_time=count_if(offset_days <= 0),
    )
    return aggregate_by_key(payments, LOAN_ID, agg_exprs)


def _missed_ratio() -> Column:
    return safe_ratio("inst_missed", "inst_numbered")


def _mean_delay() -> Column:
    return safe_ratio("inst_delay", "inst_dated")


def _early_share() -> Column:
    return safe_ratio("inst_early", "inst_records")


def installment_loan_features(totals: DataFrame) -> DataFrame:
    """Compute amounts, missed installments, delays and early payment share per loan from :func:`payment_totals`."""
    feature_cols = named(
        inst_total_installments=col("inst_numbered"),
        inst_paid_total=col("inst_paid"),
        inst_instalment_total=col("inst_due"),
        inst_missed_installments=col("inst_missed"),
        inst_avg_payment_delay_days=_mean_delay(),
        inst_max_payment_delay_days=col("inst_delay_max"),
        inst_share_early_payments=_early_share(),
        inst_missed_installment_ratio=_missed_ratio(),
    )
    return totals.select(LOAN_ID, *feature_cols)


def installment_aggregates() -> list[Column]:
    """Return per-applicant repayment aggregates. Averages weight loans equally, regardless of duration."""
    return named(
        inst_total_installments=total("inst_numbered"),
        inst_missed_installments=total("inst_missed"),
        inst_missed_installment_ratio=avg(_missed_ratio()),
        inst_avg_payment_delay_days=avg(_mean_delay()),
        inst_max_payment_delay_days=F.max("inst_delay_max"),
        inst_share_early_payments=avg(_early_share()),
    )


def installment_features(
    totals: DataFrame, previous_applications: DataFrame
) -> DataFrame:
    """Roll up :func:`payment_totals` per applicant with a previous application. Counts are 0 without payments."""
    return aggregate_by_applicant(
        previous_applications, LOAN_ID, [totals], installment_aggregates()
    )
