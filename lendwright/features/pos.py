"""Features from the monthly snapshots of point-of-sale (POS) and cash loans. DPD is days past due."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from lendwright.functions.aggregates import any_row, named
from lendwright.functions.scalar import safe_ratio, zero_to_null
from lendwright.operators.rollup import aggregate_by_key, aggregate_by_applicant
from lendwright.schemas import LOAN_ID


def is_past_due() -> Column:
    """Return whether the snapshot is at least one day past due."""
    return col("sk_dpd") > 0


def pos_totals(months: DataFrame) -> DataFrame:
    """Compute mergeable totals per loan. A loan is active or completed (or both) if any snapshot has that status."""
    status = col("name_contract_status")
    agg_exprs = named(
        pos_months=count("months_balance"),
        pos_dpd=F.sum(col("sk_dpd").cast("double")),
        pos_dpd_reports=count("sk_dpd"),
        pos_dpd_max=F.max("sk_dpd"),
        pos_past_due=count_if(is_past_due()),
        pos_active_any=any_row(status == "Active"),
        pos_completed_any=any_row(status == "Completed"),
    )
    return aggregate_by_key(months, LOAN_ID, agg_exprs)


def _mean_dpd() -> Column:
    return safe_ratio("pos_dpd", "pos_dpd_reports")


def pos_loan_features(totals: DataFrame) -> DataFrame:
    """Compute DPD and status features per loan from :func:`pos_totals`."""
    feature_cols = named(
        pos_months_on_books=col("pos_months"),
        pos_max_dpd=col("pos_dpd_max"),
        pos_avg_dpd=_mean_dpd(),
        pos_bad_status_months=col("pos_past_due"),
        pos_active_flag=col("pos_active_any"),
        pos_completed_flag=col("pos_completed_any"),
    )
    return totals.select(LOAN_ID, *feature_cols)


def pos_aggregates() -> list[Column]:
    """Return per-applicant DPD and status aggregates, weighting loans equally; all NULL without a POS or cash loan."""
    return named(
        pos_total_loans=zero_to_null(count("pos_months")),
        pos_active_loans=F.sum(col("pos_active_any").cast("bigint")),
        pos_completed_loans=F.sum(col("pos_completed_any").cast("bigint")),
        pos_avg_dpd=avg(_mean_dpd()),
        pos_max_dpd=F.max("pos_dpd_max"),
        pos_bad_status_months=F.sum("pos_past_due"),
        pos_months_on_books=F.sum("pos_months"),
    )


def pos_features(totals: DataFrame, previous_applications: DataFrame) -> DataFrame:
    """Return one feature row per applicant with a loan in ``totals``, the output of :func:`pos_totals`."""
    return aggregate_by_applicant(
        previous_applications, LOAN_ID, [totals], pos_aggregates(), "inner"
    )
