"""Features from an applicant's previous applications at this lender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from lendwright.functions.aggregates import named
from lendwright.functions.scalar import safe_ratio
from lendwright.operators.rollup import aggregate_by_key
from lendwright.schemas import APPLICANT_ID, LOAN_ID


def previous_application_aggregates() -> list[Column]:
    """Return decision, amount and product aggregates. Despite its name, ``prev_days_decision_last`` is the oldest."""
    status = col("name_contract_status")
    contract_type = col("name_contract_type")
    application_count = count(LOAN_ID)
    approved_count = count_if(status == "Approved")
    return named(
        prev_num_applications=application_count,
        prev_num_approved=approved_count,
        prev_num_refused=count_if(status == "Refused"),
        prev_avg_amt_credit=avg("amt_credit"),
        prev_max_amt_credit=F.max("amt_credit"),
        prev_cash_loans=count_if(contract_type == "Cash loans"),
        prev_consumer_loans=count_if(contract_type == "Consumer loans"),
        prev_days_decision_last=F.min("days_decision"),
        prev_approval_rate=safe_ratio(approved_count, application_count),
    )


def previous_application_features(previous_applications: DataFrame) -> DataFrame:
    """Return one feature row per applicant with a previous application."""
    return aggregate_by_key(
        previous_applications, APPLICANT_ID, previous_application_aggregates()
    )
