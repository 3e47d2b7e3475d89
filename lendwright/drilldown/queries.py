"""Detail tables and summaries over a folder of staged tables.

These queries reuse the feature expressions at an intermediate grain: row, loan, month or product.
Use them to debug an applicant's feature values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from lendwright import schemas
from lendwright.features.application import (
    application_features,
    days_in_job,
    stated_income,
)
from lendwright.features.bureau import arrears_flag, bureau_features
from lendwright.features.cards import utilization
from lendwright.features.installments import (
    days_after_due,
    installment_loan_features,
    is_missed,
    payment_totals,
)
from lendwright.features.pos import is_past_due, pos_loan_features, pos_totals
from lendwright.functions.aggregates import any_row, named, share_if, total
from lendwright.functions.scalar import days_to_years, holds, safe_ratio, zero_to_null
from lendwright.operators.joins import join_lookups, join_many_to_many
from lendwright.operators.rollup import aggregate_by_key, aggregate_by_applicant
from lendwright.schemas import APPLICANT_ID, BUREAU_LOAN_ID, LOAN_ID
from lendwright.sources.folders import read_table, read_tables


def stated_households(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled applicant's income and family size, replacing zeros (not provided) with NULL."""
    household_cols = named(
        amt_income_total=stated_income(),
        cnt_fam_members=zero_to_null("cnt_fam_members"),
    )
    return read_table(spark, folder, schemas.LABELLED_APPLICATIONS).select(
        APPLICANT_ID, *household_cols
    )


def employment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled applicant's raw employment start day and the value used in features (0 if unemployed)."""
    applications = read_table(spark, folder, schemas.LABELLED_APPLICATIONS)
    return applications.select(
        APPLICANT_ID, "days_employed", days_in_job().alias("days_in_job")
    )


def bureau_loan_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bureau loan's age in years at the time of application."""
    loans = read_table(spark, folder, schemas.BUREAU_LOANS)
    return loans.select(
        BUREAU_LOAN_ID,
        APPLICANT_ID,
        days_to_years("days_credit").alias("years_since_opened"),
    )


def card_month_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilization (balance / credit limit) for each monthly card snapshot."""
    snapshots = read_table(spark, folder, schemas.CARD_MONTHS)
    return snapshots.select(
        LOAN_ID, "months_balance", utilization().alias("utilization")
    )


def bureau_month_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Add a status-based arrears flag to each monthly bureau snapshot."""
    return read_table(spark, folder, schemas.BUREAU_MONTHS).withColumn(
        "is_bad_status", arrears_flag()
    )


def pos_month_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return past-due and active flags for each point-of-sale or cash loan snapshot."""
    flags = named(
        is_past_due=holds(is_past_due()),
        is_active=holds(col("name_contract_status") == "Active"),
    )
    return read_table(spark, folder, schemas.POS_MONTHS).select(
        LOAN_ID, "months_balance", *flags
    )


def bureau_months_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Left join monthly bureau snapshots to applicant ids. Duplicate loan records produce one row per match."""
    snapshots, loans = read_tables(
        spark, folder, schemas.BUREAU_MONTHS, schemas.BUREAU_LOANS
    )
    return join_many_to_many(
        snapshots, loans.select(BUREAU_LOAN_ID, APPLICANT_ID), BUREAU_LOAN_ID, "left"
    )


def pos_loans_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Return loan-level features and the applicant id for each loan with point-of-sale or cash snapshots."""
    snapshots, previous_apps = read_tables(
        spark, folder, schemas.POS_MONTHS, schemas.PREVIOUS_APPLICATIONS
    )
    return join_many_to_many(
        pos_loan_features(pos_totals(snapshots)),
        previous_apps.select(LOAN_ID, APPLICANT_ID),
        LOAN_ID,
        "left",
    )


def previous_applications_with_repayment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each previous application with its decision and, if it has payments, its repayment features."""
    payments, previous_apps = read_tables(
        spark, folder, schemas.PAYMENTS, schemas.PREVIOUS_APPLICATIONS
    )
    decisions = previous_apps.select(LOAN_ID, APPLICANT_ID, "name_contract_status")
    return join_lookups(
        decisions, [installment_loan_features(payment_totals(payments))], LOAN_ID
    )


def affordability_and_outside_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Return affordability and bureau debt features for each labelled applicant."""
    applications, loans = read_tables(
        spark, folder, schemas.LABELLED_APPLICATIONS, schemas.BUREAU_LOANS
    )
    return join_lookups(
        application_features(applications),
        [bureau_features(loans)],
        APPLICANT_ID,
        unique=True,
    )


def booked_payments_per_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Count payment records and non-NULL installment numbers, payment days and amounts per loan."""
    counts = named(
        records=count("*"),
        numbered=count("num_instalment_number"),
        dated=count("days_entry_payment"),
        booked=count("amt_payment"),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.PAYMENTS), LOAN_ID, counts
    )


def outside_debt_by_credit_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bureau credit, debt and limits by credit type, without normalizing the type values."""
    sums = named(
        total_credit=total("amt_credit_sum"),
        total_debt=total("amt_credit_sum_debt"),
        total_limit=total("amt_credit_sum_limit"),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.BUREAU_LOANS), "credit_type", sums
    )


def card_use_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean card balance, utilization and payment for each month before application."""
    means = named(
        mean_balance=avg("amt_balance"),
        mean_utilization=avg(utilization()),
        mean_payment=avg("amt_payment_total_current"),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.CARD_MONTHS), "months_balance", means
    )


def bureau_report_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last reporting month for each bureau loan."""
    month_bounds = named(
        first_month=F.min("months_balance"), last_month=F.max("months_balance")
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.BUREAU_MONTHS), BUREAU_LOAN_ID, month_bounds
    )


def decisions_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, approved and refused previous applications per product."""
    status = col("name_contract_status")
    counts = named(
        applications=count("*"),
        approved=count_if(status == "Approved"),
        refused=count_if(status == "Refused"),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.PREVIOUS_APPLICATIONS),
        "name_contract_type",
        counts,
    )


def punctuality_by_installment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute early, late and missed payment rates per installment number to track repayment as loans age."""
    rates = named(
        early_share=share_if(days_after_due() < 0),
        late_share=share_if(days_after_due() > 0),
        missed_share=share_if(is_missed()),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.PAYMENTS), "num_instalment_number", rates
    )


def card_warning_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each card has ever been over its limit, frozen (zero limit), or used for an ATM withdrawal."""
    risk_flags = named(
        ever_over_limit=any_row(utilization() > 1),
        ever_frozen=any_row(col("amt_credit_limit_actual") == 0),
        ever_drew_cash=any_row(col("amt_drawings_atm_current") > 0),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.CARD_MONTHS), LOAN_ID, risk_flags
    )


def pos_loan_states_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, ever-active and ever-completed point-of-sale and cash loans by months on book."""
    loans = pos_loan_features(pos_totals(read_table(spark, folder, schemas.POS_MONTHS)))
    counts = named(
        loans=count("*"),
        active_loans=count_if("pos_active_flag"),
        completed_loans=count_if("pos_completed_flag"),
    )
    return aggregate_by_key(loans, "pos_months_on_books", counts)


def cash_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total card drawings and the share withdrawn as cash for each month before application."""
    drawings = total("amt_drawings_current")
    cash_drawings = total("amt_drawings_atm_current")
    metrics = named(
        total_drawings=drawings,
        cash_drawings=cash_drawings,
        cash_share=safe_ratio(cash_drawings, drawings),
    )
    return aggregate_by_key(
        read_table(spark, folder, schemas.CARD_MONTHS), "months_balance", metrics
    )


def repaid_share_per_applicant(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, minimum and pooled repayment ratio (paid / due) across each applicant's loans."""
    payments, previous_apps = read_tables(
        spark, folder, schemas.PAYMENTS, schemas.PREVIOUS_APPLICATIONS
    )
    repayment_ratio = safe_ratio("inst_paid", "inst_due")
    metrics = named(
        loans=count("*"),
        mean_repaid_share=avg(repayment_ratio),
        worst_repaid_share=F.min(repayment_ratio),
        pooled_repaid_share=safe_ratio(F.sum("inst_paid"), F.sum("inst_due")),
    )
    return aggregate_by_applicant(
        previous_apps, LOAN_ID, [payment_totals(payments)], metrics, "inner"
    )
