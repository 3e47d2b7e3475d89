"""Queries that build feature tables from a folder of staged tables."""

from pyspark.sql import DataFrame, SparkSession

from lendwright import schemas
from lendwright.features import (
    application,
    bureau,
    cards,
    installments,
    master,
    pos,
    previous,
)
from lendwright.features.history import LENDER_TABLE_GROUP, summarise_history
from lendwright.sources.folders import open_tables, read_table, read_tables


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled applications with their seven affordability, age and employment features."""
    return application.application_features(
        read_table(spark, folder, schemas.LABELLED_APPLICATIONS)
    )


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each applicant's loans at other lenders: counts by status and type, debt, limits and overdue days."""
    return bureau.bureau_features(read_table(spark, folder, schemas.BUREAU_LOANS))


def bureau_balance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each applicant's months on books and months in arrears at other lenders."""
    snapshots, loans = read_tables(
        spark, folder, schemas.BUREAU_MONTHS, schemas.BUREAU_LOANS
    )
    return bureau.bureau_balance_features(bureau.bureau_month_totals(snapshots), loans)


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each applicant's previous applications: approvals, refusals, amounts and product mix."""
    return previous.previous_application_features(
        read_table(spark, folder, schemas.PREVIOUS_APPLICATIONS)
    )


def payment_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment with its applicant ID, days late, days early and missed flag."""
    return installments.payment_timing(
        *read_tables(spark, folder, schemas.PAYMENTS, schemas.PREVIOUS_APPLICATIONS)
    )


def installment_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repayment features per loan: amounts due and paid, missed installments, delays and early payments."""
    payments = read_table(spark, folder, schemas.PAYMENTS)
    return installments.installment_loan_features(installments.payment_totals(payments))


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repayment features per applicant, weighting loans equally."""
    payments, loans = read_tables(
        spark, folder, schemas.PAYMENTS, schemas.PREVIOUS_APPLICATIONS
    )
    return installments.installment_features(
        installments.payment_totals(payments), loans
    )


def pos_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days-past-due and status features per point-of-sale or cash loan."""
    return pos.pos_loan_features(
        pos.pos_totals(read_table(spark, folder, schemas.POS_MONTHS))
    )


def pos_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate days past due and status across each applicant's point-of-sale and cash loans."""
    snapshots, loans = read_tables(
        spark, folder, schemas.POS_MONTHS, schemas.PREVIOUS_APPLICATIONS
    )
    return pos.pos_features(pos.pos_totals(snapshots), loans)


def card_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilization, drawings and payment features per credit card."""
    return cards.card_account_features(
        cards.card_totals(read_table(spark, folder, schemas.CARD_MONTHS))
    )


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilization, drawings and cash advance share across each applicant's cards."""
    snapshots, loans = read_tables(
        spark, folder, schemas.CARD_MONTHS, schemas.PREVIOUS_APPLICATIONS
    )
    return cards.card_features(cards.card_totals(snapshots), loans)


def reporting_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-time payment ratio, active loan share, balance-to-limit ratio and mean card payment per applicant."""
    return master.reporting_features(
        summarise_history(open_tables(spark, folder), [LENDER_TABLE_GROUP])
    )


def labelled_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled applications with all 53 features, for model training."""
    return master.build_features_from_staging(
        open_tables(spark, folder), schemas.LABELLED_APPLICATIONS
    )


def new_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return new applications with all 53 features, for model scoring."""
    return master.build_features_from_staging(
        open_tables(spark, folder), schemas.NEW_APPLICATIONS
    )
