"""Portfolio reports over a folder of tables, using the legacy scorecard's probability of default (PD)."""

from pyspark.sql import DataFrame, SparkSession

from lendwright.features.bureau import bureau_balance_features, bureau_month_totals
from lendwright.features.history import summarise_history
from lendwright.features.installments import installment_features, payment_totals
from lendwright.features.master import feature_table, build_history_features
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.operators.joins import join_lookups
from lendwright.portfolio import arrears, reports, risk_factors
from lendwright.schemas import (
    APPLICANT_ID,
    BUREAU_LOANS,
    BUREAU_MONTHS,
    EXPOSURE,
    LABELLED_APPLICATIONS,
    NEW_APPLICATIONS,
    PAYMENTS,
    PD,
    PREVIOUS_APPLICATIONS,
    SCORECARD,
)
from lendwright.sources.folders import open_tables, read_table, read_tables
from lendwright.sources.scorecard import (
    read_scorecard_portfolio,
    scorecard_scores,
    with_scores,
)
from lendwright.sources.tables import union_datasets


def risk_bucket_and_expected_loss(
    spark: SparkSession, folder: str, policy: RiskPolicy = BASE_POLICY
) -> DataFrame:
    """Return the risk bucket and expected loss for each labelled or new applicant in the scorecard."""
    labelled_df, new_df, scorecard = read_tables(
        spark, folder, LABELLED_APPLICATIONS, NEW_APPLICATIONS, SCORECARD
    )
    scored_df = with_scores(
        union_datasets(labelled_df, new_df), scorecard_scores(scorecard)
    )
    return policy.apply(scored_df).select(
        "dataset", APPLICANT_ID, PD, "risk_bucket", "expected_loss"
    )


def scorecard_buckets(
    spark: SparkSession, folder: str, policy: RiskPolicy = BASE_POLICY
) -> DataFrame:
    """Assign a risk bucket to every scorecard row, including those with no matching application."""
    return scorecard_scores(read_table(spark, folder, SCORECARD)).withColumn(
        "risk_bucket", policy.bucket()
    )


def expected_losses(
    spark: SparkSession, folder: str, policy: RiskPolicy = BASE_POLICY
) -> DataFrame:
    """Return the PD, exposure and expected loss for each labelled applicant."""
    return policy.apply(read_scorecard_portfolio(spark, folder)).select(
        APPLICANT_ID, PD, EXPOSURE, "expected_loss"
    )


def pd_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return applicant counts and expected loss in 20 equal-width PD bins."""
    return reports.pd_distribution(read_scorecard_portfolio(spark, folder))


def risk_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the portfolio by risk bucket."""
    return reports.risk_bucket_summary(read_scorecard_portfolio(spark, folder))


def expected_loss_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate expected loss by customer segment and education level."""
    return reports.expected_loss_by_group(read_scorecard_portfolio(spark, folder))


def income_vs_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate risk measures by income band and credit band."""
    return reports.income_vs_credit(read_scorecard_portfolio(spark, folder))


def risk_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate risk measures by branch, gender and age band, including all subtotals and the grand total."""
    return reports.risk_segmentation(read_scorecard_portfolio(spark, folder))


def risk_policy_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Report risk bucket migration under the strict and lenient policies."""
    return reports.compare_policy_scenarios(read_scorecard_portfolio(spark, folder))


def top_expected_loss_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 applicants by expected loss for each branch."""
    return reports.top_expected_losses(read_scorecard_portfolio(spark, folder))


def approx_loss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of expected loss by customer segment and risk bucket."""
    return reports.loss_quantiles(read_scorecard_portfolio(spark, folder))


def risk_by_repayment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate risk measures by maximum payment delay and arrears at other lenders."""
    previous_applications, payments, bureau_loans, bureau_balances = read_tables(
        spark, folder, PREVIOUS_APPLICATIONS, PAYMENTS, BUREAU_LOANS, BUREAU_MONTHS
    )
    repayment_features = installment_features(
        payment_totals(payments), previous_applications
    )
    feature_groups = [
        repayment_features,
        bureau_balance_features(bureau_month_totals(bureau_balances), bureau_loans),
    ]
    portfolio = join_lookups(
        read_scorecard_portfolio(spark, folder),
        feature_groups,
        APPLICANT_ID,
        unique=True,
    )
    return risk_factors.risk_by_repayment_history(portfolio)


def risk_driver_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each derived feature's correlation with PD and with the default label."""
    return risk_factors.feature_correlations(*_build_scored_features(spark, folder))


def approx_monthly_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct applicants with a reported loan, and those in arrears, for each month before application."""
    return arrears.approx_monthly_arrears(open_tables(spark, folder))


def arrears_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month transition rates between arrears stages."""
    return arrears.compute_roll_rates(open_tables(spark, folder))


def _build_scored_features(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[str]]:
    """Return the labelled feature table joined to the scorecard PD, and the names of the derived features."""
    applications, scorecard = read_tables(
        spark, folder, LABELLED_APPLICATIONS, SCORECARD
    )
    features = feature_table(
        applications,
        build_history_features(summarise_history(open_tables(spark, folder))),
    )
    return (
        with_scores(features, scorecard_scores(scorecard)),
        features.columns[len(applications.columns) :],
    )
