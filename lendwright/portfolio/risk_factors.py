"""Reports relating portfolio risk to applicant features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from lendwright.evaluation.ranking import filter_labelled_scores
from lendwright.functions.aggregates import correlation, named
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.functions.scalar import holds
from lendwright.operators.columnwise import aggregate_per_column
from lendwright.portfolio.reports import build_measures
from lendwright.schemas import LABEL, PD


def risk_by_repayment_history(
    portfolio: DataFrame, policy: RiskPolicy = BASE_POLICY
) -> DataFrame:
    """Aggregate risk measures from a scored feature table by maximum in-house payment delay and bureau arrears."""
    delay = col("inst_max_payment_delay_days")
    delay_band = (
        when(delay.isNull(), "none")
        .when(delay == 0, "0")
        .when(delay <= 30, "1-30")
        .when(delay <= 90, "31-90")
        .otherwise("91+")
    )
    groups = portfolio.groupBy(
        *named(delay_band=delay_band, bureau_arrears=holds(col("bb_bad_months") > 0))
    )
    return groups.agg(
        *build_measures(
            policy, "applicants", "mean_pd", "default_rate", "total_expected_loss"
        )
    )


def feature_correlations(
    portfolio: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Compute each numeric feature's correlation with PD and with the default label, ignoring NULL values."""
    value, label = col("value"), col(LABEL)
    statistics = named(
        applicants=count(value),
        mean_if_default=avg(when(label == 1, value)),
        mean_if_repaid=avg(when(label == 0, value)),
        corr_with_pd=correlation(value, col(PD)),
        corr_with_target=correlation(value, label),
    )
    return aggregate_per_column(
        filter_labelled_scores(portfolio),
        feature_columns,
        statistics,
        "feature",
        beside=[LABEL, PD],
    )
