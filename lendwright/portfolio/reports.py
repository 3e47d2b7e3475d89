"""Portfolio reports. Each expects one row per applicant, with the application columns and ``pd_default``.

Applicants with a NULL PD count towards applicant and exposure totals, are assigned to the highest risk bucket and
have a NULL expected loss.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    floor,
    grouping_id,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from lendwright.features.application import stated_income
from lendwright.functions.aggregates import named, share_if, total
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.functions.scalar import DAYS_PER_YEAR, bucketize, safe_ratio
from lendwright.operators.frames import pad_bins
from lendwright.schemas import APPLICANT_ID, EXPOSURE, LABEL, PD

CUSTOMER_GROUPS = ("segment", "education")
SEGMENT_DIMENSIONS = ("branch", "gender", "age_band")
INCOME_EDGES = (75_000, 125_000, 200_000, 300_000)
CREDIT_EDGES = (200_000, 400_000, 800_000, 1_600_000)
POLICY_SCENARIOS = {
    "base": BASE_POLICY,
    "strict": RiskPolicy(thresholds=(0.03, 0.10), loss_given_default=0.60),
    "lenient": RiskPolicy(thresholds=(0.10, 0.30), loss_given_default=0.35),
}


def build_measures(policy: RiskPolicy, *names: str) -> list[Column]:
    """Build aggregate expressions for the named measures. All reports share these definitions for consistency."""
    definitions = {
        "applicants": lambda: count("*"),
        "mean_pd": lambda: avg(PD),
        "default_rate": lambda: share_if(col(LABEL) == 1),
        "high_risk_share": lambda: share_if(policy.bucket() == policy.labels[-1]),
        "total_exposure": lambda: total(EXPOSURE),
        "total_expected_loss": lambda: total(policy.expected_loss()),
        "mean_expected_loss": lambda: avg(policy.expected_loss()),
        "loss_rate": lambda: safe_ratio(total(policy.expected_loss()), total(EXPOSURE)),
        "mean_income_to_credit_ratio": lambda: avg(
            safe_ratio(stated_income(), EXPOSURE)
        ),
    }
    return [definitions[name]().alias(name) for name in names]


def pd_distribution(
    portfolio: DataFrame, policy: RiskPolicy = BASE_POLICY, num_bins: int = 20
) -> DataFrame:
    """Return applicant counts and expected loss per equal-width PD bin, including empty bins. NULL PDs are excluded."""
    pd_bin = least(floor(col(PD) * num_bins), lit(num_bins - 1))
    binned_df = pad_bins(
        portfolio.filter(col(PD).isNotNull()).withColumn("pd_bin", pd_bin),
        "pd_bin",
        num_bins,
    )
    bin_totals = binned_df.groupBy("pd_bin").agg(
        count(PD).alias("applicants"), *build_measures(policy, "total_expected_loss")
    )
    edges = named(
        pd_from=col("pd_bin") / num_bins, pd_to=(col("pd_bin") + 1) / num_bins
    )
    return bin_totals.select(
        "pd_bin", *edges, "applicants", _applicant_share(), "total_expected_loss"
    )


def risk_bucket_summary(
    portfolio: DataFrame, policy: RiskPolicy = BASE_POLICY
) -> DataFrame:
    """Return applicant count and share, mean PD, default rate, exposure and expected loss per risk bucket."""
    measures = ("mean_pd", "default_rate", "total_exposure", "total_expected_loss")
    bucket_stats = portfolio.groupBy(policy.bucket().alias("risk_bucket")).agg(
        *build_measures(policy, "applicants", *measures)
    )
    return bucket_stats.select(
        "risk_bucket", "applicants", _applicant_share(), *measures
    )


def expected_loss_by_group(
    portfolio: DataFrame,
    policy: RiskPolicy = BASE_POLICY,
    by: Sequence[str] = CUSTOMER_GROUPS,
) -> DataFrame:
    """Return total and mean expected loss and the loss rate (loss / exposure), grouped by the ``by`` columns."""
    measures = (
        "applicants",
        "total_exposure",
        "total_expected_loss",
        "mean_expected_loss",
        "loss_rate",
    )
    return portfolio.groupBy(*by).agg(*build_measures(policy, *measures))


def income_vs_credit(
    portfolio: DataFrame,
    policy: RiskPolicy = BASE_POLICY,
    income_edges: Sequence[float] = INCOME_EDGES,
    credit_edges: Sequence[float] = CREDIT_EDGES,
) -> DataFrame:
    """Aggregate risk measures by income band and credit band to show where credit is high relative to income.

    Missing amounts are assigned to band -1.
    """
    bands = named(
        income_band=bucketize(stated_income(), income_edges),
        credit_band=bucketize(EXPOSURE, credit_edges),
    )
    measures = (
        "applicants",
        "mean_income_to_credit_ratio",
        "mean_pd",
        "total_expected_loss",
    )
    return portfolio.groupBy(*bands).agg(*build_measures(policy, *measures))


def risk_segmentation(
    portfolio: DataFrame,
    policy: RiskPolicy = BASE_POLICY,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Aggregate risk measures over a cube of ``dimensions``, which may include the derived 10-year ``age_band``.

    ``rolled_up`` is the grouping ID: one bit per dimension, set when that dimension is rolled up, with the last
    dimension in the least significant bit. It distinguishes subtotals from actual NULL values.
    """
    banded_df = portfolio.withColumn(
        "age_band", 10 * floor(-col("days_birth") / (10 * DAYS_PER_YEAR))
    )
    measures = (
        "applicants",
        "mean_pd",
        "default_rate",
        "high_risk_share",
        "total_expected_loss",
    )
    cube = banded_df.cube(*dimensions).agg(
        grouping_id().cast("bigint").alias("rolled_up"),
        *build_measures(policy, *measures),
    )
    return cube.select("rolled_up", *dimensions, *measures)


def risk_bucket_totals(
    portfolio: DataFrame, policy: RiskPolicy = BASE_POLICY, by: str = "branch"
) -> DataFrame:
    """Return applicant count, mean PD, exposure and expected loss per ``by`` group and risk bucket.

    Also supports streaming DataFrames.
    """
    measures = ("applicants", "mean_pd", "total_exposure", "total_expected_loss")
    return portfolio.groupBy(by, policy.bucket().alias("risk_bucket")).agg(
        *build_measures(policy, *measures)
    )


def compare_policy_scenarios(
    portfolio: DataFrame,
    base_policy: RiskPolicy = BASE_POLICY,
    scenarios: Mapping[str, RiskPolicy] = POLICY_SCENARIOS,
) -> DataFrame:
    """Report bucket migration from the base policy to each scenario, with applicants, exposure and expected loss."""
    scenario_structs = [
        struct(
            *named(
                policy=lit(name),
                policy_bucket=policy.bucket(),
                loss=policy.expected_loss(),
            )
        )
        for name, policy in scenarios.items()
    ]
    exploded_df = portfolio.select(
        EXPOSURE,
        base_policy.bucket().alias("base_bucket"),
        inline(array(*scenario_structs)),
    )
    return exploded_df.groupBy("policy", "base_bucket", "policy_bucket").agg(
        *build_measures(base_policy, "applicants", "total_exposure"),
        total("loss").alias("total_expected_loss"),
    )


def top_expected_losses(
    portfolio: DataFrame,
    policy: RiskPolicy = BASE_POLICY,
    by: str = "branch",
    top_n: int = 10,
) -> DataFrame:
    """Return the top N applicants by expected loss in each ``by`` group, with their share of the group's loss."""
    losses = _compute_known_losses(portfolio, policy)
    # Spark applies the rank limit per input partition before the shuffle, so even large groups shuffle few rows.
    rank = row_number().over(
        Window.partitionBy(by).orderBy(desc("expected_loss"), APPLICANT_ID)
    )
    top_losses = losses.withColumn("loss_rank", rank).filter(col("loss_rank") <= top_n)
    group_totals = losses.groupBy(col(by).alias("_group")).agg(
        F.sum("expected_loss").alias("_group_loss")
    )
    return top_losses.join(group_totals, col(by).eqNullSafe(col("_group"))).select(
        by,
        col("loss_rank").cast("bigint"),
        APPLICANT_ID,
        PD,
        EXPOSURE,
        "expected_loss",
        safe_ratio("expected_loss", "_group_loss").alias(f"{by}_loss_share"),
    )


def loss_quantiles(
    portfolio: DataFrame,
    policy: RiskPolicy = BASE_POLICY,
    by: str = "segment",
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate expected loss quantiles per ``by`` group and risk bucket using mergeable sketches."""
    quantiles_expr = percentile_approx(
        "expected_loss",
        [percentile / 100 for percentile in percentiles],
        round(1 / relative_error),
    )
    grouped_losses = _compute_known_losses(portfolio, policy).groupBy(by, "risk_bucket")
    group_stats = grouped_losses.agg(
        *build_measures(policy, "applicants"), quantiles_expr.alias("quantiles")
    )
    quantile_columns = (
        col("quantiles")[index].alias(f"loss_p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return group_stats.select(by, "risk_bucket", "applicants", *quantile_columns)


def _compute_known_losses(portfolio: DataFrame, policy: RiskPolicy) -> DataFrame:
    return policy.apply(
        portfolio.filter(col(PD).isNotNull() & col(EXPOSURE).isNotNull())
    )


def _applicant_share() -> Column:
    """Return each row's share of all applicants. The unpartitioned window is bounded by the bin or bucket count."""
    return safe_ratio(
        "applicants", F.sum("applicants").over(Window.partitionBy())
    ).alias("applicant_share")
