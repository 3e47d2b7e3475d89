"""Ranking metrics for default scores: ROC curve, AUC and cutoff selection.

Every function expects ``target`` and ``pd_default`` columns and excludes rows where either is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from lendwright.functions.aggregates import named, total
from lendwright.functions.risk import DEFAULT_CUTOFF
from lendwright.functions.scalar import column, constant, ratio_or_zero, safe_ratio
from lendwright.operators.ranking import with_running_totals
from lendwright.operators.splits import filter_labelled
from lendwright.schemas import LABEL, PD

RECALL_TARGETS = (50, 60, 70, 80, 90, 95, 99)


def filter_labelled_scores(scored: DataFrame) -> DataFrame:
    """Return the rows that have both a score and a label."""
    return filter_labelled(scored).filter(col(PD).isNotNull())


def roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with class counts and the exact ``auc`` (NULL if a class is missing). Ties count as 0.5."""
    class_counts = named(defaults=total("defaults"), non_defaults=total("non_defaults"))
    return _cumulative_counts_by_score(scored).agg(
        *class_counts, _area_under_curve().alias("auc")
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute exact ROC and precision-recall curve points, using each distinct score as an inclusive cutoff."""
    true_positives = col("defaults_so_far")
    false_positives = col("non_defaults_so_far")
    metrics = named(
        cutoff=col(PD),
        true_positives=true_positives,
        false_positives=false_positives,
        recall=safe_ratio(true_positives, "defaults_overall"),
        false_positive_rate=safe_ratio(false_positives, "non_defaults_overall"),
        precision=safe_ratio(true_positives, true_positives + false_positives),
    )
    return _cumulative_counts_by_score(scored).select(*metrics)


def recall_cutoffs(
    scored: DataFrame, recall_targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest cutoff that meets each recall target (in percent). Return no rows if there are no defaults."""
    true_positives = col("defaults_so_far")
    flagged = col("defaults_so_far") + col("non_defaults_so_far")

    def crosses_target(recall_target: Column) -> Column:
        scaled_target = recall_target * col("defaults_overall")
        return (100 * true_positives >= scaled_target) & (
            100 * (true_positives - col("defaults")) < scaled_target
        )

    metrics = named(
        recall_goal_percent=explode(
            F.filter(constant(list(recall_targets), "array<bigint>"), crosses_target)
        ),
        cutoff=col(PD),
        flagged=flagged,
        flagged_share=safe_ratio(
            flagged, col("defaults_overall") + col("non_defaults_overall")
        ),
        recall=safe_ratio(true_positives, "defaults_overall"),
        precision=safe_ratio(true_positives, flagged),
    )
    return _cumulative_counts_by_score(scored).select(*metrics)


def quality_by_group(
    scored: DataFrame, dimensions: Sequence[str], cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute exact AUC and recall for each value of each dimension to identify groups where the score ranks poorly."""
    groups = [
        struct(*named(dimension=lit(name), group_value=column(name).cast("string")))
        for name in dimensions
    ]
    group_cols = ["dimension", "group_value"]
    score_counts = _cumulative_counts_by_score(
        scored.select(LABEL, PD, inline(array(*groups))), group_cols
    )
    metrics = named(
        applicants=F.sum(col("defaults") + col("non_defaults")),
        defaults=F.sum("defaults"),
        auc=_area_under_curve(),
        recall=ratio_or_zero(
            F.sum(when(col(PD) >= cutoff, col("defaults"))), F.sum("defaults")
        ),
    )
    return score_counts.groupBy(*group_cols).agg(*metrics)


def approx_roc_auc(scored: DataFrame, num_quantiles: int = 1000) -> DataFrame:
    """Return one row with exact class counts and a single-pass AUC estimate accurate to ``1.5 / num_quantiles``.

    Each class is summarized by evenly spaced score quantiles, which approximate its CDF, including ties, to within
    ``0.7 / num_quantiles`` at every point. The AUC is then computed exactly from the two quantile lists.
    """
    midpoints = constant(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    class_stats = (
        filter_labelled_scores(scored)
        .groupBy(LABEL)
        .agg(
            *named(
                size=count("*"),
                quantiles=percentile_approx(PD, midpoints, 5 * num_quantiles),
            )
        )
    )
    quantiles = class_stats.select(LABEL, "size", explode("quantiles").alias(PD))
    is_default = col(LABEL) == 1
    # Unpartitioned windows are safe here: they cover only two quantile lists, regardless of input size.
    cumulative_negatives = count_if(~is_default).over(Window.orderBy(PD))
    tied_negatives = count_if(~is_default).over(Window.orderBy(PD).rangeBetween(0, 0))
    defaults, non_defaults = (
        F.max(when(in_class, col("size"))) for in_class in (is_default, ~is_default)
    )
    metrics = named(
        defaults=zeroifnull(defaults),
        non_defaults=zeroifnull(non_defaults),
        approx_auc=when(
            non_defaults > 0, avg(when(is_default, col("beaten"))) / num_quantiles
        ),
    )
    return quantiles.withColumn(
        "beaten", cumulative_negatives - tied_negatives / 2
    ).agg(*metrics)


def _cumulative_counts_by_score(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order.

    Aggregating first collapses tied scores into a single row before sorting.
    """
    class_counts = named(
        defaults=count_if(col(LABEL) == 1), non_defaults=count_if(col(LABEL) == 0)
    )
    score_counts = (
        filter_labelled_scores(scored).groupBy(*group_cols, PD).agg(*class_counts)
    )
    return with_running_totals(
        score_counts, [desc(PD)], ["defaults", "non_defaults"], group_cols
    )


def _area_under_curve() -> Column:
    """Compute AUC from per-score counts: the share of concordant default/non-default pairs, counting ties as 0.5."""
    higher_defaults = col("defaults_so_far") - col("defaults") / 2
    num_pairs = F.sum("defaults").cast("double") * F.sum("non_defaults")
    return safe_ratio(F.sum(col("non_defaults") * higher_defaults), num_pairs)
