"""Classification metrics. An applicant is predicted to default when their PD is at or above the cutoff."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    zeroifnull,
)

from lendwright.evaluation.ranking import filter_labelled_scores
from lendwright.functions.aggregates import named, total
from lendwright.functions.risk import (
    BASE_POLICY,
    DEFAULT_CUTOFF,
    RiskPolicy,
    predict_default,
)
from lendwright.functions.scalar import indicator, ratio_or_zero, safe_ratio
from lendwright.operators.frames import pad_bins
from lendwright.schemas import EXPOSURE, LABEL, PD

_CONFUSION_CELLS = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]


def confusion_matrix(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Count applicants for all four combinations of actual and predicted class, including zero counts."""
    cells = [
        struct(
            lit(actual).cast("bigint").alias(LABEL),
            lit(predicted).cast("bigint").alias("predicted"),
            _confusion_cell(actual, predicted).alias("applicants"),
        )
        for actual, predicted in _CONFUSION_CELLS
    ]
    return _count_confusion_cells(scored, cutoff).select(inline(array(*cells)))


def default_recall(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Return one row with the default count, true positive count and recall. Recall is 0 if there are no defaults."""
    metrics = _class_metrics(1)
    summary = named(
        defaults=metrics["support"],
        flagged_defaults=_confusion_cell(1, 1),
        recall=metrics["recall"],
    )
    return _count_confusion_cells(scored, cutoff).select(*summary)


def classification_report(
    scored: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and support-weighted averages."""
    negative = _class_metrics(0)
    positive = _class_metrics(1)
    total_support = negative["support"] + positive["support"]
    null_metric = lit(None).cast("double")

    def average_metrics(
        negative_weight: Column, positive_weight: Column
    ) -> dict[str, Column]:
        total_weight = negative_weight + positive_weight
        return {
            name: ratio_or_zero(
                negative[name] * negative_weight + positive[name] * positive_weight,
                total_weight,
            )
            for name in ("precision", "recall", "f1")
        }

    accuracy = ratio_or_zero(
        _confusion_cell(0, 0) + _confusion_cell(1, 1), total_support
    )
    report = {
        "0": negative,
        "1": positive,
        "accuracy": {
            "precision": null_metric,
            "recall": null_metric,
            "f1": accuracy,
            "support": total_support,
        },
        "macro avg": {**average_metrics(lit(1), lit(1)), "support": total_support},
        "weighted avg": {
            **average_metrics(negative["support"], positive["support"]),
            "support": total_support,
        },
    }
    rows = [
        struct(*named(report_row=lit(name), **metrics))
        for name, metrics in report.items()
    ]
    return _count_confusion_cells(scored, cutoff).select(inline(array(*rows)))


def threshold_sweep(scored: DataFrame, policy: RiskPolicy = BASE_POLICY) -> DataFrame:
    """Compute recall and the approved loans' exposure and expected loss at each cutoff from 0 to 100 percent."""
    pd = col(PD)
    # Floating-point error can push PD * 100 across an integer boundary, so round first, then compare with the raw PD.
    rounded_percent = floor(pd * 100 + 0.5)
    floor_percent = rounded_percent - indicator(pd < rounded_percent / 100)
    binned = pad_bins(
        filter_labelled_scores(scored).withColumn("cutoff_percent", floor_percent),
        "cutoff_percent",
        101,
    )
    aggregates = named(
        applicants=count(pd),
        defaults=total(LABEL),
        exposure=total(EXPOSURE),
        loss=total(policy.expected_loss()),
    )
    bins = binned.groupBy("cutoff_percent").agg(*aggregates)

    # Unpartitioned windows are safe here: they cover only 101 bins, regardless of input size.
    def sum_approved(col_name: str) -> Column:
        lower_bins = Window.orderBy("cutoff_percent").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return zeroifnull(F.sum(col_name).over(lower_bins))

    def sum_flagged(col_name: str) -> Column:
        return F.sum(col_name).over(
            Window.orderBy("cutoff_percent").rowsBetween(0, Window.unboundedFollowing)
        )

    metrics = named(
        flagged=sum_flagged("applicants"),
        approved=sum_approved("applicants"),
        recall=ratio_or_zero(
            sum_flagged("defaults"), sum_flagged("defaults") + sum_approved("defaults")
        ),
        approved_default_rate=safe_ratio(
            sum_approved("defaults"), sum_approved("applicants")
        ),
        approved_exposure=sum_approved("exposure"),
        approved_expected_loss=sum_approved("loss"),
    )
    return bins.select("cutoff_percent", *metrics)


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}_{predicted}")


def _count_confusion_cells(scored: DataFrame, cutoff: float) -> DataFrame:
    """Return a single row with the four confusion matrix counts."""
    label = col(LABEL)
    prediction = predict_default(PD, cutoff)
    counts = (
        count_if((label == actual) & (prediction == predicted)).alias(
            f"cell_{actual}_{predicted}"
        )
        for actual, predicted in _CONFUSION_CELLS
    )
    return filter_labelled_scores(scored).agg(*counts)


def _class_metrics(label: int) -> dict[str, Column]:
    correct = _confusion_cell(label, label)
    support = correct + _confusion_cell(label, 1 - label)
    num_predicted = correct + _confusion_cell(1 - label, label)
    return {
        "precision": ratio_or_zero(correct, num_predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, support + num_predicted),
        "support": support,
    }
