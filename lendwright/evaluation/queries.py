"""Queries that evaluate the legacy scorecard against the labelled applicants in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.evaluation import classification, ranking
from lendwright.functions.risk import predict_default
from lendwright.schemas import APPLICANT_ID, LABEL, PD
from lendwright.sources.scorecard import read_scorecard_portfolio

QUALITY_DIMENSIONS = ("segment", "branch", "gender", "education")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """The exact area under the ROC curve."""
    return ranking.roc_auc(read_scorecard_portfolio(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the area under the ROC curve to within 0.0015 in a single pass, without sorting the input."""
    return ranking.approx_roc_auc(read_scorecard_portfolio(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC and precision-recall curve points for each distinct score."""
    return ranking.roc_curve(read_scorecard_portfolio(spark, folder))


def high_recall_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Find the highest cutoff and its flagged applicant count for each recall target from 50 to 99 percent."""
    return ranking.recall_cutoffs(read_scorecard_portfolio(spark, folder))


def score_quality_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute AUC and recall for each customer segment, branch, gender and education level."""
    return ranking.quality_by_group(
        read_scorecard_portfolio(spark, folder), QUALITY_DIMENSIONS
    )


def predicted_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scored applicant's label and predicted class at a cutoff of 0.5."""
    scored = ranking.filter_labelled_scores(read_scorecard_portfolio(spark, folder))
    return scored.select(APPLICANT_ID, LABEL, PD, predict_default().alias("predicted"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count applicants by actual and predicted class at a cutoff of 0.5."""
    return classification.confusion_matrix(read_scorecard_portfolio(spark, folder))


def default_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall on defaults at a cutoff of 0.5."""
    return classification.default_recall(read_scorecard_portfolio(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support at a cutoff of 0.5."""
    return classification.classification_report(read_scorecard_portfolio(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall and the approved loans' exposure and expected loss at each whole-percent cutoff."""
    return classification.threshold_sweep(read_scorecard_portfolio(spark, folder))
