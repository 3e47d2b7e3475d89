"""The legacy scorecard: an external feed of probabilities of default (PD) that is never used as a model input.

Metrics and reports accept any table with a ``pd_default`` column, so they work with both this feed and the model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwright.schemas import APPLICANT_ID, LABELLED_APPLICATIONS, PD, SCORECARD
from lendwright.sources.folders import read_tables


def scorecard_scores(scorecard: DataFrame) -> DataFrame:
    """Convert the batch or streaming scorecard feed to the score table schema."""
    return scorecard.select(APPLICANT_ID, col("legacy_pd").alias(PD))


def with_scores(
    applications: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join applications to their ``pd_default``, which may be NULL. Both inputs must have one row per applicant."""
    return applications.join(scores.select(APPLICANT_ID, PD), APPLICANT_ID, how)


def read_scorecard_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled applications that appear in the scorecard, with their scorecard PD."""
    applications, scorecard = read_tables(
        spark, folder, LABELLED_APPLICATIONS, SCORECARD
    )
    return with_scores(applications, scorecard_scores(scorecard))
