"""Data-quality reports over a folder of staged tables."""

from pyspark.sql import DataFrame, SparkSession

from lendwright.features.master import (
    build_features_from_staging,
    build_combined_feature_table,
)
from lendwright.quality import divergence, keys, profiles
from lendwright.schemas import LABELLED_APPLICATIONS, NEW_APPLICATIONS
from lendwright.scratch import Scratch, stored
from lendwright.sources.folders import open_tables, read_tables


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the history rows that feature joins drop or fan out due to null, orphan or duplicate keys."""
    return keys.check_key_integrity(open_tables(spark, folder))


def repeated_loan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate loan months, which inflate the month counts."""
    return keys.find_duplicate_loan_months(open_tables(spark, folder))


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count applicants by available history types, to show whose features will be null."""
    return profiles.compute_history_coverage(
        build_combined_feature_table(open_tables(spark, folder))
    )


def feature_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the role and summary statistics of each column in the training feature table."""
    return profiles.profile_feature_table(
        build_features_from_staging(open_tables(spark, folder), LABELLED_APPLICATIONS)
    )


def scoring_input_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report scoring values that the model would impute or ignore, or that fall outside the training range."""
    return profiles.check_scoring_inputs(
        *read_tables(spark, folder, LABELLED_APPLICATIONS, NEW_APPLICATIONS)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model input's drift between labelled and new applicants."""
    with Scratch(spark) as scratch:
        return stored(
            divergence.compute_feature_drift(
                scratch.store(build_combined_feature_table(open_tables(spark, folder)))
            )
        )


def feature_information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model input's information value: its univariate power to predict default, before any training."""
    with Scratch(spark) as scratch:
        features_df = scratch.store(
            build_features_from_staging(
                open_tables(spark, folder), LABELLED_APPLICATIONS
            )
        )
        return stored(divergence.information_value(features_df))
