"""Queries that run a stream over the data currently in a Parquet folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lendwright.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from lendwright.plans.feature_store import build_feature_table
from lendwright.plans.training import train_on_split
from lendwright.sources.tables import ParquetFolder
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming import features, scoring
from lendwright.streaming.feeds import FEEDS, STAGED_PAYMENTS


def stream_stage_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Run the payment staging stream and return the accepted lines from all deliveries."""
    return run_available_now(STAGED_PAYMENTS, folder, Warehouse.scratch(spark))


def stream_installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each applicant's repayment features from the payment stream."""
    return run_available_now(
        features.INSTALLMENT_FEATURES, folder, Warehouse.scratch(spark)
    )


def stream_bureau_balance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each applicant's arrears at other lenders from the stream of monthly bureau reports."""
    return run_available_now(
        features.BUREAU_BALANCE_FEATURES, folder, Warehouse.scratch(spark)
    )


def stream_pos_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days past due and status for each point-of-sale or cash loan from the snapshot stream."""
    return run_available_now(
        features.POS_LOAN_FEATURES, folder, Warehouse.scratch(spark)
    )


def stream_score_applications(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Train and save the model in batch, then use it to score the stream of new applications."""
    warehouse = Warehouse.scratch(spark)
    model, _ = train_on_split(
        build_feature_table(ParquetFolder(spark, folder), warehouse), settings
    )
    model.save(warehouse)
    return run_available_now(scoring.STREAMED_SCORES, folder, warehouse)


def stream_risk_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute applicant count, exposure and expected loss per branch and risk bucket from the scorecard stream."""
    return run_available_now(
        scoring.RISK_BUCKET_TOTALS, folder, Warehouse.scratch(spark)
    )


def run_available_now(table_name: str, folder: str, warehouse: Warehouse) -> DataFrame:
    """Run a table's stream until all available files are processed, then read the table."""
    FEEDS[table_name](
        ParquetFolder(warehouse.spark, folder), warehouse, None
    ).awaitTermination()
    return warehouse.read(table_name)
