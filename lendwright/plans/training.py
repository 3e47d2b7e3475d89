"""Pipeline stage 3: train, validate and save the default risk model, and score all applicants."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from lendwright.evaluation.classification import (
    classification_report,
    confusion_matrix,
    default_recall,
)
from lendwright.evaluation.ranking import roc_auc
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.model.forest import (
    DEFAULT_MODEL,
    DEFAULT_FOREST_SETTINGS,
    DefaultModel,
    ForestSettings,
    train_model,
)
from lendwright.operators.frames import align_to_schema, create_small_dataframe
from lendwright.operators.splits import (
    get_training_rows,
    assign_holdout,
    get_validation_rows,
)
from lendwright.plans.feature_store import (
    LABELLED_FEATURES,
    build_new_applicant_features,
)
from lendwright.plans.scoring import SCORED_APPLICANTS, replace_score_tables
from lendwright.session import run_concurrently
from lendwright.sources.submission import write_submission
from lendwright.sources.tables import Tables, union_datasets
from lendwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VALIDATION_SUMMARY = "validation_summary"
VALIDATION_REPORT = "validation_report"
VALIDATION_CONFUSION = "validation_confusion"


def train_on_split(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> tuple[DefaultModel, DataFrame]:
    """Train on a stratified 80% of a stored feature table; return the model and the table with a ``held_out`` flag."""
    split_df = assign_holdout(features, seed=settings.seed)
    return train_model(get_training_rows(split_df), settings), split_df


def compute_validation_metrics(scored_df: DataFrame) -> Row:
    """Compute ``validation_auc`` and ``validation_recall`` (at a 0.5 threshold) on the holdout set."""
    validation_df = get_validation_rows(scored_df)
    auc_row, recall_row = run_concurrently(
        scored_df.sparkSession,
        lambda: roc_auc(validation_df).first(),
        default_recall(validation_df).first,
    )
    log.info(
        "Validation AUC %s, recall of defaults %s.", auc_row.auc, recall_row.recall
    )
    return Row(validation_auc=auc_row.auc, validation_recall=recall_row.recall)


def write_validation_reports(scored_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the summary, classification report and confusion matrix tables for the holdout set."""
    spark = warehouse.spark
    validation_df = get_validation_rows(scored_df)
    summary_schema = "validation_auc double, validation_recall double"
    run_concurrently(
        spark,
        lambda: warehouse.replace(
            VALIDATION_SUMMARY,
            create_small_dataframe(
                spark, [compute_validation_metrics(scored_df)], summary_schema
            ),
        ),
        lambda: warehouse.replace(
            VALIDATION_REPORT, classification_report(validation_df)
        ),
        lambda: warehouse.replace(
            VALIDATION_CONFUSION, confusion_matrix(validation_df)
        ),
    )


def train_and_submit(
    tables: Tables,
    warehouse: Warehouse,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    policy: RiskPolicy = BASE_POLICY,
    single_file: bool = False,
) -> DataFrame:
    """Train on the stored feature table and overwrite the model, validation tables, both score tables and submission.

    The model is not refitted after validation, so 80% of the labelled scores are in-sample. All applicants are
    scored once into ``scored_applicants``, which feeds the other outputs and is returned. Scores are stored in the
    same row as their features to avoid joining on an ID that may be duplicated or NULL.
    """
    spark = warehouse.spark
    features = warehouse.read(LABELLED_FEATURES)
    (model, split_df), new_features = run_concurrently(
        spark,
        lambda: train_on_split(features, settings),
        lambda: build_new_applicant_features(tables, warehouse),
    )
    all_features = union_datasets(
        split_df,
        align_to_schema(new_features, dict(features.dtypes)).withColumn(
            "held_out", lit(False)
        ),
    )
    scores = policy.apply(model.score(all_features))
    _, table_version = run_concurrently(
        spark,
        lambda: model.save(warehouse),
        lambda: warehouse.write(SCORED_APPLICANTS, scores),
    )
    warehouse.commit(
        SCORED_APPLICANTS,
        replace(table_version, notes={"model": warehouse.revision([DEFAULT_MODEL])}),
    )

    scored_df = warehouse.rows_of(table_version)
    new_scores = scored_df.filter(col("dataset") == "test")
    run_concurrently(
        spark,
        lambda: write_validation_reports(scored_df, warehouse),
        lambda: replace_score_tables(scored_df, warehouse),
        lambda: log.info(
            "Wrote the submission to %s.",
            write_submission(new_scores, warehouse, single_file),
        ),
    )
    return scored_df


def read_scored_portfolio(warehouse: Warehouse) -> DataFrame:
    """Read the labelled applicants with their features and scores from the latest training or rescoring run."""
    return (
        warehouse.read(SCORED_APPLICANTS)
        .filter(col("dataset") == "train")
        .drop("dataset")
    )
