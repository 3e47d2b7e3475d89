"""Batch scoring with a previously trained model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.model.forest import DEFAULT_MODEL, DefaultModel
from lendwright.plans.feature_store import build_new_applicant_features
from lendwright.schemas import APPLICANT_ID, PD
from lendwright.session import map_concurrently, run_concurrently
from lendwright.sources.tables import Tables, union_datasets
from lendwright.sources.warehouse import Version, Warehouse

LABELLED_SCORES = "scores_train"
NEW_SCORES = "scores_test"
SCORE_TABLES = {"train": LABELLED_SCORES, "test": NEW_SCORES}
SCORED_APPLICANTS = "scored_applicants"
RISK_COLUMNS = [PD, "risk_bucket", "expected_loss"]
SCORE_COLUMNS = [APPLICANT_ID, *RISK_COLUMNS]


def build_score_table(
    model: DefaultModel, features_df: DataFrame, policy: RiskPolicy = BASE_POLICY
) -> DataFrame:
    """Return each applicant's probability of default, risk bucket and expected loss."""
    return policy.apply(model.score(features_df)).select(SCORE_COLUMNS)


def replace_score_tables(scored_df: DataFrame, warehouse: Warehouse) -> None:
    """Split the scores by dataset and overwrite both score tables. Neither is committed until both are written."""

    def write_scores(dataset: str) -> Version:
        return warehouse.write(
            SCORE_TABLES[dataset],
            scored_df.filter(col("dataset") == dataset).select(SCORE_COLUMNS),
        )

    warehouse.commit_all(
        dict(
            zip(
                SCORE_TABLES.values(),
                map_concurrently(warehouse.spark, write_scores, SCORE_TABLES),
            )
        )
    )


def read_stored_scores(warehouse: Warehouse) -> DataFrame:
    """Union both score tables, with a ``dataset`` column identifying the source."""
    return union_datasets(warehouse.read(LABELLED_SCORES), warehouse.read(NEW_SCORES))


def score_new_applicants(
    tables: Tables,
    warehouse: Warehouse,
    policy: RiskPolicy = BASE_POLICY,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Refresh the new applicants' features and scores. Requires only the saved model and the staging tables.

    Models other than the default write to ``scores_test_<model name>`` instead, including their cutoff and decisions.
    """
    model, features_df = run_concurrently(
        warehouse.spark,
        lambda: DefaultModel.load(warehouse, model_name),
        lambda: build_new_applicant_features(tables, warehouse),
    )
    scores_df = build_score_table(model, features_df, policy)
    if model_name == DEFAULT_MODEL:
        return warehouse.replace(NEW_SCORES, scores_df)
    return warehouse.replace(f"{NEW_SCORES}_{model_name}", model.decide(scores_df))
