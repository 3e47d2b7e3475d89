"""Score streaming applications and update portfolio totals from streaming scores.

The static side of each join is bucketed by applicant at startup, so a micro-batch shuffles only its own rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendwright.features.master import feature_table
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.model.forest import DefaultModel
from lendwright.operators.frames import create_empty_like
from lendwright.operators.joins import bucket_by_keys
from lendwright.plans.feature_store import read_history_features
from lendwright.portfolio.reports import risk_bucket_totals
from lendwright.schemas import APPLICANT_ID, EXPOSURE, PD
from lendwright.sources.scorecard import with_scores
from lendwright.sources.warehouse import Version, Warehouse
from lendwright.streaming.sinks import (
    get_append_folder,
    start_aggregate_stream,
    start_append_stream,
)

STREAMED_SCORES = "scores_streamed"
RISK_BUCKET_TOTALS = "risk_bucket_totals"


def score_applications(
    applications: DataFrame,
    warehouse: Warehouse,
    policy: RiskPolicy = BASE_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a score for each streamed application, using the model and history features as of stream startup."""
    history_features = [
        bucket_by_keys(df, APPLICANT_ID) for df in read_history_features(warehouse)
    ]
    features = feature_table(applications, history_features)
    scores = policy.apply(
        DefaultModel.load(warehouse).score(features).select(APPLICANT_ID, EXPOSURE, PD)
    )
    if not warehouse.exists(STREAMED_SCORES):
        warehouse.commit(
            STREAMED_SCORES,
            Version(get_append_folder(STREAMED_SCORES), scores.schema.jsonValue()),
        )
    return start_append_stream(scores, warehouse, STREAMED_SCORES, interval)


def track_risk_bucket_totals(
    scores: DataFrame,
    applications: DataFrame,
    warehouse: Warehouse,
    policy: RiskPolicy = BASE_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row of totals per branch and risk bucket. Assumes the stream has one score per applicant."""
    exposures = bucket_by_keys(
        applications.select(APPLICANT_ID, "branch", EXPOSURE), APPLICANT_ID
    )
    totals = risk_bucket_totals(with_scores(exposures, scores), policy)

    def overwrite_totals(batch_df: DataFrame) -> None:
        warehouse.replace(RISK_BUCKET_TOTALS, batch_df)

    if not warehouse.exists(RISK_BUCKET_TOTALS):
        overwrite_totals(create_empty_like(totals))
    return start_aggregate_stream(
        totals, "complete", overwrite_totals, warehouse, RISK_BUCKET_TOTALS, interval
    )
