"""Connect the streaming jobs to a Parquet folder that receives new files for their source tables."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from lendwright import schemas
from lendwright.sources.archive import Archive
from lendwright.sources.scorecard import scorecard_scores
from lendwright.sources.tables import ParquetFolder
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming import features, scoring, staging

_PAYMENT_FILE = "installments_payments.csv"
STAGED_PAYMENTS = staging.get_stream_table_name(_PAYMENT_FILE)


def _start_payment_staging_stream(
    folder: ParquetFolder, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    archive = Archive(
        folder.read(schemas.ARCHIVED_FILES), folder.stream(schemas.ARCHIVED_LINES)
    )
    return staging.stage_lines(archive, _PAYMENT_FILE, warehouse, interval)


def _start_installment_features_stream(
    folder: ParquetFolder, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    payments = folder.stream(schemas.PAYMENTS)
    previous_applications = folder.read(schemas.PREVIOUS_APPLICATIONS)
    return features.track_installment_features(
        payments, previous_applications, warehouse, interval
    )


def _start_bureau_balance_stream(
    folder: ParquetFolder, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    monthly_reports = folder.stream(schemas.BUREAU_MONTHS)
    bureau_loans = folder.read(schemas.BUREAU_LOANS)
    return features.track_bureau_balance_features(
        monthly_reports, bureau_loans, warehouse, interval
    )


def _start_pos_loans_stream(
    folder: ParquetFolder, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    return features.track_pos_loans(
        folder.stream(schemas.POS_MONTHS), warehouse, interval
    )


def _start_application_scoring_stream(
    folder: ParquetFolder, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    return scoring.score_applications(
        folder.stream(schemas.NEW_APPLICATIONS), warehouse, interval=interval
    )


def _start_scorecard_stream(
    folder: ParquetFolder, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    scorecard = folder.stream(schemas.SCORECARD)
    applications = folder.read(schemas.LABELLED_APPLICATIONS)
    return scoring.track_risk_bucket_totals(
        scorecard_scores(scorecard), applications, warehouse, interval=interval
    )


# Maps each target warehouse table to the function that starts its stream.
FEEDS: dict[str, Callable[[ParquetFolder, Warehouse, str | None], StreamingQuery]] = {
    STAGED_PAYMENTS: _start_payment_staging_stream,
    features.INSTALLMENT_FEATURES: _start_installment_features_stream,
    features.BUREAU_BALANCE_FEATURES: _start_bureau_balance_stream,
    features.POS_LOAN_FEATURES: _start_pos_loans_stream,
    scoring.STREAMED_SCORES: _start_application_scoring_stream,
    scoring.RISK_BUCKET_TOTALS: _start_scorecard_stream,
}
