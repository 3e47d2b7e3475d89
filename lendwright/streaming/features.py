"""Incrementally update features from streaming history rows, using the same aggregations as the batch build.

The loan-to-applicant mappings are treated as static. A mapping change reaches an applicant's features only after a
restart, when the next row for one of their loans arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendwright.features.bureau import bureau_balance_features, bureau_month_totals
from lendwright.features.installments import installment_features, payment_totals
from lendwright.features.pos import pos_loan_features, pos_totals
from lendwright.operators.frames import create_empty_like
from lendwright.operators.joins import KeyedTable, prune_lookup
from lendwright.operators.sizing import measured
from lendwright.schemas import APPLICANT_ID, BUREAU_LOAN_ID, LOAN_ID
from lendwright.session import map_concurrently
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming.sinks import start_aggregate_stream

POS_LOAN_FEATURES = "pos_loan_features"
INSTALLMENT_FEATURES = "installment_features"
BUREAU_BALANCE_FEATURES = "bureau_balance_features"


def track_pos_loans(
    monthly_snapshots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one feature row per point-of-sale or cash loan from a stream of monthly snapshots."""
    loan_features = pos_loan_features(pos_totals(monthly_snapshots))
    if not warehouse.exists(POS_LOAN_FEATURES):
        warehouse.replace(POS_LOAN_FEATURES, create_empty_like(loan_features))

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(POS_LOAN_FEATURES, batch_df, LOAN_ID)

    return start_aggregate_stream(
        loan_features, "update", upsert_batch, warehouse, POS_LOAN_FEATURES, interval
    )


def track_installment_features(
    payments: DataFrame,
    previous_applications: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row of repayment features per applicant in ``previous_applications`` from a stream of payments."""
    loan_totals = payment_totals(payments)
    return _track_applicant_features(
        loan_totals,
        previous_applications,
        LOAN_ID,
        installment_features,
        warehouse,
        INSTALLMENT_FEATURES,
        interval,
    )


def track_bureau_balance_features(
    monthly_reports: DataFrame,
    bureau_loans: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row of arrears features per applicant from a stream of monthly bureau reports."""
    loan_totals = bureau_month_totals(monthly_reports)
    table_name = BUREAU_BALANCE_FEATURES
    return _track_applicant_features(
        loan_totals,
        bureau_loans,
        BUREAU_LOAN_ID,
        bureau_balance_features,
        warehouse,
        table_name,
        interval,
    )


def _track_applicant_features(
    loan_totals: DataFrame,
    loans: DataFrame,
    loan_key: str,
    build_features: Callable[[DataFrame, DataFrame], DataFrame],
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Keep per-loan totals in streaming state and recompute features only for applicants whose loans changed.

    The loan mapping is partitioned by loan and by applicant at startup, so no micro-batch samples or shuffles it.
    """
    loan_owners = loans.select(loan_key, APPLICANT_ID)
    totals_table_name = f"{table_name}_loan_totals"
    if not warehouse.exists(table_name):
        warehouse.replace(
            table_name, build_features(create_empty_like(loan_totals), loan_owners)
        )
    by_loan, by_applicant = map_concurrently(
        warehouse.spark,
        lambda key: KeyedTable.of(loan_owners, key),
        (loan_key, APPLICANT_ID),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        changed_loans = warehouse.upsert(totals_table_name, batch_df, loan_key).select(
            loan_key
        )
        with (
            measured(
                by_loan.having(changed_loans).select(APPLICANT_ID).distinct()
            ) as affected_applicants,
            measured(by_applicant.having(affected_applicants)) as applicant_loans,
        ):
            current_totals = prune_lookup(
                warehouse.read(totals_table_name), applicant_loans, loan_key
            )
            warehouse.upsert(
                table_name,
                build_features(current_totals, applicant_loans),
                APPLICANT_ID,
            )

    return start_aggregate_stream(
        loan_totals, "update", upsert_batch, warehouse, table_name, interval
    )
