"""The feature table: one row per application, with its source columns and all 53 features.

Labelled and new applicants share the same code path to prevent training-serving skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from lendwright.features.application import application_features
from lendwright.features.bureau import bureau_loan_aggregates, bureau_month_aggregates
from lendwright.features.cards import card_aggregates, mean_card_payment
from lendwright.features.history import (
    BUREAU_TABLE_GROUP,
    LENDER_TABLE_GROUP,
    LoanHistory,
    summarise_history,
)
from lendwright.features.installments import installment_aggregates
from lendwright.features.pos import pos_aggregates
from lendwright.features.previous import previous_application_aggregates
from lendwright.functions.aggregates import named
from lendwright.functions.scalar import safe_ratio
from lendwright.operators.joins import join_lookups
from lendwright.schemas import APPLICANT_ID
from lendwright.sources.tables import Tables, read_all_applications


def build_history_features(history: LoanHistory) -> list[DataFrame]:
    """Build the 46 history features as two per-applicant DataFrames: bureau history, then this lender's history.

    Each loan table is read, joined and aggregated once for all features derived from it.
    """
    bureau_aggs = [*bureau_loan_aggregates(), *bureau_month_aggregates()]
    lender_aggs = [
        *previous_application_aggregates(),
        *installment_aggregates(),
        *pos_aggregates(),
        *card_aggregates(),
    ]
    return [
        BUREAU_TABLE_GROUP.per_applicant(history, bureau_aggs),
        LENDER_TABLE_GROUP.per_applicant(history, lender_aggs),
    ]


def feature_table(
    applications: DataFrame, feature_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Add application features to a batch or streaming DataFrame and join ``feature_dfs`` on applicant ID.

    If an applicant has no history of a given type, all features of that type are NULL, including counts.
    """
    return join_lookups(
        application_features(applications), feature_dfs, APPLICANT_ID, unique=True
    )


def build_features_from_staging(tables: Tables, application_table: str) -> DataFrame:
    """Build the feature table for ``application_table`` from the staged history in a single query plan."""
    return feature_table(
        tables.read(application_table),
        build_history_features(summarise_history(tables)),
    )


def build_combined_feature_table(tables: Tables) -> DataFrame:
    """Build one feature table for labelled and new applicants, distinguished by the ``dataset`` column."""
    return feature_table(
        read_all_applications(tables), build_history_features(summarise_history(tables))
    )


def reporting_features(history: LoanHistory) -> DataFrame:
    """Compute four reporting metrics per applicant with a previous application. These are not model inputs."""
    agg_exprs = named(
        on_time_payment_ratio=avg(safe_ratio("inst_on_time", "inst_records")),
        pos_status_ratio=avg(col("pos_active_any").cast("bigint")),
        cc_balance_to_limit_ratio=safe_ratio(F.sum("cc_balance"), F.sum("cc_limit")),
        cc_avg_payment=avg(mean_card_payment()),
    )
    return LENDER_TABLE_GROUP.per_applicant(history, agg_exprs)
