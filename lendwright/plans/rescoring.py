"""Incremental rescoring: update the feature store, then refresh the score tables using the saved model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from lendwright.functions.aggregates import named
from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.functions.scalar import column
from lendwright.model.forest import DEFAULT_MODEL, DefaultModel
from lendwright.plans.feature_store import FEATURE_TABLES
from lendwright.plans.feature_updates import apply_increment
from lendwright.plans.scoring import SCORED_APPLICANTS, replace_score_tables
from lendwright.schemas import APPLICANT_ID, PD
from lendwright.scratch import Scratch
from lendwright.sources.tables import Tables
from lendwright.sources.warehouse import Warehouse

_ROW_KEY = ["dataset", APPLICANT_ID]


def rescore_increment(
    increment_id: str,
    increment: Tables,
    warehouse: Warehouse,
    policy: RiskPolicy = BASE_POLICY,
) -> DataFrame:
    """Apply an increment and refresh ``scored_applicants`` and both score tables without retraining.

    Only applicants whose model inputs have changed since they were last scored are rescored. The returned
    ``scored_applicants`` includes each applicant's ``merge_action`` and their previous ``pd_before`` and
    ``bucket_before``, which are NULL if they had no score. A replay, or a retry after a failure, gives the same rows.
    """
    model = DefaultModel.load(warehouse)
    features_df = apply_increment(increment_id, increment, warehouse)
    fingerprints = {
        "model": warehouse.revision([DEFAULT_MODEL]),
        "features": warehouse.revision(list(FEATURE_TABLES.values())),
        "policy": repr(policy),
    }
    previous_version = warehouse.current(SCORED_APPLICANTS)
    if previous_version.notes != fingerprints:
        inputs = _hash_model_inputs(model)
        previous_scores_df = _get_previous_scores(
            warehouse.rows_of(previous_version), inputs
        )
        is_unchanged = F.col("_scored_inputs").eqNullSafe(inputs) & lit(
            previous_version.notes.get("model") == fingerprints["model"]
        )
        with Scratch(warehouse.spark) as scratch:
            joined_df = scratch.store(
                features_df.join(previous_scores_df, _ROW_KEY, "left").withColumn(
                    "_unchanged", is_unchanged
                )
            )
            unchanged_df = joined_df.filter("_unchanged").withColumn(
                PD, F.col("pd_before")
            )
            combined_df = unchanged_df.unionByName(
                model.score(joined_df.filter("NOT _unchanged"))
            ).drop("_unchanged", "_scored_inputs")
            warehouse.replace(
                SCORED_APPLICANTS,
                policy.apply(combined_df.fillna(False, "held_out")),
                **fingerprints
            )
    scored_df = warehouse.read(SCORED_APPLICANTS)
    replace_score_tables(scored_df, warehouse)
    return scored_df


def _hash_model_inputs(model: DefaultModel) -> Column:
    # xxhash64 skips NULLs, so also hash a null indicator for each input.
    input_columns = [column(name) for name in model.encoding.inputs]
    return xxhash64(*input_columns, *(col.isNull() for col in input_columns))


def _get_previous_scores(scored_df: DataFrame, inputs: Column) -> DataFrame:
    """Deduplicate the previous scores by dataset and applicant id, keeping the row with the highest score."""
    score_fields = named(
        pd_before=F.col(PD), bucket_before=F.col("risk_bucket"), _scored_inputs=inputs
    )
    deduplicated_df = scored_df.groupBy(_ROW_KEY).agg(
        F.max(struct(*score_fields, "held_out")).alias("earlier")
    )
    return deduplicated_df.select(*_ROW_KEY, "earlier.*")
