"""Incremental feature store updates that produce the same result as a full rebuild.

An increment appends a segment of loan totals and recomputes features only for the affected applicants, using the
totals of their loans. Previously processed payment and monthly rows are never re-read, and only changed rows are
written. Those rows hold current values rather than deltas, and the list of applied increments is committed last.
Updates are therefore idempotent: an interrupted run can be retried, and an already applied increment is skipped.
"""

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, bool_or, col, collect_set, lit, when

from lendwright.features.application import application_features
from lendwright.features.history import (
    LOAN_TABLE_GROUPS,
    LoanTableGroup,
    LoanHistory,
    summarise_history,
)
from lendwright.operators.frames import align_to_schema, upsert_rows, union_all
from lendwright.operators.joins import join_lookups, join_stored_lookup
from lendwright.operators.rollup import merge_totals
from lendwright.operators.sizing import broadcast_if_small
from lendwright.plans import feature_store
from lendwright.plans.feature_store import (
    FEATURE_TABLES,
    LOAN_TOTALS,
    read_segments,
    write_segment,
)
from lendwright.schemas import APPLICANT_ID, LABELLED_APPLICATIONS, NEW_APPLICATIONS
from lendwright.scratch import Scratch
from lendwright.session import map_concurrently
from lendwright.sources.tables import Tables, read_or_empty
from lendwright.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

MAX_SEGMENTS = 8

_APPLICATION_TABLES = {"train": LABELLED_APPLICATIONS, "test": NEW_APPLICATIONS}


def apply_increment(
    increment_id: str, increment: Tables, warehouse: Warehouse
) -> DataFrame:
    """Merge new history rows and applications into the feature store, unless the increment was already applied.

    Tables missing from the increment are treated as empty. Returns :func:`read_features_with_merge_actions`.
    """
    metadata = warehouse.current(LOAN_TOTALS).notes
    if increment_id in metadata["increments"]:
        log.info("Increment %s has been applied before.", increment_id)
        return read_features_with_merge_actions(warehouse)
    applications = {
        dataset: read_or_empty(increment, name)
        for dataset, name in _APPLICATION_TABLES.items()
    }
    segments = [
        *metadata["segments"],
        write_segment(summarise_history(increment), warehouse),
    ]
    history = read_segments(segments, warehouse)

    with Scratch(warehouse.spark) as scratch:
        owners = _find_changed_loan_owners(
            read_segments(segments[-1:], warehouse), history, scratch
        )
        affected_version = warehouse.write(
            f"{LOAN_TOTALS}/touched", _find_affected_applicants(owners, applications)
        )
        applicants = warehouse.rows_of(affected_version).select(APPLICANT_ID)
        changes = feature_store.write_history_features(
            _get_applicant_history(applicants, history, scratch), warehouse
        )
    blocks = [warehouse.rows_of(version) for version in changes.values()]

    def write_changed_rows(dataset: str) -> tuple[str, Version]:
        name = FEATURE_TABLES[dataset]
        rows = _build_upsert_rows(
            warehouse.read(name), applicants, applications[dataset], blocks
        )
        return name, warehouse.write(name, rows, increment=increment_id)

    # Skip tables already committed by an interrupted run, or their rows with a null id would be duplicated.
    pending = [
        split
        for split, name in FEATURE_TABLES.items()
        if warehouse.notes(name).get("increment") != increment_id
    ]
    changes.update(map_concurrently(warehouse.spark, write_changed_rows, pending))
    if len(segments) > MAX_SEGMENTS:
        segments = [write_segment(_merge_segment_totals(history), warehouse)]
    applied_ids = [*metadata["increments"], increment_id]
    metadata |= {
        "segments": segments,
        "increments": applied_ids,
        "touched": dataclasses.asdict(affected_version),
    }
    versions = {
        name: warehouse.with_upsert(name, version, APPLICANT_ID)
        for name, version in changes.items()
    }
    warehouse.commit_all(versions | {LOAN_TOTALS: Version(LOAN_TOTALS, notes=metadata)})
    return read_features_with_merge_actions(warehouse)


def read_features_with_merge_actions(warehouse: Warehouse) -> DataFrame:
    """Read both feature tables, adding the latest increment's effect on each row as ``merge_action``.

    The action is 'inserted' for the increment's applications, 'updated' for applicants with new history rows,
    and 'kept' for all other rows, including those with a null id. After a full build, every row is 'inserted'.
    """
    features = feature_store.read_stored_features(warehouse)
    affected = warehouse.notes(LOAN_TOTALS).get("touched")
    if affected is None:
        return features.withColumn("merge_action", lit("inserted"))
    is_inserted = array_contains("_applied_to", col("dataset"))
    action = (
        when(is_inserted, "inserted")
        .when(col("_has_new_history"), "updated")
        .otherwise("kept")
    )
    joined = join_stored_lookup(
        features, warehouse.rows_of(Version(**affected)), APPLICANT_ID
    )
    return joined.withColumn("merge_action", action).drop(
        "_applied_to", "_has_new_history"
    )


def _find_changed_loan_owners(
    new_history: LoanHistory, history: LoanHistory, scratch: Scratch
) -> DataFrame:
    """Return the ids of applicants with a new loan or new detail rows for any of their loans."""

    def find_group_owners(group: LoanTableGroup) -> DataFrame:
        keys = scratch.store(
            union_all(
                new_history[name].select(group.key) for name in group.details
            ).distinct()
        )
        changed = join_stored_lookup(
            history[group.loans].select(group.key, APPLICANT_ID),
            keys,
            group.key,
            "left_semi",
        )
        return changed.select(APPLICANT_ID).union(
            new_history[group.loans].select(APPLICANT_ID)
        )

    return union_all(
        map_concurrently(scratch.spark, find_group_owners, LOAN_TABLE_GROUPS)
    )


def _find_affected_applicants(
    owners: DataFrame, applications: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per affected applicant, with the datasets of their new applications and a new-history flag."""
    applicants = union_all(
        df.select(APPLICANT_ID, lit(split).alias("why"))
        for split, df in applications.items()
    )
    reasons = applicants.unionByName(owners, allowMissingColumns=True)
    agg_exprs = collect_set("why").alias("_applied_to"), bool_or(
        col("why").isNull()
    ).alias("_has_new_history")
    return reasons.groupBy(APPLICANT_ID).agg(*agg_exprs)


def _get_applicant_history(
    applicants: DataFrame, history: LoanHistory, scratch: Scratch
) -> LoanHistory:
    """Return the given applicants' loans and the totals for those loans, merged across segments."""

    def filter_group(group: LoanTableGroup) -> LoanHistory:
        loans = scratch.store(
            join_stored_lookup(
                history[group.loans], applicants, APPLICANT_ID, "left_semi"
            )
        )
        keys = broadcast_if_small(loans.select(group.key).distinct())
        return {
            group.loans: loans,
            **{
                name: history[name].join(keys, group.key, "left_semi")
                for name in group.details
            },
        }

    group_histories = map_concurrently(scratch.spark, filter_group, LOAN_TABLE_GROUPS)
    return _merge_segment_totals(
        {name: df for tables in group_histories for name, df in tables.items()}
    )


def _merge_segment_totals(loans: LoanHistory) -> LoanHistory:
    return loans | {
        name: merge_totals(loans[name], group.key)
        for group in LOAN_TABLE_GROUPS
        for name in group.details
    }


def _build_upsert_rows(
    table: DataFrame,
    applicants: DataFrame,
    applications: DataFrame,
    blocks: list[DataFrame],
) -> DataFrame:
    """Upsert new applications into the given applicants' existing rows and join the recomputed history features."""
    history_columns = [
        name for block in blocks for name in block.columns if name != APPLICANT_ID
    ]
    current = join_stored_lookup(
        table.drop(*history_columns), applicants, APPLICANT_ID, "left_semi"
    )
    rows = upsert_rows(
        current,
        align_to_schema(application_features(applications), dict(current.dtypes)),
        APPLICANT_ID,
    )
    return align_to_schema(
        join_lookups(rows, blocks, APPLICANT_ID, unique=True), dict(table.dtypes)
    )
