"""Second pipeline stage: the feature store shared by training, scoring, streaming and incremental updates.

It has three layers. Loan totals aggregate the history per loan and are stored in segments. History features aggregate
those for each applicant with a history. The two feature tables join them to the labelled and the new applications.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendwright.features.history import HISTORY_TABLES, LoanHistory, summarise_history
from lendwright.features.master import (
    feature_table,
    build_features_from_staging,
    build_history_features,
)
from lendwright.operators.frames import align_to_schema, union_all
from lendwright.schemas import LABELLED_APPLICATIONS, NEW_APPLICATIONS
from lendwright.session import map_concurrently, run_concurrently
from lendwright.sources.tables import Tables, read_or_empty, union_datasets
from lendwright.sources.warehouse import Version, Warehouse

LOAN_TOTALS = "loan_totals"
HISTORY_FEATURE_TABLES = ("history_at_other_lenders", "history_at_this_lender")
LABELLED_FEATURES = "features_master_train"
NEW_FEATURES = "features_master_test"
FEATURE_TABLES = {"train": LABELLED_FEATURES, "test": NEW_FEATURES}

# Maps each history table to the version that stores its rows for one segment.
Segment = dict[str, dict]


def build_feature_table(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Rebuild the feature store from the full history and return the stored feature table of labelled applicants.

    Nothing is committed until all tables are written. The full history includes all earlier increments, so they
    remain marked as applied.
    """
    # Fingerprint the sources first, so a table that changes during the build marks the store stale rather than current.
    fingerprints = _get_source_fingerprints(tables)
    labelled_df, new_df, segment = run_concurrently(
        tables.spark,
        lambda: tables.read(LABELLED_APPLICATIONS),
        lambda: read_or_empty(tables, NEW_APPLICATIONS),
        lambda: write_segment(summarise_history(tables), warehouse),
    )
    versions = write_history_features(read_segments([segment], warehouse), warehouse)
    history_dfs = [warehouse.rows_of(version) for version in versions.values()]
    versions[LABELLED_FEATURES], versions[NEW_FEATURES] = run_concurrently(
        tables.spark,
        lambda: warehouse.write(
            LABELLED_FEATURES, feature_table(labelled_df, history_dfs)
        ),
        lambda: warehouse.write(
            NEW_FEATURES, feature_table(new_df, history_dfs), **fingerprints
        ),
    )
    metadata = {
        "segments": [segment],
        "increments": warehouse.notes(LOAN_TOTALS).get("increments", []),
        **fingerprints,
    }
    warehouse.commit_all(versions | {LOAN_TOTALS: Version(LOAN_TOTALS, notes=metadata)})
    return warehouse.read(LABELLED_FEATURES)


def build_new_applicant_features(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Refresh the new applicants' feature table from ``tables`` and return the stored result.

    Stored features, including any increments, are reused only if their source fingerprints match ``tables``.
    Otherwise the applications, or both the applications and the history, are read again.
    """
    fingerprints = _get_source_fingerprints(tables)
    if fingerprints["history"] is None or fingerprints["history"] != warehouse.notes(
        LOAN_TOTALS
    ).get("history"):
        return warehouse.replace(
            NEW_FEATURES, build_features_from_staging(tables, NEW_APPLICATIONS)
        )
    if fingerprints.items() <= warehouse.notes(NEW_FEATURES).items():
        return warehouse.read(NEW_FEATURES)
    features_df = feature_table(
        tables.read(NEW_APPLICATIONS), read_history_features(warehouse)
    )
    return warehouse.replace(NEW_FEATURES, features_df, **fingerprints)


def read_history_features(warehouse: Warehouse) -> list[DataFrame]:
    return [warehouse.read(name) for name in HISTORY_FEATURE_TABLES]


def read_stored_features(warehouse: Warehouse) -> DataFrame:
    """Union both feature tables using the labelled table's schema, with a ``dataset`` column identifying the source."""
    labelled_df = warehouse.read(LABELLED_FEATURES)
    return union_datasets(
        labelled_df,
        align_to_schema(warehouse.read(NEW_FEATURES), dict(labelled_df.dtypes)),
    )


def write_history_features(
    history: LoanHistory, warehouse: Warehouse
) -> dict[str, Version]:
    """Write the history features of the applicants in ``history`` without committing them."""
    history_dfs = dict(zip(HISTORY_FEATURE_TABLES, build_history_features(history)))
    return dict(
        zip(
            history_dfs,
            map_concurrently(
                warehouse.spark,
                lambda name: warehouse.write(name, history_dfs[name]),
                history_dfs,
            ),
        )
    )


def write_segment(history: LoanHistory, warehouse: Warehouse) -> Segment:
    def write_table(name: str) -> dict:
        return dataclasses.asdict(
            warehouse.write(f"{LOAN_TOTALS}/{name}", history[name])
        )

    return dict(zip(history, map_concurrently(warehouse.spark, write_table, history)))


def read_segments(segments: Sequence[Segment], warehouse: Warehouse) -> LoanHistory:
    """Union the segments without merging, so a loan has one row of totals for each segment it appears in."""
    versions_by_table = {
        name: [Version(**segment[name]) for segment in segments]
        for name in HISTORY_TABLES
    }
    return {
        name: union_all(map(warehouse.rows_of, versions))
        for name, versions in versions_by_table.items()
    }


def _get_source_fingerprints(tables: Tables) -> dict[str, str | None]:
    history_revision, applications_revision = map_concurrently(
        tables.spark, tables.revision, (HISTORY_TABLES, [NEW_APPLICATIONS])
    )
    return {"history": history_revision, "applications": applications_revision}
