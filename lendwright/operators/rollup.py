"""Two-stage aggregation of history rows: first by loan, then by applicant.

Per-loan totals hold only sums, counts and maxima, so partial aggregates from separate batches can be merged.
This lets incremental and streaming jobs produce the same features as a full build.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendwright.operators.joins import join_lookups
from lendwright.schemas import APPLICANT_ID


def aggregate_by_key(
    df: DataFrame, key: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate to one row per key, excluding rows with a NULL key because they cannot be attributed."""
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*aggregates)


def merge_totals(totals: DataFrame, key: str) -> DataFrame:
    """Merge partial aggregates per key: take the max of columns ending in ``_max`` or ``_any`` and sum the rest."""
    agg_funcs = {
        name: F.max if name.endswith(("_max", "_any")) else F.sum
        for name in totals.columns
        if name != key
    }
    return totals.groupBy(key).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def aggregate_by_applicant(
    loans: DataFrame,
    key: str,
    loan_totals: Sequence[DataFrame],
    aggregates: Sequence[Column],
    how: str = "left",
) -> DataFrame:
    """Join the per-loan totals to ``loans`` and aggregate by applicant.

    Duplicate loans are not removed, and totals with no matching loan are dropped. With ``how="inner"``, only
    applicants who have a loan with totals are returned.
    """
    applicant_loans = loans.filter(col(APPLICANT_ID).isNotNull())
    return (
        join_lookups(applicant_loans, loan_totals, key, how)
        .groupBy(APPLICANT_ID)
        .agg(*aggregates)
    )
