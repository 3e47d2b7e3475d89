"""Stratified validation splits, folds and class weights.

Each applicant gets a pseudo-random hash of the seed and their id. Computing hash thresholds for each class turns
the split into a plain column expression that gives exact sizes, is independent of row order and partitioning, and
never shuffles the table. Rows with the same id have the same hash, so they end up in the same split.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from lendwright.functions.scalar import bucketize, quoted
from lendwright.operators.selection import find_values_at_ranks
from lendwright.schemas import APPLICANT_ID, LABEL

SEED = 42
VALIDATION_FRACTION = Fraction(1, 5)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a known outcome: a target of 0 or 1."""
    return df.filter(col(LABEL).isin(0, 1))


def assign_holdout(
    df: DataFrame, fraction: Fraction = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``held_out`` flag that is true for a stratified ``fraction`` of the labelled rows, rounded up."""

    def get_threshold_ranks(class_counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            label: [quota] if quota else []
            for label, quota in allocate_class_quotas(class_counts, fraction).items()
        }

    row_hash = _sampling_hash(df, seed)
    held_out = lit(False)
    for label, thresholds in find_values_at_ranks(
        _select_hashes_by_class(df, row_hash), get_threshold_ranks
    ).items():
        if thresholds:
            held_out = when(col(LABEL) == label, row_hash <= thresholds[0]).otherwise(
                held_out
            )
    return df.withColumn("held_out", held_out)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of an :func:`assign_holdout` split."""
    return filter_labelled(split_df).filter(~col("held_out"))


def get_validation_rows(split_df: DataFrame) -> DataFrame:
    """Return the validation rows of an :func:`assign_holdout` split."""
    return split_df.filter("held_out")


def allocate_class_quotas(
    class_counts: dict[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate validation rows to classes by the largest remainder method; ties go to the smaller label."""
    total_count = sum(class_counts.values())
    holdout_count = math.ceil(total_count * fraction)
    quotas = {
        label: holdout_count * count // total_count
        for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts,
        key=lambda label: (-(holdout_count * class_counts[label] % total_count), label),
    )
    for label in labels_by_remainder[: holdout_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Return the labelled rows with a 1-based ``fold`` column. Within a class, fold sizes differ by at most one."""

    def get_fold_start_ranks(class_counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            label: [count * fold // num_folds + 1 for fold in range(1, num_folds)]
            for label, count in class_counts.items()
        }

    row_hash, fold = _sampling_hash(df, seed), lit(None).cast("bigint")
    for label, thresholds in find_values_at_ranks(
        _select_hashes_by_class(df, row_hash), get_fold_start_ranks
    ).items():
        fold = when(col(LABEL) == label, bucketize(row_hash, thresholds) + 1).otherwise(
            fold
        )
    return filter_labelled(df).withColumn("fold", fold)


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class (0 or 1) present in the data."""
    return dict(filter_labelled(df).groupBy(LABEL).count().collect())


def balanced_class_weight(class_counts: dict[int, int]) -> Column:
    """Return row weights that give every class the same total weight and sum to the row count."""
    weight = lit(None).cast("double")
    for label, count in class_counts.items():
        weight = when(
            col(LABEL) == label,
            sum(class_counts.values()) / (len(class_counts) * count),
        ).otherwise(weight)
    return weight


def _sampling_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded 53-bit hash, which a double represents exactly. Rows with a NULL id fall back to a content hash.

    The fallback makes every later scan of the split read all columns, so it is added only if a labelled row needs it.
    """
    row_hash = xxhash64(lit(seed), APPLICANT_ID)
    is_id_null = col(APPLICANT_ID).isNull()
    if filter_labelled(df).filter(is_id_null).count():
        row_hash = when(
            is_id_null, xxhash64(lit(seed), *map(quoted, df.columns))
        ).otherwise(row_hash)
    return shiftrightunsigned(row_hash, 11).cast("double")


def _select_hashes_by_class(df: DataFrame, row_hash: Column) -> DataFrame:
    return filter_labelled(df).select(
        col(LABEL).alias("group"), row_hash.alias("value")
    )
