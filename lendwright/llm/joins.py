"""Joins for corpus operators: salted joins to group aggregates, and Bloom-filtered sparse joins to wide tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, getbit, lit, sequence, xxhash64

from lendwright.llm.bloom import BloomFilter, Store
from lendwright.llm.columns import single_bit_mask, unique_column_name

_NUM_SALTS = 64


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. The grouping keys must not be NULL.

    A window function would process an entire group in one task. Instead, groups are aggregated map-side first, with a
    bitmask recording which of 64 salts they use. Aggregates are replicated only to those salts, so small groups cost no
    more than a plain join and skewed groups are distributed by ``salt_by``. Adaptive execution can split them further.
    """
    salted = _add_salt(rows, salt_by)
    return _join_salted_groups(
        salted, _aggregate_salted_groups(salted, keys, aggregates), keys
    )


def filter_by_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: Column,
    materialize: Store,
    **aggregates: Column
) -> DataFrame:
    """Apply ``with_group_totals`` to the few groups that satisfy ``having``, pruning other rows before the join."""
    salted = _add_salt(rows, salt_by)
    key_hash = xxhash64(*keys)
    groups = materialize(
        _aggregate_salted_groups(salted, keys, aggregates).filter(having)
    )
    return _join_salted_groups(
        BloomFilter.of(groups, key_hash).passing(salted, key_hash), groups, keys
    )


def join_sparse(
    rows: DataFrame, join_key: Column, right: DataFrame, how: str = "left", by: str = ""
) -> DataFrame:
    """Run an inner, left or left anti join, using a Bloom filter to shuffle only the rows that may match.

    ``right`` must be materialised. Its first column must be unique and match ``join_key`` in type, and is not returned.
    For a struct key, ``by`` can name a single field to use for the Bloom filter. The filtering scan then avoids
    computing expensive fields, such as a digest, for the rows it prunes.
    """
    right_key = unique_column_name(rows, "partner_key")
    right = right.toDF(right_key, *right.columns[1:])
    right_hash, left_hash = (
        xxhash64(key[by] if by else key) for key in (col(right_key), join_key)
    )
    candidates, unmatched = BloomFilter.of(right, right_hash).split(rows, left_hash)
    joined = candidates.join(right, join_key == col(right_key), how).drop(right_key)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("salt", F.hash(salt_by).bitwiseAND(_NUM_SALTS - 1))


def _aggregate_salted_groups(
    salted: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return salted.groupBy(*keys).agg(
        bit_or(single_bit_mask(col("salt"))).alias("salts"), *agg_exprs
    )


def _join_salted_groups(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    return salted.join(
        groups.withColumn("salt", explode(salts)).drop("salts"), [*keys, "salt"]
    ).drop("salt")
