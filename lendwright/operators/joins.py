"""Skew-resistant equi-joins that salt hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not the case
once a side has been aggregated by the join key. These joins therefore salt explicitly. Sampling finds the keys,
including NULL, that would overload a shuffle partition. Their rows are distributed across several salts, and the
matching rows on the other side are replicated for each salt. Other keys and small tables are not salted. Sampling
only affects partitioning and never changes the result.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from lendwright.functions.scalar import quoted
from lendwright.operators.frames import create_small_dataframe
from lendwright.operators.sizing import is_small
from lendwright.scratch import new_scratch_path
from lendwright.sources.files import SharedPath

SAMPLED_SHARE = 0.01
_MIN_SAMPLED_ROWS = 30
_MIN_SAMPLED_PAIRS = 9
_SLOTS_PER_PARTITION = 4


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that exceed a quarter of a shuffle partition with their salt counts (``_salts``), or None.

    There cannot be more than four such keys per shuffle partition, so they are safe to collect and broadcast.
    """
    if df.isStreaming or is_small(df):
        return None
    key_counts = (
        df.select(key)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(key)
        .agg(count("*").alias("work"))
    )
    return _build_salt_table(
        df,
        key,
        [(row[key], num_salts) for row, num_salts in _compute_salt_counts(key_counts)],
    )


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate matching rows whose key exceeds a quarter of a shuffle partition.

    Unlike ``find_hot_keys``, this also samples small tables, since a few megabytes can hold millions of narrow rows.
    """
    key_counts = (
        df.select(key)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(key)
        .agg(count("*").alias("work"))
    )
    hot_keys = {row[key] for row, _ in _compute_salt_counts(key_counts)}
    return (
        when(isnull(key), None in hot_keys).otherwise(col(key).isin(hot_keys - {None}))
        if hot_keys
        else lit(False)
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame | None, DataFrame | None]:
    """Find the hot keys on both sides of a join, based on each key's input rows and estimated output rows.

    A key's salts are divided between the two sides to minimize row replication.
    """
    if is_small(left) and is_small(right):
        return None, None
    left_sample, right_sample = (
        df.select(key, lit(side).alias("side")).sample(SAMPLED_SHARE, seed=side)
        for side, df in enumerate((left, right))
    )
    side_counts = (
        count_if(col("side") == side).alias(name)
        for side, name in enumerate(("lefts", "rights"))
    )
    pair_count = col("lefts").cast("double") * col("rights")
    cost = (
        col("lefts")
        + col("rights")
        + when(pair_count >= _MIN_SAMPLED_PAIRS, pair_count / SAMPLED_SHARE).otherwise(
            0
        )
    )
    left_salt_counts, right_salt_counts = [], []
    for row, num_salts in _compute_salt_counts(
        left_sample.union(right_sample)
        .groupBy(key)
        .agg(*side_counts)
        .withColumn("work", cost)
    ):
        num_left_salts = min(
            math.ceil(math.sqrt(num_salts * (row.lefts + 1) / (row.rights + 1))),
            num_salts,
        )
        left_salt_counts.append((row[key], num_left_salts))
        right_salt_counts.append(
            (row[key], math.ceil(num_salts / num_left_salts) if row.rights else 1)
        )
    return _build_salt_table(left, key, left_salt_counts), _build_salt_table(
        right, key, right_salt_counts
    )


def join_lookups(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    how: str = "left",
    unique: bool = False,
) -> DataFrame:
    """Join lookup tables with at most one row per key to ``df``, shuffling ``df`` only once.

    The columns of ``df`` come first, in their original order. If ``unique`` is set, the key is assumed to be unique
    in ``df`` too, so hot key sampling is skipped.
    """
    joined_df, join_keys = df, [key]
    hot_keys = None if unique else find_hot_keys(df, key)
    if hot_keys is not None:
        joined_df = _assign_salts(df, hot_keys, key, "_salt")
        join_keys = [key, "_salt"]
        lookups = [
            _replicate_across_salts(lookup, hot_keys, key, "_salt")
            for lookup in lookups
        ]
    for lookup in lookups:
        joined_df = joined_df.join(lookup, join_keys, how)
    return _select_left_columns_first(df, joined_df)


def join_stored_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join one stored table like ``join_lookups``, broadcasting it if small to avoid sampling or shuffling ``df``."""
    if not is_small(lookup):
        return join_lookups(df, [lookup], key, how)
    return _select_left_columns_first(df, df.join(broadcast(lookup), key, how))


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join where either side may have duplicate or hot keys."""
    right = right.filter(col(key).isNotNull())
    (left_hot_keys, right_hot_keys), join_keys = find_hot_join_keys(left, right, key), [
        key
    ]
    if left_hot_keys is not None:
        left = _assign_salts(left, left_hot_keys, key, "_left_salt")
        right = _replicate_across_salts(right, left_hot_keys, key, "_left_salt")
        join_keys.append("_left_salt")
    if right_hot_keys is None:
        return left.join(right, join_keys, how).drop("_left_salt")

    left = _replicate_across_salts(left, right_hot_keys, key, "_right_salt")
    right = _assign_salts(right, right_hot_keys, key, "_right_salt").withColumn(
        "_matched", lit(True)
    )
    joined_df = left.join(right, [*join_keys, "_right_salt"], how).join(
        right_hot_keys, key, "left"
    )
    # A key that is hot on the right always has a match, so its unmatched replicas are salting artifacts. Drop them.
    filtered_df = joined_df.filter(col("_matched") | col("_salts").isNull())
    return filtered_df.drop("_left_salt", "_right_salt", "_matched", "_salts")


def prune_lookup(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """If ``df`` is small, filter ``lookup`` to its keys with a broadcast semi-join to reduce the later shuffle."""
    return (
        lookup.join(broadcast(df.select(key)), key, "left_semi")
        if is_small(df)
        else lookup
    )


def bucket_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize a copy bucketed by ``keys``, so that joins on them shuffle only the other side."""
    spark = df.sparkSession
    table_name = f"lendwright_{uuid.uuid4().hex}"
    num_buckets = _get_shuffle_partitions(df)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, "parquet", path=SharedPath(spark, new_scratch_path(spark)).uri()
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog table. Once the table is resolved, only its files are needed.
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class KeyedTable:
    """A static table for key lookups across many batches. It is sampled, salted and shuffled only once."""

    rows: DataFrame
    key: str
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyedTable":
        df = df.filter(col(key).isNotNull())
        hot_keys = find_hot_keys(df, key)
        bucketed_df = (
            bucket_by_keys(df, key)
            if hot_keys is None
            else bucket_by_keys(_assign_salts(df, hot_keys, key, "_salt"), key, "_salt")
        )
        return cls(bucketed_df, key, hot_keys)

    def having(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        if self.hot is None:
            return self.rows.join(keys_df, self.key, "left_semi")
        salted_keys_df = _replicate_across_salts(keys_df, self.hot, self.key, "_salt")
        return self.rows.join(salted_keys_df, [self.key, "_salt"], "left_semi").drop(
            "_salt"
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_salt_counts(key_counts: DataFrame) -> list[tuple[Row, int]]:
    """Return the rows whose ``work`` exceeds a quarter of the per-partition average, each with its salt count."""
    max_hot_keys = _SLOTS_PER_PARTITION * _get_shuffle_partitions(key_counts)
    rollup_df = (
        key_counts.select(struct("*").alias("row"), "work")
        .rollup("row")
        .agg(F.sum("work").alias("work"))
    )
    top_rows = rollup_df.orderBy(col("row").isNotNull(), desc("work")).take(
        max_hot_keys + 1
    )
    threshold = max(
        top_rows[0].work / max_hot_keys if top_rows else 0, _MIN_SAMPLED_ROWS
    )
    return [
        (row, math.ceil(cost / threshold))
        for row, cost in top_rows[1:]
        if cost > threshold
    ]


def _build_salt_table(
    df: DataFrame, key: str, salt_counts: list[tuple]
) -> DataFrame | None:
    hot_key_rows = [entry for entry in salt_counts if entry[1] > 1]
    schema = f"{key} {dict(df.dtypes)[key]}, _salts int"
    return (
        broadcast(create_small_dataframe(df.sparkSession, hot_key_rows, schema))
        if hot_key_rows
        else None
    )


def _select_left_columns_first(left: DataFrame, joined_df: DataFrame) -> DataFrame:
    added_cols = [
        name for name in joined_df.columns if name not in (*left.columns, "_salt")
    ]
    return joined_df.selectExpr(*map(quoted, [*left.columns, *added_cols]))


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    joined_df = df.join(
        hot_keys.withColumnRenamed(key, "_hot_key"),
        col(key).eqNullSafe(col("_hot_key")),
        "left",
    )
    return joined_df.drop("_hot_key").withColumn("_salts", coalesce("_salts", lit(1)))


def _assign_salts(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_col: str
) -> DataFrame:
    return (
        _with_salt_counts(df, hot_keys, key)
        .withColumn(salt_col, pmod(_row_hash(df), "_salts"))
        .drop("_salts")
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike a random number, is stable across retries. The partition ID spreads duplicates.

    Doubles are excluded because a recomputed floating-point sum can differ in its least significant bits.
    """
    integer_cols = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("int", "bigint")
    ]
    return shiftright(F.hash(lit(0), *integer_cols), 1) + spark_partition_id()


def _replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_col: str
) -> DataFrame:
    salt_values = explode(sequence(lit(0), col("_salts") - 1))
    return (
        _with_salt_counts(df, hot_keys, key)
        .withColumn(salt_col, salt_values)
        .drop("_salts")
    )
