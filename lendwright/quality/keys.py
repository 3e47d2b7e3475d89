"""Key integrity checks for the history tables, which have no enforced constraints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from lendwright import schemas
from lendwright.features.history import LOAN_TABLE_GROUPS
from lendwright.functions.aggregates import named, total
from lendwright.functions.scalar import indicator, quoted
from lendwright.operators.frames import union_all
from lendwright.operators.joins import has_hot_key
from lendwright.session import map_concurrently
from lendwright.sources.tables import Tables, read_all

_APPLICATION_TABLES = (schemas.LABELLED_APPLICATIONS, schemas.NEW_APPLICATIONS)

# Maps each history table to the join key used to build features and the parent tables that the key references.
FOREIGN_KEYS = {
    **{
        group.loans: (schemas.APPLICANT_ID, _APPLICATION_TABLES)
        for group in LOAN_TABLE_GROUPS
    },
    **{
        name: (group.key, (group.loans,))
        for group in LOAN_TABLE_GROUPS
        for name in group.details
    },
}
MONTHLY_TABLES = (schemas.BUREAU_MONTHS, schemas.POS_MONTHS, schemas.CARD_MONTHS)


def check_key_integrity(tables: Tables) -> DataFrame:
    """Count rows per history table that feature joins drop (null or orphan key) or fan out (duplicate parent key)."""
    row_count = col("rows")
    has_key = col("key").isNotNull()
    is_orphan = has_key & (col("parents") == 0)
    metrics = named(
        total_rows=total(row_count),
        repeated_rows=total(row_count - col("versions")),
        null_key_rows=total(when(~has_key, row_count)),
        orphan_rows=total(when(is_orphan, row_count)),
        orphan_keys=count_if(is_orphan),
        multiplied_rows=total(when(has_key & (col("parents") > 1), row_count)),
        largest_key_rows=zeroifnull(F.max(when(has_key, row_count))),
    )
    table_names = [*_APPLICATION_TABLES, *FOREIGN_KEYS]
    dfs = dict(zip(table_names, read_all(tables, *table_names)))

    def check_table(name: str) -> DataFrame:
        key, parent_tables = FOREIGN_KEYS[name]
        key_counts_df = _count_by_key(
            dfs[name], [dfs[parent] for parent in parent_tables], key
        )
        return key_counts_df.agg(
            *named(table_name=lit(name), key_column=lit(key)), *metrics
        )

    return union_all(map_concurrently(tables.spark, check_table, FOREIGN_KEYS))


def find_duplicate_loan_months(tables: Tables) -> DataFrame:
    """Return loan months reported more than once. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    dfs = dict(zip(MONTHLY_TABLES, read_all(tables, *MONTHLY_TABLES)))

    def find_duplicates(name: str) -> DataFrame:
        key, _ = FOREIGN_KEYS[name]
        monthly_df = dfs[name].filter(
            col(key).isNotNull() & col("months_balance").isNotNull()
        )
        # Sort by loan ID last: rows with the same month and status differ in little else.
        sort_columns = [
            *(column for column in monthly_df.columns if column != key),
            key,
        ]
        counts_df = _count_by_group(
            monthly_df, [key, "months_balance"], order=sort_columns, reports=lit(True)
        )
        id_columns = named(table_name=lit(name), loan_id=col(key))
        return counts_df.filter(col("reports") > 1).select(
            *id_columns, "months_balance", "reports", "versions"
        )

    return union_all(map_concurrently(tables.spark, find_duplicates, MONTHLY_TABLES))


def _count_by_key(
    child_df: DataFrame, parent_dfs: list[DataFrame], key: str
) -> DataFrame:
    """Count child rows (``rows``), distinct child rows (``versions``) and parent rows (``parents``) per ``key``.

    Uses a union and one aggregation instead of a join, which a hot key would skew.
    """
    parent_keys_df = union_all(
        parent_df.select(lit(True).alias("_listed"), key) for parent_df in parent_dfs
    )
    union_df = parent_keys_df.unionByName(child_df, allowMissingColumns=True)
    counts_df = _count_by_group(
        union_df,
        [key],
        order=[key],
        rows=isnull("_listed"),
        parents=isnotnull("_listed"),
    )
    # Parent rows carry only the key, so together they add one distinct row that must be subtracted.
    versions = col("versions") - indicator(col("parents") > 0)
    return counts_df.select(*named(key=col(key), versions=versions), "rows", "parents")


def _count_by_group(
    table_df: DataFrame, keys: list[str], order: list[str], **conditions: Column
) -> DataFrame:
    """Count distinct rows (``versions``) and rows matching each condition, grouped by ``keys``.

    Rows are shuffled once by ``keys`` and counted over a sorted window. Rows whose first key is hot are instead
    pre-aggregated on all columns. That costs a second shuffle, but spreads them across all tasks and combines
    duplicates map-side. ``order`` is the pre-shuffle sort order; it should cluster similar rows so they compress well.
    """

    def count_with_group_by(df: DataFrame) -> DataFrame:
        counts = {
            name: total(when(condition, col("_copies")))
            for name, condition in conditions.items()
        }
        return _copies(df).groupBy(*keys).agg(*named(**counts, versions=count("*")))

    def count_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            *(quoted(name) for name in df.columns if name not in keys)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        counts = {
            name: count_if(condition).over(running_window)
            for name, condition in conditions.items()
        }
        versions = dense_rank().over(window).cast("bigint")
        is_last = lead(lit(1)).over(window).isNull()
        shuffled_df = df.sortWithinPartitions(*map(quoted, order)).repartition(*keys)
        return (
            shuffled_df.select(
                *keys, *named(**counts, versions=versions, _last=is_last)
            )
            .filter("_last")
            .drop("_last")
        )

    # Spark can group by a map column, but cannot sort by one.
    if any("map<" in dtype for _, dtype in table_df.dtypes):
        return count_with_group_by(table_df)
    is_hot = has_hot_key(table_df, keys[0])
    return count_with_window(table_df.filter(~is_hot)).unionByName(
        count_with_group_by(table_df.filter(is_hot))
    )


def _copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``_copies``."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
