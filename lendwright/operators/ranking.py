"""Exact running totals over windows too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from lendwright.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each value column's inclusive running total (``<name>_so_far``) and total (``<name>_overall``) per group.

    Groups are defined by ``by``. A plain window would sort a whole group in one task. Instead, the rows are
    range-partitioned, each range is summed independently, and only one row per range goes through the group window.
    ``order_cols`` must have no ties within a group.
    """
    partitioned_df = df.repartitionByRange(*by, *order_cols)
    # Range bounds are resampled on each evaluation, so both uses below must read the same checkpoint.
    # The range key is a struct so that the join is null-safe for group values.
    partitioned_df = checkpoint(
        partitioned_df.withColumn(
            "_range", struct(spark_partition_id().alias("_number"), *by)
        )
    )

    group_window = Window.partitionBy(*(col("_range")[name] for name in by))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = range_totals.select(
        "_range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_overall")
            for name in value_cols
        ),
    )

    range_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
