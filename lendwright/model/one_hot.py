"""Index the categories seen in training, using a stored lookup table to support any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    lit,
)

from lendwright.functions.aggregates import named
from lendwright.functions.scalar import column
from lendwright.operators.columnwise import cells, get_group_name
from lendwright.operators.joins import join_stored_lookup
from lendwright.operators.ranking import with_running_totals
from lendwright.scratch import stored


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of each column, indexed from 0 in code point order with NULL last.

    Attributes:
        sizes: The cardinality of each column with at least one category, in column order.
        table: One row per category, with its column name (``feature``), its ``value`` and its index (``position``).
    """

    sizes: dict[str, int]
    table: DataFrame = field(compare=False)

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], null_is_category: bool
    ) -> "Vocabulary":
        values_df = cells(df, columns, "string")
        categories_df = (
            (values_df if null_is_category else values_df.dropna())
            .distinct()
            .withColumn("rank", lit(1))
        )
        ranked_df = with_running_totals(
            categories_df, [asc_nulls_last("value")], ["rank"], by=["group"]
        )
        output_cols = named(
            feature=get_group_name(columns),
            value=col("value"),
            position=col("rank_so_far") - 1,
        )
        lookup_df = stored(ranked_df.select(output_cols))
        sizes = dict(lookup_df.groupBy("feature").count().collect())
        return cls({name: sizes[name] for name in columns if name in sizes}, lookup_df)

    @property
    def position_columns(self) -> list[str]:
        return [f"_position_{index}" for index in range(len(self.sizes))]

    def with_positions(self, df: DataFrame, fills: Mapping[str, str]) -> DataFrame:
        """Add the ``position_columns`` to a batch or streaming DataFrame. Categories unseen in training map to NULL."""
        for name, position_col in zip(self.sizes, self.position_columns):
            # Wrap the join key in an array to make the join null-safe.
            lookup_df = self.table.filter(col("feature") == name).select(
                array("value"), "position"
            )
            join_key = array(
                coalesce(column(name).cast("string"), lit(fills.get(name)))
            )
            df = join_stored_lookup(
                df.withColumn("_value", join_key),
                lookup_df.toDF("_value", position_col),
                "_value",
            )
        return df.drop("_value")


def one_hot_slots(
    train_df: DataFrame, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each row's key columns, one-hot vector size (``slot_count``) and ascending nonzero indices (``hot_slots``).

    Slots are indexed from 0 across the training categories of each categorical feature in turn, including NULL.
    """
    columns = [
        name for name, dtype in train_df.drop(*key_cols).dtypes if dtype == "string"
    ]
    vocabulary = Vocabulary.learn(train_df, columns, null_is_category=True)
    *offsets, num_slots = accumulate(vocabulary.sizes.values(), initial=0)
    slots = array(
        *(
            col(name) + offset
            for name, offset in zip(vocabulary.position_columns, offsets)
        )
    )
    output_cols = named(
        slot_count=lit(num_slots).cast("bigint"),
        hot_slots=array_compact(slots.cast("array<bigint>")),
    )
    return vocabulary.with_positions(df, fills={}).select(*key_cols, *output_cols)
