"""Distribution divergence of each model feature between two groups of applicants.

Comparing labelled and new applicants gives the population stability index (PSI); comparing defaults and non-defaults
gives the information value. Numeric features are binned at exact deciles. Each category gets its own bin, as does NULL.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    ln,
    posexplode,
    when,
    zip_with,
)

from lendwright.functions.aggregates import named
from lendwright.functions.scalar import bucketize, constant
from lendwright.model.encoding import categorical_inputs, numeric_inputs
from lendwright.operators.columnwise import columns_to_array, cells, get_group_name
from lendwright.operators.selection import find_values_at_ranks
from lendwright.operators.splits import filter_labelled
from lendwright.schemas import LABEL

NUM_BINS = 10


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's PSI between the 'train' ``dataset`` and the remaining rows of a stored feature table.

    Drift labels use the conventional thresholds: 'stable' below 0.1, 'shifted' below 0.25, otherwise 'changed'.
    """
    is_labelled = col("dataset") == "train"
    psi_df = _compute_divergence(
        features, is_labelled, features.filter(is_labelled), "psi"
    )
    return psi_df.withColumn(
        "drift",
        _label_by_thresholds("psi", (0.1, 0.25), ["stable", "shifted", "changed"]),
    )


def information_value(features: DataFrame) -> DataFrame:
    """Compute the information value (univariate power to predict default) of each feature in a stored feature table.

    Strength labels use the conventional thresholds: 'none' below 0.02, 'weak' below 0.1, 'medium' below 0.3,
    otherwise 'strong'.
    """
    labelled_df = filter_labelled(features)
    metric_name = "information_value"
    iv_df = _compute_divergence(labelled_df, col(LABEL) == 1, labelled_df, metric_name)
    return iv_df.withColumn(
        "strength",
        _label_by_thresholds(
            metric_name, (0.02, 0.1, 0.3), ["none", "weak", "medium", "strong"]
        ),
    )


def _compute_divergence(
    df: DataFrame, in_first_group: Column, reference_df: DataFrame, metric_name: str
) -> DataFrame:
    """Sum (p - q) * ln(p / q) over each feature's bins, where p and q are the bin's share of each group.

    Counts are smoothed by adding 0.5, so a bin that is empty in one group does not give infinite divergence.
    The result is NULL if either group is empty.
    """
    numeric_columns = numeric_inputs(df)
    categorical_columns = categorical_inputs(df)

    def get_decile_ranks(sizes: dict[int, int]) -> dict[int, list[int]]:
        return {
            group: [
                math.ceil(size * decile / NUM_BINS) for decile in range(1, NUM_BINS)
            ]
            for group, size in sizes.items()
        }

    def assign_bin(value: Column, edges: Column) -> Column:
        return when(
            value.isNotNull(),
            F.size(F.filter(edges, lambda edge: edge < value)).cast("string"),
        )

    deciles = find_values_at_ranks(
        cells(reference_df, numeric_columns, "double"), get_decile_ranks
    )
    edges = constant(
        [sorted(set(deciles.get(group, []))) for group in range(len(numeric_columns))],
        "array<array<double>>",
    )
    bins = concat(
        zip_with(columns_to_array(numeric_columns, "double"), edges, assign_bin),
        columns_to_array(categorical_columns, "string"),
    )
    binned_df = df.select(
        in_first_group.alias("is_first"), posexplode(bins).alias("group", "bin")
    )
    bin_counts = binned_df.groupBy("group", "bin").agg(
        *named(p=count_if("is_first"), q=count_if(~col("is_first")))
    )

    # The group sizes cancel out of the logarithm, so one aggregation over the counts is enough.
    p, q = col("p") + 0.5, col("q") + 0.5
    divergence = F.sum(p * ln(p / q)) / F.sum(p) - F.sum(q * ln(p / q)) / F.sum(q)
    summary_columns = named(
        feature=get_group_name([*numeric_columns, *categorical_columns]),
        feature_kind=when(col("group") < len(numeric_columns), "numeric").otherwise(
            "categorical"
        ),
        bins=count("*"),
        **{
            metric_name: when(
                (F.sum("p") > 0) & (F.sum("q") > 0), greatest(divergence, lit(0.0))
            )
        },
    )
    return bin_counts.groupBy("group").agg(*summary_columns).drop("group")


def _label_by_thresholds(
    column_name: str, thresholds: tuple[float, ...], labels: list[str]
) -> Column:
    return get(
        constant(labels, "array<string>"),
        bucketize(column_name, thresholds).cast("int"),
    )
