"""Exact order statistics, such as medians, without a global sort.

Spark's ``median`` collects all distinct values of a column in one task. Here a quantile sketch brackets the target
rank between two values, which leaves about 0.5% of the candidates. While too many candidates remain, another scan
sketches only the values inside the bracket. The final scan counts the remaining candidates to find the exact value.
A hundred million values take two scans, and twenty billion take three.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    percentile_approx,
    when,
)

from lendwright.functions.aggregates import named
from lendwright.functions.scalar import constant
from lendwright.operators.frames import create_small_dataframe

SKETCH_STEPS = 1000
MAX_CANDIDATES = 500_000


class _RankBracket(NamedTuple):
    """Inclusive bounds on the value at ``rank`` in ``group``, with at most ``between`` values between them."""

    group: int
    rank: int
    low: float
    high: float
    between: int


def find_values_at_ranks(
    values: DataFrame,
    choose_ranks: Callable[[dict[int, int]], Mapping[int, Sequence[int]]],
) -> dict[int, list[float]]:
    """Return the values at the requested ranks of each group, where rank 1 is the smallest.

    ``values`` has a low-cardinality integer ``group`` column and a double ``value`` column; NULL values are ignored.
    ``choose_ranks`` receives the size of every non-empty group and returns the requested ranks by group.
    """
    values = values.filter(col("value").isNotNull())
    group_stats = (
        values.groupBy("group")
        .agg(*named(size=count("*"), sketch=_build_quantile_sketch(col("value"))))
        .collect()
    )
    ranks = choose_ranks({row.group: row.size for row in group_stats})
    brackets = [
        _build_bracket(row.group, rank, rank, row.size, row.sketch)
        for row in group_stats
        for rank in set(ranks[row.group])
    ]
    while any(bracket.between > MAX_CANDIDATES for bracket in brackets):
        brackets = _narrow_brackets(values, brackets)
    exact_values = _resolve_exact_values(values, brackets)
    return {
        group: [exact_values[group, rank] for rank in group_ranks]
        for group, group_ranks in ranks.items()
    }


def _build_quantile_sketch(value: Column) -> Column:
    """Approximate evenly spaced quantiles from the minimum to the maximum, each accurate to within half a step."""
    probabilities = constant(
        [step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)], "array<double>"
    )
    return percentile_approx(value, probabilities, 2 * SKETCH_STEPS)


def _build_bracket(
    group: int, rank: int, position: int, size: int, sketch: list[float]
) -> _RankBracket:
    """Bracket the value at ``position`` among ``size`` sketched candidates, with a one-step margin on each side."""
    low_index = max((position - 1) * SKETCH_STEPS // size - 1, 0)
    high_index = min(math.ceil(position * SKETCH_STEPS / size) + 1, SKETCH_STEPS)
    return _RankBracket(
        group,
        rank,
        sketch[low_index],
        sketch[high_index],
        (high_index - low_index + 1) * size // SKETCH_STEPS,
    )


def _filter_by_upper_bound(
    values: DataFrame, brackets: list[_RankBracket]
) -> DataFrame:
    """Join each value to the brackets of its group and keep the rows at or below the upper bound."""
    bounds_df = create_small_dataframe(
        values.sparkSession,
        brackets,
        "group long, rank long, low double, high double, between long",
    )
    return values.join(broadcast(bounds_df), "group").filter(
        col("value") <= col("high")
    )


def _narrow_brackets(
    values: DataFrame, brackets: list[_RankBracket]
) -> list[_RankBracket]:
    value = col("value")
    candidate = when((value > col("low")) & (value < col("high")), value)
    agg_exprs = named(
        up_to_low=count_if(value <= col("low")),
        size=count(candidate),
        sketch=_build_quantile_sketch(candidate),
    )
    narrowed = []
    for row in (
        _filter_by_upper_bound(values, brackets)
        .groupBy("group", "rank", "low", "high")
        .agg(*agg_exprs)
        .collect()
    ):
        position = row.rank - row.up_to_low
        if 1 <= position <= row.size:
            narrowed.append(
                _build_bracket(row.group, row.rank, position, row.size, row.sketch)
            )
        else:
            bound = row.low if position < 1 else row.high
            narrowed.append(_RankBracket(row.group, row.rank, bound, bound, 0))
    return narrowed


def _resolve_exact_values(
    values: DataFrame, brackets: list[_RankBracket]
) -> dict[tuple[int, int], float]:
    """Find the exact value per (group, rank), clamping to the lower bound so only candidates reach the window."""
    counts_df = (
        _filter_by_upper_bound(values, brackets)
        .groupBy("group", "rank", greatest("value", "low").alias("value"))
        .count()
    )
    ranked_df = counts_df.withColumn(
        "last",
        F.sum("count").over(Window.partitionBy("group", "rank").orderBy("value")),
    )
    matched_df = ranked_df.filter(
        col("rank").between(col("last") - col("count") + 1, col("last"))
    )
    return {(row.group, row.rank): row.value for row in matched_df.collect()}
