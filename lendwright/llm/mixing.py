"""Resample a corpus to token targets by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

A target is the number of tokens to sample for one value of a column, such as a source or a language. Of all sampling
rates that meet the targets, those closest in relative entropy to sampling every token once have the form
``min(cap, exp(sum of the multipliers of the document's targets))``. The multipliers minimise a convex dual, solved by
Newton's method. Documents with the same targets share a rate, so they are first aggregated into cells.
Cells, targets and multipliers all stay in DataFrames, so there is no limit on the number of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lendwright.functions.aggregates import named, total
from lendwright.functions.scalar import column, indicator
from lendwright.llm.bloom import Store
from lendwright.llm.columns import doc_id, unique_column_name
from lendwright.operators.joins import join_stored_lookup
from lendwright.operators.ranking import with_running_totals
from lendwright.scratch import Scratch, stored

MAX_EPOCHS = 3
SOURCE_WEIGHTS = (5, 2, 1)

_TOLERANCE = 1e-6
_FILLER_CANDIDATES = 64


def source_targets(
    doc_sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return each ``source`` with its ``size`` and ``target`` for a corpus-sized mix, cycling through ``weights``."""
    with Scratch(doc_sizes.sparkSession) as scratch:
        sizes = scratch.store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
        )
        return stored(
            capped_targets(
                scratch.store(assign_cyclic_weights(sizes, "source", weights)), "source"
            )
        )


def with_targets(df: DataFrame, targets: DataFrame, by: str) -> DataFrame:
    """Add or replace ``target`` and ``<by>_size`` with the target and size for each row's value of ``by``."""
    key = unique_column_name(df, "mix_value")
    size_col = f"{by}_size"
    lookup = targets.select(
        _value(column(by)).alias(key), col("size").alias(size_col), "target"
    )
    return join_stored_lookup(
        df.drop(size_col, "target").withColumn(key, _value(column(by))), lookup, key
    ).drop(key)


def assign_cyclic_weights(
    sizes: DataFrame, by: str, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin, in ascending order of ``by`` with NULL last."""
    ranked = with_running_totals(
        sizes.withColumn("rank", lit(1)), [column(by).asc_nulls_last()], ["rank"]
    )
    weight_index = pmod(col("rank_so_far") - 1, lit(len(weights))).cast("int")
    return ranked.select(
        *map(column, sizes.columns),
        lit([float(w) for w in weights])[weight_index].alias("weight"),
    )


def capped_targets(
    sizes: DataFrame, by: str, share: float = 1.0, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add a ``target`` for each value of ``by``, computed from its ``size`` and ``weight``.

    The budget, ``share`` of the total size, is allocated by weight. Each target is capped at ``max_epochs`` times its
    size, and the excess is redistributed to the others. A NULL or non-positive weight gets a target of 0.

    The total is concave and piecewise linear in the tokens per unit of weight, so Newton steps from below reach the
    exact solution after a few aggregations over the table.
    """
    cap = col("size") * float(max_epochs)
    weight = greatest("weight", lit(0.0))
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > cap
        remaining_budget = share * F.sum("size") - total(when(is_capped, cap))
        (next_estimate,) = sizes.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= tokens_per_weight:
            return sizes.withColumn("target", least(cap, weight * tokens_per_weight))
        tokens_per_weight = next_estimate


@dataclass(frozen=True)
class Mix:
    """Sampling rates and the rules for rounding them to integer copy counts.

    Attributes:
        by: The columns that have targets.
        cells: The ``rate`` for each combination of their values. A document gets ``floor(rate)`` copies, plus one if
            its sampling hash is below the ``cutoff`` or in the short ``fillers`` list.
        seed: Seed for the sampling hash.
        largest_miss: Maximum relative error between a target and the token count implied by the rates. It exceeds
            about 1e-6 only if the targets conflict with each other or with the cap.
    """

    by: Sequence[str]
    cells: DataFrame
    seed: int
    largest_miss: float

    @classmethod
    def balance(
        cls,
        doc_sizes: DataFrame,
        targets: Mapping[str, DataFrame],
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
        max_iterations: int = 100,
    ) -> "Mix":
        """Compute the mix for a materialised DataFrame of ``doc_id``, ``size`` and the columns that have targets.

        ``targets`` maps each such column to a table of its distinct values and their ``target``. NULL is treated as a
        regular value, and a value without a target is unconstrained. A cell's rounding error is at most half the size
        of one document, or of the rows that share one id. The result is deterministic for the same rows and seed.
        """
        by = list(targets)
        hashed = doc_sizes.select(
            _cell_key(by).alias("cell"),
            _sampling_hash(col("size"), seed).alias("draw"),
            "size",
        )
        with Scratch(doc_sizes.sparkSession) as scratch:
            lookahead_tokens = F.max("size") + _FILLER_CANDIDATES * avg("size")
            cells = hashed.groupBy("cell").agg(
                *named(size=F.sum("size"), reach=lookahead_tokens, tilt=lit(0.0))
            )
            for margin, name in enumerate(by):
                lookup = (
                    targets[name]
                    .select(_value(column(name)), "target")
                    .toDF("value", f"target_{margin}")
                )
                cells = scratch.store(
                    join_stored_lookup(
                        _with_margin_value(cells, margin), lookup, "value"
                    ).drop("value")
                )
            cells, max_error = _solve_dual(
                cells, len(by), max_epochs, max_iterations, scratch.store
            )
            rates = scratch.store(
                cells.select("cell", "reach", _sampling_rate(max_epochs).alias("rate"))
            )
            return cls(by, stored(_round_copy_counts(hashed, rates)), seed, max_error)

    def with_copies(
        self, docs: DataFrame, size: Column, name: str = "copies"
    ) -> DataFrame:
        """Add or replace the column ``name`` with each document's copy count, which is 0 if it has no tokens."""
        size_col, key, rounding = (
            unique_column_name(docs, base)
            for base in ("mix_size", "mix_cell", "mix_rounding")
        )
        cells = self.cells.select(
            col("cell").alias(key), struct("rate", "cutoff", "fillers").alias(rounding)
        )
        joined = join_stored_lookup(
            docs.withColumns({size_col: size, key: _cell_key(self.by)}), cells, key
        )
        doc_hash = _sampling_hash(col(size_col), self.seed)
        extra_copy = indicator(
            (doc_hash < col(rounding)["cutoff"])
            | array_contains(col(rounding)["fillers"], doc_hash)
        )
        copies = when(col(size_col) > 0, floor(col(rounding)["rate"]) + extra_copy)
        return joined.withColumn(name, coalesce(copies, lit(0))).drop(
            size_col, key, rounding
        )

    def apply(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return the mixed corpus with one row per copy, adding or replacing ``epoch`` as the 1-based copy number."""
        counted = self.with_copies(docs, size, "epoch")
        return counted.withColumn(
            "epoch", explode(when(col("epoch") > 0, sequence(lit(1), "epoch")))
        )


def _solve_dual(
    cells: DataFrame,
    num_margins: int,
    max_epochs: int,
    max_iterations: int,
    store: Store,
) -> tuple[DataFrame, float]:
    """Run Newton iterations on one column's multipliers at a time. ``tilt`` is the sum of a cell's multipliers.

    The targets of one column cover disjoint documents, so its block of the Hessian is diagonal and a step takes one
    aggregation and one join. The solver has converged once every column's step is below the tolerance.
    """
    errors, num_converged = [0.0] * num_margins, 0
    for iteration in range(max_iterations * num_margins):
        margin = iteration % num_margins
        steps = store(
            _newton_steps(
                _with_margin_value(cells, margin), col(f"target_{margin}"), max_epochs
            )
        )
        max_step, errors[margin] = (
            value or 0.0
            for value in steps.agg(F.max(F.abs("step")), F.max("miss")).first()
        )
        num_converged = num_converged + 1 if max_step < _TOLERANCE else 0
        if num_converged == num_margins:
            break
        updated = join_stored_lookup(
            _with_margin_value(cells, margin), steps, "value"
        ).withColumn("tilt", col("tilt") + col("step"))
        cells = store(updated.select(cells.columns))
    return cells, max(errors)


def _newton_steps(cells: DataFrame, target: Column, max_epochs: int) -> DataFrame:
    """Compute the Newton step and relative error for each value of one column.

    The gradient is the sampled token count minus the target, and the curvature is the sampled token count of uncapped
    cells. The step is scaled to log(1 + step), which minimises the dual in that direction unless a rate reaches or
    leaves the cap. If the capped rates alone exceed the target, the step is damped to -1.
    """
    sampled_tokens = col("size") * _sampling_rate(max_epochs)
    totals = cells.groupBy("value").agg(
        F.max(target).alias("target"),
        (F.sum(sampled_tokens) - F.max(target)).alias("gradient"),
        F.sum(when(exp("tilt") < max_epochs, sampled_tokens)).alias("curvature"),
    )
    gradient = col("gradient")
    raw_step = try_divide(-gradient, col("curvature"))
    relative_error = F.abs(gradient) / greatest("target", lit(1.0))
    step = (
        when(relative_error < _TOLERANCE, 0.0)
        .when(col("target") <= 0, float("-inf"))
        .when(raw_step > -1, log1p(raw_step))
        .when(gradient > 0, -1.0)
    )
    return totals.select(
        "value", coalesce(step, lit(0.0)).alias("step"), relative_error.alias("miss")
    )


def _round_copy_counts(hashed: DataFrame, rates: DataFrame) -> DataFrame:
    """Assign extra copies to each cell's documents in hash order, while they fit the fractional part of its rate.

    The remaining token gap is filled from the next few documents that start within ``reach`` tokens.
    """
    sizes_by_hash = (
        hashed.filter("size > 0")
        .groupBy("cell", "draw")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = join_stored_lookup(
        with_running_totals(sizes_by_hash, ["draw"], ["size"], by=["cell"]),
        rates,
        "cell",
    )
    extra_tokens = (col("rate") - floor("rate")) * col("size_overall")
    gap = extra_tokens - col("size_so_far") + col("size")
    over_budget = cumulative.withColumn("gap", gap).filter(
        "size > gap AND gap >= -reach"
    )
    ranked = over_budget.withColumn(
        "rank", row_number().over(Window.partitionBy("cell").orderBy("draw"))
    )
    summary = (
        ranked.filter(col("rank") <= _FILLER_CANDIDATES)
        .groupBy("cell", "rate")
        .agg(
            F.min("draw").alias("cutoff"),
            F.max("gap").alias("gap"),
            sort_array(collect_list(struct("draw", "size"))).alias("candidates"),
        )
    )
    initial_state = struct("gap", array().cast("array<long>").alias("draws"))
    final_state = _fill_gap(_fill_gap(initial_state, slack=1), slack=2)
    return summary.select(
        "cell", "rate", "cutoff", final_state["draws"].alias("fillers")
    )


def _fill_gap(initial_state: Column, slack: int) -> Column:
    """Greedily select candidates whose size is at most ``slack`` times the remaining gap.

    A candidate of up to twice the gap never increases the rounding error.
    """

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        should_add = (candidate["size"] <= slack * acc["gap"]) & ~array_contains(
            acc["draws"], candidate["draw"]
        )
        gap = acc["gap"] - candidate["size"]
        selected_hashes = array_append(acc["draws"], candidate["draw"])
        return when(
            should_add, struct(gap.alias("gap"), selected_hashes.alias("draws"))
        ).otherwise(acc)

    return aggregate("candidates", initial_state, add_if_fits)


def _sampling_rate(max_epochs: int) -> Column:
    return least(exp("tilt"), lit(float(max_epochs)))


def _sampling_hash(size: Column, seed: int) -> Column:
    return xxhash64(lit(seed), doc_id(), size.cast("long"))


def _value(value: Column) -> Column:
    """Wrap the value in a struct to make a null-safe join key."""
    return struct(value.cast("string").alias("value"))


def _cell_key(by: Sequence[str]) -> Column:
    return struct(
        *(
            column(name).cast("string").alias(f"value_{margin}")
            for margin, name in enumerate(by)
        )
    )


def _with_margin_value(cells: DataFrame, margin: int) -> DataFrame:
    return cells.withColumn("value", _value(col("cell")[f"value_{margin}"]))
