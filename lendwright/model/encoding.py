"""Encode a feature table as numeric model input, using statistics computed from the training data only.

Spark ML's imputer does not support strings, does not average the two middle values for a median, and fails on all-NULL
columns, so fill values are computed here and applied as plain column expressions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    percentile_approx,
    struct,
    zip_with,
)
from pyspark.sql.types import NumericType, StringType

from lendwright.functions.aggregates import named
from lendwright.functions.scalar import column, constant, non_finite_to_null, quoted
from lendwright.model.one_hot import Vocabulary
from lendwright.operators.columnwise import (
    columns_to_array,
    cells,
    aggregate_per_column,
)
from lendwright.operators.frames import ensure_columns
from lendwright.operators.selection import find_values_at_ranks
from lendwright.schemas import APPLICANT_ID, LABEL
from lendwright.session import run_concurrently
from lendwright.sources.files import SharedPath

# The ID, the label and the bookkeeping columns added by this library.
NON_FEATURE_COLUMNS = frozenset(
    {APPLICANT_ID, LABEL, "dataset", "held_out", "fold", "merge_action"}
)


def numeric_inputs(df: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns in schema order."""
    return _get_input_columns_by_type(df, NumericType)


def categorical_inputs(df: DataFrame) -> list[str]:
    """Return the names of the string feature columns in schema order."""
    return _get_input_columns_by_type(df, StringType)


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column with finite values, averaging the middle two for an even count."""

    def get_median_ranks(counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            group: [(count + 1) // 2, count // 2 + 1] for group, count in counts.items()
        }

    bounds = find_values_at_ranks(
        cells(df, columns, "double").withColumn("value", non_finite_to_null("value")),
        get_median_ranks,
    )
    return {
        columns[group]: lower / 2 + upper / 2
        for group, (lower, upper) in sorted(bounds.items())
    }


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute the non-NULL count and approximate median of each column in a single pass."""
    estimate = percentile_approx("value", 0.5, round(1 / rank_error))
    return aggregate_per_column(
        df,
        columns,
        named(filled_rows=F.count("value"), approx_median=estimate),
        "feature",
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column with non-NULL values. Ties go to the first value in code point order."""
    counts_df = cells(df, columns, "string").dropna().groupBy("group", "value").count()
    modes_df = counts_df.groupBy("group").agg(
        min_by("value", struct(-col("count"), "value"))
    )
    return {columns[group]: mode for group, mode in sorted(modes_df.collect())}


def impute_columns(
    columns: Sequence[str], fills: Mapping[str, float | str], dtype: str
) -> list[Column]:
    """Return expressions that impute NULLs. A column with no fill value from training is unusable and set to NULL."""
    return [
        (coalesce(column(name), lit(fills[name])) if name in fills else lit(None))
        .cast(dtype)
        .alias(name)
        for name in columns
    ]


@dataclass(frozen=True)
class Encoding:
    """The imputation values and category vocabulary fitted on the training data.

    Attributes:
        inputs: The type of every training feature, 'double' or 'string', including all-NULL features.
        medians: The fill value of each numeric feature. Features with no values are omitted.
        modes: The fill value of each categorical feature. Empty if NULL is treated as a category.
        vocabulary: The categorical values that have a one-hot indicator.
    """

    inputs: dict[str, str]
    medians: dict[str, float]
    modes: dict[str, str]
    vocabulary: Vocabulary

    @classmethod
    def learn(cls, df: DataFrame, null_is_category: bool = False) -> "Encoding":
        """Select the feature columns of ``df`` by type, and fit their fill values and vocabulary."""
        numeric = numeric_inputs(df)
        categorical = categorical_inputs(df)
        medians, modes, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: compute_medians(df, numeric),
            lambda: {} if null_is_category else compute_modes(df, categorical),
            lambda: Vocabulary.learn(df, categorical, null_is_category),
        )
        return cls(
            dict.fromkeys(numeric, "double") | dict.fromkeys(categorical, "string"),
            medians,
            modes,
            vocabulary,
        )

    def save(self, path: str) -> None:
        metadata = {
            "inputs": self.inputs,
            "medians": self.medians,
            "modes": self.modes,
            "sizes": self.vocabulary.sizes,
        }
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        SharedPath(
            self.vocabulary.table.sparkSession, f"{path}/encoding.json"
        ).create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        metadata = json.loads(SharedPath(spark, f"{path}/encoding.json").read_text())
        vocabulary = Vocabulary(
            metadata.pop("sizes"), spark.read.parquet(f"{path}/vocabulary")
        )
        return cls(**metadata, vocabulary=vocabulary)

    def restricted_to(self, columns: Sequence[str]) -> "Encoding":
        """Return the encoding that fitting on only the given columns would produce."""
        mappings = (self.inputs, self.medians, self.modes, self.vocabulary.sizes)
        *fields, sizes = (
            {name: value for name, value in mapping.items() if name in columns}
            for mapping in mappings
        )
        return Encoding(*fields, Vocabulary(sizes, self.vocabulary.table))

    @property
    def widths(self) -> dict[str, int]:
        """The number of slots each feature occupies in the encoded vector, in vector order."""
        return dict.fromkeys(self.medians, 1) | self.vocabulary.sizes

    def encode(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a feature vector of imputed numeric values followed by one-hot indicators, sparse when that is smaller.

        Features are matched by name. Missing feature columns are imputed like NULLs, extra columns are ignored, and
        unseen categories are encoded as all zeros.
        """
        encoded_df = self.vocabulary.with_positions(
            ensure_columns(df, self.inputs), self.modes
        )
        vector_cols = []
        if self.medians:
            medians = constant(list(self.medians.values()), "array<double>")
            imputed = array_to_vector(
                zip_with(
                    columns_to_array(list(self.medians), "double"),
                    medians,
                    _impute_non_finite,
                )
            )
            encoded_df = encoded_df.select(
                "*", _with_ml_metadata(imputed, "_numbers", num_attrs=len(self.medians))
            )
            vector_cols.append("_numbers")
        if position_cols := self.vocabulary.position_columns:
            # Map unseen categories to an extra last index, whose indicator the encoder drops.
            indices = [
                _with_ml_metadata(
                    coalesce(name, lit(size)),
                    f"{name}_index",
                    type="nominal",
                    num_vals=size + 1,
                )
                for name, size in zip(position_cols, self.vocabulary.sizes.values())
            ]
            encoded_df = encoded_df.select("*", *indices)
            one_hot_cols = [f"{name}_indicators" for name in position_cols]
            encoder = OneHotEncoder(
                inputCols=encoded_df.columns[-len(indices) :],
                outputCols=one_hot_cols,
                dropLast=True,
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
            vector_cols = vector_cols + one_hot_cols
        assembled_df = VectorAssembler(
            inputCols=vector_cols, outputCol="_assembled"
        ).transform(encoded_df)
        vector = _with_ml_metadata(
            col("_assembled"), output_col, num_attrs=sum(self.widths.values())
        )
        return assembled_df.select(*map(quoted, df.drop(output_col).columns), vector)


def _with_ml_metadata(value: Column, name: str, **attributes: int | str) -> Column:
    """Alias a column with Spark ML attribute metadata, which avoids a scan to infer its size."""
    return value.alias(name, metadata={"ml_attr": attributes})


def _get_input_columns_by_type(df: DataFrame, dtype: type) -> list[str]:
    feature_fields = (
        field for field in df.schema if field.name.lower() not in NON_FEATURE_COLUMNS
    )
    return [field.name for field in feature_fields if isinstance(field.dataType, dtype)]


def _impute_non_finite(value: Column, fill_value: Column) -> Column:
    return coalesce(non_finite_to_null(value), fill_value)
