"""Model input profiling: missing values in training data and unseen values in scoring data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from lendwright.functions.aggregates import named, total
from lendwright.functions.scalar import column, constant, safe_ratio
from lendwright.model.encoding import categorical_inputs, numeric_inputs
from lendwright.operators.columnwise import columns_to_array, get_group_name
from lendwright.operators.frames import align_to_schema, pad_bins
from lendwright.schemas import APPLICANT_ID, LABEL
from lendwright.sources.tables import union_datasets

# Maps each history flag to a feature that is non-null if and only if the applicant has that type of history.
HISTORY_INDICATOR_COLUMNS = {
    "has_bureau": "bureau_num_loans",
    "has_bureau_months": "bb_months_on_books",
    "has_previous": "prev_num_applications",
    "has_installments": "inst_share_early_payments",
    "has_pos": "pos_total_loans",
    "has_cards": "cc_total_cards",
}


def compute_history_coverage(df: DataFrame) -> DataFrame:
    """Compute a feature table's applicant count, share and default rate by ``dataset`` and history flags."""
    flags = (
        col(feature).isNotNull().alias(flag)
        for flag, feature in HISTORY_INDICATOR_COLUMNS.items()
    )
    agg_df = df.groupBy("dataset", *flags).agg(
        *named(applicants=count("*"), default_rate=avg(LABEL))
    )
    # Each window partition has at most 64 rows, one per flag combination.
    share = safe_ratio(
        "applicants", F.sum("applicants").over(Window.partitionBy("dataset"))
    )
    return agg_df.select(
        "dataset",
        *HISTORY_INDICATOR_COLUMNS,
        "applicants",
        share.alias("applicant_share"),
        "default_rate"
    )


def get_column_roles(df: DataFrame) -> dict[str, str]:
    """Return each column's role in training: 'id', 'label', 'numeric', 'categorical' or 'unused'."""
    roles = {APPLICANT_ID: "id", LABEL: "label"}
    roles |= dict.fromkeys(numeric_inputs(df), "numeric")
    roles |= dict.fromkeys(categorical_inputs(df), "categorical")
    return {name: roles.get(name, "unused") for name in df.columns}


def profile_feature_table(df: DataFrame) -> DataFrame:
    """Profile each column: role, null and non-null counts, and min/max/mean (numeric) or cardinality (categorical)."""
    roles = get_column_roles(df)
    string_columns = [
        name for name, role in roles.items() if role in ("categorical", "unused")
    ]
    numeric_columns = [name for name in roles if name not in string_columns]
    column_names = [*numeric_columns, *string_columns]
    padded_strings = concat(
        constant([None] * len(numeric_columns), "array<string>"),
        columns_to_array(string_columns, "string"),
    )
    pairs = arrays_zip(
        columns_to_array(numeric_columns, "double").alias("number"),
        padded_strings.alias("text"),
    )
    unpivoted_df = df.select(posexplode(pairs).alias("group", "cell")).selectExpr(
        "group", "cell.*", "1 AS one"
    )

    partial_aggs = named(
        rows=count("one"),
        numbers=count("number"),
        low=F.min("number"),
        high=F.max("number"),
        sum=F.sum("number"),
    )
    partial_df = (
        pad_bins(unpivoted_df, "group", len(column_names))
        .groupBy("group", "text")
        .agg(*partial_aggs)
    )
    role = get_group_name([roles[name] for name in column_names])
    is_numeric_or_label = role.isin("numeric", "label")
    non_null_count = total(
        when(col("text").isNotNull(), col("rows")).otherwise(col("numbers"))
    )
    metrics = named(
        column_name=get_group_name(column_names),
        column_role=role,
        filled_rows=non_null_count,
        null_rows=total("rows") - non_null_count,
        min_value=when(is_numeric_or_label, F.min("low")),
        max_value=when(is_numeric_or_label, F.max("high")),
        mean_value=when(is_numeric_or_label, safe_ratio(F.sum("sum"), non_null_count)),
        categories=when(role == "categorical", count("text")),
    )
    return partial_df.groupBy("group").agg(*metrics).drop("group")


def check_scoring_inputs(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Report each input column's null rates (nulls are imputed when scoring) and values unseen in training.

    A categorical value is unseen if no training row has it, and a numeric value if it is outside the training range.
    """
    numeric_columns = numeric_inputs(train_df)
    categorical_columns = categorical_inputs(train_df)
    column_names = [*numeric_columns, *categorical_columns]
    min_max_exprs = (
        array(F.min(column(name)), F.max(column(name))) for name in numeric_columns
    )
    ranges = train_df.agg(struct(*min_max_exprs)).first()[0]
    numeric_exprs = [
        _collapse_in_range_values(column(name), *bounds)
        for name, bounds in zip(numeric_columns, ranges)
    ]
    union_df = union_datasets(
        train_df, align_to_schema(scoring_df, dict(train_df.dtypes))
    )
    unpivoted_df = union_df.select(
        "dataset",
        posexplode(array(*numeric_exprs, *map(column, categorical_columns))).alias(
            "group", "value"
        ),
    )
    counts = (
        count_if(col("dataset") == dataset).alias(dataset)
        for dataset in ("train", "test")
    )
    value_counts_df = (
        pad_bins(unpivoted_df, "group", len(column_names))
        .groupBy("group", "value")
        .agg(*counts)
    )

    is_null = col("value").isNull()
    is_unseen = ~is_null & (col("train") == 0)
    metrics = named(
        column_name=get_group_name(column_names),
        train_null_share=safe_ratio(total(when(is_null, col("train"))), F.sum("train")),
        test_null_share=safe_ratio(total(when(is_null, col("test"))), F.sum("test")),
        unseen_rows=total(when(is_unseen, col("test"))),
        unseen_values=count_if(is_unseen),
    )
    return value_counts_df.groupBy("group").agg(*metrics).drop("group")


def _collapse_in_range_values(
    value: Column, low: float | None, high: float | None
) -> Column:
    """Cast a number to string, mapping the whole training range to one value. Adding 0 normalizes negative zero."""
    return when(value.between(lit(low), lit(high)), "within range").otherwise(
        (value + 0).cast("string")
    )
