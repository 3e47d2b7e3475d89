"""Profiling of staged columns, to catch numeric columns that the model would treat as categorical."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct, lit, when

from lendwright.functions.aggregates import named
from lendwright.functions.scalar import indicator
from lendwright.operators.columnwise import cells, get_group_name
from lendwright.operators.frames import create_small_dataframe, union_all, pad_bins
from lendwright.schemas import (
    APPLICANT_ID,
    DELIVERY_FILES,
    LABEL,
    LABELLED_APPLICATIONS,
)
from lendwright.sources.warehouse import Warehouse

_PROFILE_SCHEMA = (
    "table_name string, column_name string, stored_type string, filled_rows bigint, mean_value double, "
    "model_inputs bigint"
)


def profile_staged_columns(warehouse: Warehouse) -> DataFrame:
    """Return the stored type, non-null count and mean of each column in each staging table's last loaded file.

    For input columns of the labelled applications, ``model_inputs`` is the column's width in the feature vector.
    """
    profile_dfs = [create_small_dataframe(warehouse.spark, [], _PROFILE_SCHEMA)]
    for table in filter(warehouse.exists, DELIVERY_FILES.values()):
        df, header = warehouse.read(table), warehouse.notes(table)["header"]
        for is_string in (False, True):
            if types := {
                name: dtype
                for name, dtype in df.dtypes
                if name in header and (dtype == "string") == is_string
            }:
                profile_dfs.append(_profile_table(table, df, types, is_string))
    return union_all(profile_dfs)


def _profile_table(
    table: str, df: DataFrame, types: dict[str, str], is_string: bool
) -> DataFrame:
    unpivoted_df = pad_bins(
        cells(df, list(types), "string" if is_string else "double"), "group", len(types)
    )
    encoded_width = (
        count_distinct("value") if is_string else indicator(count("value") > 0)
    )
    column_name = get_group_name(list(types))
    is_model_input = lit(table == LABELLED_APPLICATIONS) & ~column_name.isin(
        APPLICANT_ID, LABEL
    )
    metrics = named(
        table_name=lit(table),
        column_name=column_name,
        stored_type=get_group_name(list(types.values())),
        filled_rows=count("value"),
        mean_value=lit(None).cast("double") if is_string else avg("value"),
        model_inputs=when(is_model_input, encoded_width),
    )
    return unpivoted_df.groupBy("group").agg(*metrics).drop("group")
