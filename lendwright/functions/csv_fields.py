"""Column expressions that parse, validate and cast raw CSV lines.

Spark's CSV reader accepts only one null marker, parses numbers leniently, and cannot distinguish too few fields from
too many. Ingestion needs to handle all three cases, so lines are read as text and parsed here:

* Fields are comma-separated and may be double-quoted, with embedded quotes escaped by doubling. Nothing is trimmed.
* A field is NULL if it is one of ``MISSING_MARKERS``, or if the line ends before it.
* A line is rejected if it has more fields than the header, or a value that is invalid for its column's type.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    explode,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

# Strings parsed as NULL, whether or not they are quoted.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Eighteen digits always fit in a BIGINT.
_NUMERALS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
}
INTEGER = rf"\A{_NUMERALS['bigint']}\z"
NUMBER = rf"\A{_NUMERALS['double']}\z"

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, replacing missing-value markers with NULL."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote
    )
    fields = when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))
    return transform(fields, lambda field: when(~field.isin(*MISSING_MARKERS), field))


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``fields`` array parsed from ``line_text``."""
    line = col("line_text")
    return _with_column_evaluated_once(
        lines.filter(line != ""), "fields", split_fields(line)
    )


def build_fast_path_pattern(column_types: Iterable[str]) -> str:
    """Build a regex that matches typical valid lines for these column types and never matches an invalid line."""

    def build_field_pattern(dtype: str) -> str:
        return (
            "|".join([_NUMERALS[dtype], *MISSING_MARKERS])
            if dtype in _NUMERALS
            else r'"[^"]*+"|[^,"]*+'
        )

    # Atomic groups keep the regex engine's stack shallow on wide files.
    *leading, last = map(build_field_pattern, column_types)
    return (
        r"\A" + "".join(f"(?>(?:{pattern}),)" for pattern in leading) + rf"(?:{last})\z"
    )


def validate_lines(
    lines: DataFrame,
    header: Column,
    int_indices: Column,
    double_indices: Column,
    fast_path_pattern: str | None = None,
) -> DataFrame:
    """Split and validate lines, adding ``reason`` and ``bad_column``. Both are NULL for valid lines.

    The three array arguments hold the source file's column names and the indices of its BIGINT and DOUBLE columns.
    ``reason`` is 'extra_fields' (checked first) or 'bad_number', where ``bad_column`` names the first invalid column.
    If all lines share a header, pass ``fast_path_pattern`` to skip per-field validation on lines that match it.
    """

    def find_first_invalid(indices: Column, pattern: str) -> Column:
        return array_min(
            F.filter(indices, lambda index: ~get("fields", index).rlike(pattern))
        )

    has_extra = size("fields") > size(header)
    first_invalid_index = least(
        find_first_invalid(int_indices, INTEGER),
        find_first_invalid(double_indices, NUMBER),
    )
    needs_check = (
        ~has_extra
        if fast_path_pattern is None
        else ~has_extra & ~col("line_text").rlike(fast_path_pattern)
    )
    bad_column = when(needs_check, get(header, first_invalid_index))
    reason = when(has_extra, "extra_fields").when(
        col("bad_column").isNotNull(), "bad_number"
    )
    return _with_column_evaluated_once(
        split_lines(lines), "bad_column", bad_column
    ).withColumn("reason", reason)


def cast_fields(
    indices: Mapping[str, Column | int], column_types: Mapping[str, str]
) -> list[Column]:
    """Return one column per entry in ``column_types``, cast from the field at its zero-based index."""
    return [
        get("fields", indices[name]).try_cast(dtype).alias(name)
        for name, dtype in column_types.items()
    ]


def infer_field_type(field: Column) -> Column:
    """Classify a field as 'missing', 'integer', 'decimal' or 'text'."""
    return (
        when(field.isNull(), "missing")
        .when(field.rlike(INTEGER), "integer")
        .when(field.rlike(NUMBER), "decimal")
        .otherwise("text")
    )


def _with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column via a generator, so Spark does not inline it into every filter that references it."""
    return df.withColumn(name, explode(array(expression)))
