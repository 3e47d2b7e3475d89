"""Reading delivered CSV files, with columns matched by header name and types declared or inferred."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    size,
    when,
)

from lendwright.functions.csv_fields import (
    validate_lines,
    infer_field_type,
    build_fast_path_pattern,
    cast_fields,
)
from lendwright.functions.scalar import constant
from lendwright.session import map_concurrently
from lendwright.sources.quarantine import with_load_outcome

FIELD_KINDS = ("missing", "integer", "decimal", "text")
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, or a folder of part files that all begin with the same header line.

    Each record is one line, so Spark can split a large file across tasks. Each part file has one header. Any other
    line identical to the header is counted in ``header_copies`` and treated as data.
    """

    spark: SparkSession
    path: str
    header_line: str
    header_copies: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvFile":
        """Read the header and count its occurrences with a text scan, without parsing the lines."""
        lines_df = spark.read.text(path)
        first_row = lines_df.first()
        if first_row is None or not first_row.value:
            raise ValueError(f"{path} has no header line.")
        header_count = lines_df.filter(col("value") == first_row.value).count()
        file = cls(
            spark, path, first_row.value, header_count - len(lines_df.inputFiles())
        )
        if file.header_copies < 0:
            raise ValueError(
                f"The parts of {path} do not all begin with the same header."
            )
        if len(set(file.columns)) < len(file.columns):
            raise ValueError(f"The header of {path} names a column twice.")
        return file

    @property
    def header(self) -> list[str]:
        """The raw column names from the header line."""
        return next(csv.reader([self.header_line]))

    @property
    def columns(self) -> list[str]:
        """The lowercase column names used in tables. Unnamed columns become ``column_<n>``, numbered from 1."""
        return [
            name.lower() or f"column_{number}"
            for number, name in enumerate(self.header, 1)
        ]

    def lines(self) -> DataFrame:
        """Return all data lines in a ``line_text`` column."""
        data_df = (
            self.spark.read.text(self.path)
            .toDF("line_text")
            .filter(col("line_text") != self.header_line)
        )
        header_copies_df = self.spark.range(self.header_copies).select(
            lit(self.header_line)
        )
        return data_df.union(header_copies_df) if self.header_copies else data_df

    def declared_types(self, declared: Mapping[str, str]) -> dict[str, str]:
        """Return the declared type of each header column, defaulting to string."""
        return {name: declared.get(name, "string") for name in self.columns}

    def inferred_types(self, declared: Mapping[str, str]) -> dict[str, str]:
        """Return each header column's declared type, or infer the narrowest type that fits all its values.

        Scans the file if any column is undeclared. Lines that fail validation against the declared types are ignored.
        """
        types = self.declared_types(declared)
        if types.keys() <= declared.keys():
            return types
        valid_df = self.check(types).filter(col("reason").isNull())
        counts_df = count_field_kinds(valid_df, lit(len(self.header)))
        inferred = dict(counts_df.select("position", inferred_type()).collect())
        return {
            name: declared.get(name, inferred.get(i, "double"))
            for i, name in enumerate(self.columns)
        }

    def check(self, types: Mapping[str, str]) -> DataFrame:
        """Split the data lines and validate them against ``types``; see :func:`validate_lines`."""

        def get_positions(dtype: str) -> Column:
            return constant(
                [i for i, name in enumerate(self.columns) if types[name] == dtype],
                "array<int>",
            )

        header = constant(self.header, "array<string>")
        fast_path_pattern = build_fast_path_pattern(
            types[name] for name in self.columns
        )
        return validate_lines(
            self.lines(),
            header,
            get_positions("bigint"),
            get_positions("double"),
            fast_path_pattern,
        )

    def read(self, types: Mapping[str, str]) -> DataFrame:
        """Return each data line's typed columns, load outcome and rejection reason; see :func:`with_load_outcome`."""
        typed_columns = cast_fields(
            {name: i for i, name in enumerate(self.columns)}, types
        )
        return with_load_outcome(self.check(types), typed_columns)


def read_csv(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Read CSV files with headers, inferring the narrowest type that fits each column across all files.

    No line is dropped: one with more fields than its header is kept in full with ``load_outcome`` 'rejected'.
    """
    files = map_concurrently(spark, lambda path: CsvFile.open(spark, path), paths)
    merged_types: dict[str, str] = {}
    for types in map_concurrently(spark, lambda file: file.inferred_types({}), files):
        merged_types |= {
            name: max(
                dtype, merged_types.get(name, dtype), key=_TYPE_WIDENING_ORDER.index
            )
            for name, dtype in types.items()
        }
    return [file.read(file.declared_types(merged_types)) for file in files]


def count_field_kinds(
    lines_df: DataFrame, num_columns: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the fields of each of the ``FIELD_KINDS`` as ``<kind>_fields``, per group and column ``position``.

    ``lines_df`` must already be split into fields, and ``num_columns`` is the header's column count. Lines with more
    fields than the header are unreliable and are ignored.
    """
    valid_df = lines_df.filter(size("fields") <= num_columns)
    padded_fields = concat(
        "fields", array_repeat(lit(None).cast("string"), num_columns - size("fields"))
    )
    fields_df = valid_df.select(
        *by, posexplode(padded_fields).alias("position", "field")
    )
    classified_df = fields_df.withColumn("kind", infer_field_type(col("field")))
    counts = (
        count_if(col("kind") == kind).alias(f"{kind}_fields") for kind in FIELD_KINDS
    )
    return classified_df.groupBy(*by, "position").agg(*counts)


def inferred_type() -> Column:
    """Return the narrowest type that fits all fields counted by :func:`count_field_kinds`; DOUBLE if all missing."""
    only_integers = (col("integer_fields") > 0) & (col("decimal_fields") == 0)
    return (
        when(col("text_fields") > 0, "string")
        .when(only_integers, "bigint")
        .otherwise("double")
    )
