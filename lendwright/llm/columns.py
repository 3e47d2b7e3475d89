"""Column expressions shared by the corpus operators.

A corpus is a table with an integer ``doc_id`` and a string ``text``. NULL text is always treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

WHITESPACE = r"\x20\x09-\x0D"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with temporary ones."""
    return docs.select(doc_id(), text())


def row_key() -> Column:
    """Build a key for joining results to their source rows, even when ids are NULL or shared by different texts."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash"))


def normalize_whitespace(value: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(value, f"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))", " ")


def word_count(value: Column) -> Column:
    return regexp_count(value, lit(f"[^{WHITESPACE}]+")).cast("long")


def replace_spans(value: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``value``. Spans must be sorted, disjoint code point ranges with an exclusive ``end``."""

    def get_text_before_span(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        return substring(
            value,
            start + 1,
            coalesce(get(spans, index)["start"], length(value)) - start,
        )

    segments = transform(sequence(lit(0), size(spans)), get_text_before_span)
    return when(size(spans) > 0, array_join(segments, replacement)).otherwise(value)


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
