"""Utilities for running vectorised code over a partition's Arrow batches in bounded-size chunks of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwright.llm.arrays import counts_to_offsets, concat_ranges, run_offsets
from lendwright.scratch import ship_library

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

SLICE_BYTES = 1 << 20
SLICE_ROWS = 256
WINDOW_SYMBOLS = 1 << 21

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array.

    With long texts, Spark's default batches use hundreds of megabytes of off-heap memory in both the JVM and the
    Python worker, so this sets a small batch size unless the session already has one configured.
    """
    spark = rows.sparkSession
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "4m"))
    ship_library(spark)
    names = rows.columns
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            to_batch(columns, output_schema)
            for columns in work(batch.rename_columns(names) for batch in batches)
        )

    # Use positional column names because mapInArrow parses a dot in a name as nested field access.
    return rows.toDF(*map(str, range(len(names)))).mapInArrow(process_partition, schema)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def take_up_to(items: Iterator, limit: int, size_fn: Callable[[Any], int]) -> list:
    """Take items from an iterator until their total size reaches or exceeds ``limit``."""
    chunk = []
    for item in items:
        chunk.append(item)
        limit -= size_fn(item)
        if limit <= 0:
            break
    return chunk


def rebatch_by_rows(
    batches: Batches, size: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` rows, for code that converts rows to Python objects."""
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def rebatch_by_text_bytes(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text`` to keep intermediate arrays small."""
    for batch in batches:
        starts = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(starts // size)):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys so that no group spans batches. Groups must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(*(numbers(rows, key) for key in keys))[-2]
        if last_group_start:
            yield rows.slice(0, last_group_start)
        pending = [rows.slice(last_group_start)]
    yield from pending


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. NULL is treated as an empty string."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def iter_symbol_windows(
    lengths: np.ndarray, gap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate in bounded-size windows over a buffer of texts separated by ``gap`` symbols.

    Yields the buffer positions of each window's symbols, and each text's offsets within the window.
    """
    offsets = counts_to_offsets(lengths)
    for start in range(0, offsets[-1], WINDOW_SYMBOLS):
        clipped = np.clip(offsets, start, start + WINDOW_SYMBOLS)
        yield concat_ranges(
            clipped[:-1] + gap * np.arange(len(lengths)), np.diff(clipped)
        ), clipped - start
