"""Benchmark decontamination: match training text against a word-level suffix automaton of benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so matching ignores ASCII
case, spacing and punctuation. The corpus is scanned without a shuffle. Each automaton is built from at most about
``AUTOMATON_TEXT_BYTES`` of items and broadcast; larger benchmarks are partitioned and take one scan per partition.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lendwright.llm.arrays import merge_intervals, find_segment_indices, segment_sums
from lendwright.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    to_list_array,
    map_batches,
    rebatch_by_text_bytes,
)
from lendwright.llm.columns import (
    select_id_and_text,
    replace_spans,
    row_key,
    text,
    unique_column_name,
)
from lendwright.llm.joins import join_sparse
from lendwright.llm.suffix_automaton import Matches, SuffixAutomaton
from lendwright.llm.words import ALPHANUMERIC_BYTES, Words
from lendwright.operators.frames import ensure_columns
from lendwright.scratch import stored

WINDOW_WORDS = 13
COVERAGE_LIMIT = Fraction(1, 20)
AUTOMATON_TEXT_BYTES = 4 << 20

_FINDING_COLUMN_TYPES = {
    "longest_match": "long",
    "item_ids": "array<string>",
    "spans": "array<struct<start: int, end: int, start_word: int, end_word: int>>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_LIMIT,
) -> DataFrame:
    """Return one row per document describing its overlap with the benchmark items (``item_id``, ``text``).

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire shorter item.
    NULL text has no words, and items without words match nothing. Items with a NULL id match but are not listed, and
    duplicate items are listed once. Each row is evaluated independently, regardless of its id or length.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark produces no hits.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (the longest run of words matching one item, 0 if there
        are no hits), ``item_ids`` (sorted as strings), ``spans`` (the matched ranges in code points and in words), and
        ``contaminated``: whether there are hits and they cover at least ``coverage_limit`` of the words.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts, findings = select_id_and_text(docs), None
    for items in _iter_benchmark_partitions(benchmark):
        if findings is None:
            rows = ensure_columns(texts, _FINDING_COLUMN_TYPES)
        else:
            previous_findings = (
                findings.filter("n_hit > 0")
                .select("key", *_FINDING_COLUMN_TYPES)
                .distinct()
            )
            rows = join_sparse(texts, row_key(), stored(previous_findings))
        findings = _scan_benchmark_partition(
            rows.withColumn("key", row_key()), items, window
        )
    meets_threshold = (
        col("n_hit") * coverage_limit.denominator
        >= col("n_words") * coverage_limit.numerator
    )
    return findings.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_LIMIT,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the remaining texts.

    Other columns, NULL texts and duplicate rows are preserved. See ``find_contamination``.
    """
    finding_col = unique_column_name(docs, "finding")
    hits = find_contamination(docs, benchmark, window, coverage_limit).filter(
        "n_hit > 0"
    )
    findings = stored(
        hits.select(
            "key", struct("contaminated", "spans").alias(finding_col)
        ).distinct()
    )
    retained_docs = join_sparse(docs, row_key(), findings).filter(
        ~col(finding_col)["contaminated"].eqNullSafe(True)
    )
    return retained_docs.withColumn(
        "text", replace_spans(col("text"), col(finding_col)["spans"])
    ).drop(finding_col)


def _iter_benchmark_partitions(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text()
    ).distinct()
    num_partitions = math.ceil(
        (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1)
        / AUTOMATON_TEXT_BYTES
    )
    for partition_id in range(num_partitions):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        ).toArrow()


def _scan_benchmark_partition(
    rows: DataFrame, items: pa.Table, window: int
) -> DataFrame:
    """Match rows against one benchmark partition and merge the results into their existing findings."""
    driver_automaton = SuffixAutomaton(
        Words.of(items["text"].combine_chunks(), ALPHANUMERIC_BYTES), window
    )
    broadcast = rows.sparkSession.sparkContext.broadcast(
        (driver_automaton, items["item_id"].combine_chunks())
    )
    # Each slice rehashes the items' vocabulary, so make it at least as large as their text to amortise the cost.
    slice_bytes = max(SLICE_BYTES, items["text"].nbytes)

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        automaton, item_ids = broadcast.value
        for batch in rebatch_by_text_bytes(batches, slice_bytes):
            words = Words.of(batch["text"], ALPHANUMERIC_BYTES)
            matches = automaton.find(words)
            row_idx = find_segment_indices(words.offsets, matches.starts)
            longest_match = batch["longest_match"].fill_null(0).to_numpy().copy()
            np.maximum.at(longest_match, row_idx, matches.lengths)

            row_idx, states = np.unique(np.stack((row_idx, matches.states)), axis=1)
            item_idx, counts = automaton.items_of(states)
            row_idx, item_idx = np.unique(
                np.stack((np.repeat(row_idx, counts), item_idx)), axis=1
            )
            yield _merge_hit_spans(words, matches, batch["spans"]) | {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_words": np.diff(words.offsets),
                "longest_match": longest_match,
                "item_ids": batch["item_ids"],
                "new_ids": to_list_array(
                    item_ids.take(item_idx),
                    np.searchsorted(row_idx, np.arange(len(batch) + 1)),
                ),
            }

    findings_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _FINDING_COLUMN_TYPES.items()
    )
    key_type = "struct<doc_id: long, text_hash: long>"
    schema = f"doc_id long, n_words long, n_hit long, {findings_ddl}, new_ids array<string>, key {key_type}"
    all_ids = array_sort(
        array_compact(array_union(coalesce("item_ids", "new_ids"), "new_ids"))
    )
    return (
        map_batches(rows, scan_batches, schema)
        .withColumn("item_ids", all_ids)
        .drop("new_ids")
    )


def _merge_hit_spans(
    words: Words, matches: Matches, previous_spans: pa.ListArray
) -> dict:
    doc_offsets = np.repeat(
        words.offsets[:-1], previous_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_intervals(
        np.append(
            matches.starts,
            doc_offsets + previous_spans.flatten().field("start_word").to_numpy(),
        ),
        np.append(
            matches.ends,
            doc_offsets + previous_spans.flatten().field("end_word").to_numpy(),
        ),
    )
    row_idx = find_segment_indices(words.offsets, starts)
    offsets = np.searchsorted(starts, words.offsets)
    fields = {
        "start": words.code_points(words.starts[starts], row_idx),
        "end": words.code_points(words.ends[ends - 1], row_idx),
        "start_word": starts - words.offsets[row_idx],
        "end_word": ends - words.offsets[row_idx],
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "n_hit": segment_sums(ends - starts, offsets, np.int64),
        "spans": to_list_array(spans, offsets),
    }
