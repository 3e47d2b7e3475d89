"""Span-level deduplication using sliding windows of consecutive sentences.

The first pass hashes every span and groups the hashes across the corpus to find each span's first document. The
second pass removes the sentences covered by later occurrences. Only hashes are shuffled for the full corpus; a
document's text is shuffled only if it contains a span that first occurs in another document.

Where sentences are so long that sentence-aligned spans could miss a duplicate passage, word n-grams are spans too.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import LongType, StructField, StructType

from lendwright.llm.arrays import (
    odd_multipliers,
    counts_to_offsets,
    concat_ranges,
    splitmix64_mix,
    find_segment_indices,
    segment_sums,
    run_start_mask,
    window_hashes,
)
from lendwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    to_utf8_buffer,
    rebatch_by_text_bytes,
)
from lendwright.llm.columns import doc_id, select_id_and_text, unique_column_name
from lendwright.llm.joins import filter_by_group_totals, join_sparse
from lendwright.llm.words import Words
from lendwright.scratch import Scratch, stored

COUNT_COLUMNS = ("n_sentences", "n_removed_sentences", "n_words", "n_removed_words")
WINNOWING_SEED = 6

_TERMINATORS = list(b".!?")
_CLOSERS = list(b"\"')]")
(_BY_PLACE,) = odd_multipliers(1, seed=5)


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds. Spans are the shortest qualifying runs of sentences that start or end at each sentence.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing
    quote or bracket. Spans are equal if their words match after ASCII lower-casing. They are compared by 64-bit hash.

    If a passage of ``passage_words`` consecutive words has no such run strictly inside it, its n-gram of length
    ``enough_words`` with the smallest hash is a span. Neither selection depends on the surrounding text, so all
    verbatim occurrences of a passage share a span, regardless of where in a sentence they begin.

    Attributes:
        sentences: Target number of sentences per span.
        min_words: Runs of short sentences are extended to this many words, since shorter runs repeat by chance.
        enough_words: A run with this many words is a span even if it has fewer sentences.
        passage_words: A duplicate passage of this many words is guaranteed to be detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.enough_words <= self.passage_words:
            raise ValueError("enough_words must lie between 1 and passage_words.")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return all documents, removing from ``text`` every occurrence of a span after its first.

    Occurrences are ordered by ``doc_id`` and then by position, so duplicates within a document are removed too. Adds
    ``COUNT_COLUMNS``, replacing existing columns with those names; all other columns pass through. A NULL text stays
    NULL, and a text with every sentence removed becomes empty. A row with a NULL id is deduplicated only against
    itself, and rows that share an id are not deduplicated against each other. Empty input gives empty output. A
    partially removed sentence keeps its remaining words and does not count as removed.
    """

    def extract_spans(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            spans = _Spans(batch["text"], rule)
            is_first = ~spans.seen_before(np.empty(0, np.int64), np.empty(0, np.int64))
            yield {
                "doc_id": batch["doc_id"].take(spans.row[is_first]),
                "span": spans.hashes[is_first],
            }

    with Scratch(docs.sparkSession) as scratch:
        spans = map_batches(
            select_id_and_text(docs).filter("doc_id IS NOT NULL"),
            extract_spans,
            "doc_id long, span long",
        )
        aggs = {"first": F.min("doc_id"), "last": F.max("doc_id")}
        is_shared = col("first") < col("last")
        shared = filter_by_group_totals(
            scratch.store(spans), ["span"], "doc_id", is_shared, scratch.store, **aggs
        )
        dup_col = unique_column_name(docs, "lost_spans")
        duplicates = stored(
            shared.filter("doc_id > first")
            .groupBy("doc_id")
            .agg(collect_set("span").alias(dup_col))
        )

    def remove_duplicates(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            spans = _Spans(batch["text"], rule)
            row_indices = np.repeat(
                np.arange(len(batch)),
                batch[dup_col].value_lengths().fill_null(0).to_numpy(),
            )
            is_duplicate = spans.seen_before(
                row_indices, batch[dup_col].flatten().to_numpy()
            )
            yield dict(zip(batch.column_names, batch.columns)) | spans.without(
                is_duplicate
            )

    base_df = docs.drop(*COUNT_COLUMNS)
    schema = StructType(
        [*base_df.schema, *(StructField(name, LongType()) for name in COUNT_COLUMNS)]
    )
    return map_batches(
        join_sparse(base_df, doc_id(), duplicates), remove_duplicates, schema
    )


class _Spans:
    """The spans in a batch of texts, each with a row index, word range and hash. Equal spans are in text order."""

    def __init__(self, texts: pa.Array, rule: SpanRule) -> None:
        self._texts, self._words = texts, Words.of(texts)
        self._sentence_words = np.append(
            np.flatnonzero(_sentence_start_mask(self._words)), len(self._words.starts)
        )
        self._text_sentences = np.searchsorted(
            self._sentence_words, self._words.offsets
        )
        word_hashes = self._words.hashes()
        runs = self._runs(rule)
        sentence_hashes = _hash_runs(
            word_hashes, self._sentence_words[:-1], self._sentence_words[1:]
        )
        starts, ends = (self._sentence_words[bounds] for bounds in runs)
        passage_starts = _find_passages_without_run(
            self._words, starts, ends, rule.passage_words
        )
        ngram_starts, ngram_hashes = _winnow_fingerprints(
            word_hashes, passage_starts, rule
        )

        self._starts = np.append(starts, ngram_starts)
        self._ends = np.append(ends, ngram_starts + rule.enough_words)
        self.row = find_segment_indices(self._words.offsets, self._starts)
        self.hashes = np.append(_hash_runs(sentence_hashes, *runs), ngram_hashes).view(
            np.int64
        )

    def seen_before(self, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of spans that occur earlier in the same text or match one of the given (row, hash) pairs."""
        all_rows = np.append(rows, self.row)
        all_hashes = np.append(hashes, self.hashes)
        order = np.lexsort((all_hashes, all_rows))
        seen = np.empty(len(all_rows), bool)
        seen[order] = ~run_start_mask(all_rows[order], all_hashes[order])
        return seen[len(rows) :]

    def without(self, mask: np.ndarray) -> Columns:
        """Return the texts with the masked spans and their trailing whitespace removed, plus ``COUNT_COLUMNS``."""
        words = self._words
        n_words = len(self._words.starts)
        n_starts, n_ends = (
            np.bincount(bounds[mask], minlength=n_words + 1)
            for bounds in (self._starts, self._ends)
        )
        removed = np.cumsum(n_starts - n_ends)[:-1] > 0
        removed_words = segment_sums(removed, words.offsets, np.int64)

        texts, (content, _) = self._texts.to_pylist(), to_utf8_buffer(self._texts)
        for row in np.flatnonzero(removed_words):
            row_slice = slice(*words.offsets[row : row + 2])
            changes = run_start_mask(removed[row_slice])
            bounds = [
                words.text_offsets[row],
                *words.starts[row_slice][changes][1:],
                words.text_offsets[row + 1],
            ]
            parts = (
                content[start:end]
                for (start, end), drop in zip(
                    pairwise(bounds), removed[row_slice][changes]
                )
                if not drop
            )
            texts[row] = b"".join(parts).rstrip().decode()
        is_fully_removed = segment_sums(
            removed, self._sentence_words, np.int64
        ) == np.diff(self._sentence_words)
        removed_sentences = segment_sums(
            is_fully_removed, self._text_sentences, np.int64
        )
        counts = (
            np.diff(self._text_sentences),
            removed_sentences,
            np.diff(words.offsets),
            removed_words,
        )
        return {"text": texts, **dict(zip(COUNT_COLUMNS, counts))}

    def _runs(self, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = self._sentence_words
        bounds = np.arange(len(self._sentence_words))

        def find_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets + n_words)

        def find_starts(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets - n_words, "right") - 1

        ends = np.minimum(
            np.maximum(bounds + rule.sentences, find_ends(rule.min_words)),
            find_ends(rule.enough_words),
        )
        starts = np.maximum(
            np.minimum(bounds - rule.sentences, find_starts(rule.min_words)),
            find_starts(rule.enough_words),
        )
        starts = np.append(bounds[:-1], starts[1:])
        ends = np.append(ends[:-1], bounds[1:])
        in_one_text = find_segment_indices(
            self._text_sentences, starts
        ) == find_segment_indices(self._text_sentences, ends - 1)
        run_keys = np.sort((starts * len(bounds) + ends)[in_one_text])
        return np.divmod(run_keys[run_start_mask(run_keys)], len(bounds))


def _sentence_start_mask(words: Words) -> np.ndarray:
    content = np.frombuffer(words.content, np.uint8)
    last_byte = content[words.ends - 1]
    prev_byte = content[np.maximum(words.ends - 2, words.starts)]
    is_start = np.append(
        True,
        np.isin(
            np.where(np.isin(last_byte, _CLOSERS), prev_byte, last_byte), _TERMINATORS
        ),
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(content == ord("\n")))] = True
    is_start[words.offsets] = True
    return is_start[:-1]


def _find_passages_without_run(
    words: Words, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the start index of each ``size``-word passage within a text that has no run strictly inside it."""
    passage_starts = np.arange(len(words.starts))
    earliest_end = np.full(len(passage_starts) + 1, len(passage_starts))
    np.minimum.at(earliest_end, starts, ends)
    earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
    text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
    return passage_starts[
        passage_starts + size <= np.minimum(earliest_end[1:], text_end)
    ]


def _winnow_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Winnow the passages at ``starts`` (Schleimer et al., 2003) and return the selected n-grams' starts and hashes."""
    hashes = window_hashes(
        word_hashes, odd_multipliers(rule.enough_words, seed=WINNOWING_SEED)
    )
    selected = starts
    for shift in range(1, rule.passage_words - rule.enough_words + 1):
        selected = np.where(
            hashes[starts + shift] < hashes[selected], starts + shift, selected
        )
    selected = selected[run_start_mask(selected)]
    return selected, hashes[selected]


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Combine each run of hashes into a single order-sensitive hash."""
    counts = ends - starts
    positions = concat_ranges(np.zeros_like(counts), counts)
    mixed = splitmix64_mix(
        hashes[np.repeat(starts, counts) + positions]
        + positions.view(np.uint64) * _BY_PLACE
    )
    return segment_sums(mixed, counts_to_offsets(counts), np.uint64)
