"""Distributed count-based language models that train on a full corpus and need not fit on one machine.

Counts are stored in a table with one row per shard; neither counts nor vocabularies are broadcast. For scoring,
documents are hash-partitioned into chunks. Each chunk looks up its distinct events in the shards and sums the results
per document. An event is sent only once per chunk for counting or lookup, whatever its frequency, avoiding hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from lendwright.llm.arrays import run_offsets, sum_by_key
from lendwright.llm.batches import (
    Batches,
    Columns,
    arrow_schema,
    map_batches,
    take_up_to,
    rebatch_by_text_bytes,
    to_batch,
)
from lendwright.llm.columns import select_id_and_text, text
from lendwright.operators.frames import union_all
from lendwright.scratch import stored

CHUNK_BYTES = 16 << 20
_TEXT_BYTES_PER_SHARD = 64 << 20
_FEWEST_SHARDS, _MOST_SHARDS = 32, 8192
_MAX_BUFFERED_KEYS = 1 << 21
_REQUEST_BYTES = 1 << 18
_CELL_SCHEMA = "model int, shard int, chunk long, keys binary, values binary"


class EventExtractor(Protocol):
    """Extracts the events that a model counts from text, as unsigned 64-bit keys."""

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all event keys in one or more batches, along with the offsets that delimit each text's keys."""

    def family(self, keys: np.ndarray) -> np.ndarray:
        """Return a partitioning hash that is equal for keys whose counts must be colocated in one shard."""


class Scorer(Protocol):
    """Converts counts to per-event values and aggregates them into additive per-text columns."""

    schema: str

    def evaluator(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps keys to doubles, given one shard's sorted keys and counts."""

    def totals(self, values: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Aggregate event values into the ``schema`` columns for each text."""


class ShardedCounts:
    """Event counts for a corpus. ``table`` has one row per shard, including its ``distinct`` and ``total`` counts."""

    def __init__(self, docs: DataFrame, extractor: EventExtractor) -> None:
        texts = docs.select(text())
        n_shards = min(
            max(_total_bytes(texts) // _TEXT_BYTES_PER_SHARD, _FEWEST_SHARDS),
            _MOST_SHARDS,
        )

        def count_events(batches: Batches) -> Iterator[Columns]:
            batch_counts = (
                np.unique(keys, return_counts=True)
                for keys in _iter_event_keys(batches, extractor)
            )
            for keys, counts in _merge_counts(batch_counts, _MAX_BUFFERED_KEYS):
                indices_by_shard = _partition_by_shard(extractor.family(keys), n_shards)
                yield {
                    "shard": list(indices_by_shard),
                    "keys": [
                        _pack(keys[indices]) for indices in indices_by_shard.values()
                    ],
                    "values": [
                        _pack(counts[indices]) for indices in indices_by_shard.values()
                    ],
                }

        def merge_shard_counts(batches: Batches) -> Iterator[Columns]:
            for shard, cells in groupby(_iter_records(batches), itemgetter("shard")):
                ((keys, counts),) = _merge_counts(map(_unpack_counts, cells), math.inf)
                stats = {"distinct": [len(keys)], "total": [counts.sum()]}
                yield {
                    "shard": [shard],
                    "keys": [_pack(keys)],
                    "values": [_pack(counts)],
                    **stats,
                }

        schema = "shard int, keys binary, values binary"
        partial_counts = (
            map_batches(texts, count_events, schema)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        self.table = stored(
            map_batches(
                partial_counts,
                merge_shard_counts,
                f"{schema}, distinct long, total long",
            )
        )
        self.events, self.shards = extractor, n_shards

    def summed_by(self, key_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Group events by ``key_fn`` and return the total ``count`` for each resulting ``key``."""

        def sum_shard_counts(batches: Batches) -> Iterator[Columns]:
            for keys, counts in map(_unpack_counts, _iter_records(batches)):
                yield dict(
                    zip(
                        ("key", "count"),
                        sum_by_key(key_fn(keys).astype(np.int64), counts),
                    )
                )

        return (
            map_batches(self.table, sum_shard_counts, "key long, count long")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )


class LanguageModel(Protocol):
    counts: ShardedCounts
    scorer: Scorer


def score_documents(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Return ``doc_id`` and every model's score columns for each document. Texts are shuffled once for all models.

    NULL text is scored as an empty string. Rows are scored independently, regardless of id or length, and identical
    texts get identical scores. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    n_chunks = max(
        math.ceil(_total_bytes(texts) / CHUNK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    chunked_docs = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), lit(n_chunks))
    ).groupBy("chunk")
    return _aggregate_scores(
        chunked_docs,
        _resolve_lookup_requests(_build_lookup_requests(chunked_docs, models), models),
        models,
    )


def _build_lookup_requests(
    chunked_docs: GroupedData, models: Sequence[LanguageModel]
) -> DataFrame:
    """Build one request per chunk, model and shard, containing the chunk's distinct event keys for that shard."""
    model_specs = [(model.counts.events, model.counts.shards) for model in models]
    pa_schema = arrow_schema(_CELL_SCHEMA)

    def build_chunk_requests(docs: pa.Table) -> pa.Table:
        requests, chunk = [], docs["chunk"][0].as_py()
        for model_id, (extractor, n_shards) in enumerate(model_specs):
            keys = np.sort(
                pd.unique(
                    np.concatenate(
                        [
                            pd.unique(keys)
                            for keys in _iter_event_keys(docs.to_batches(), extractor)
                        ]
                    )
                )
            )
            for shard, indices in _partition_by_shard(
                extractor.family(keys), n_shards
            ).items():
                requests.append(
                    {
                        "model": model_id,
                        "shard": shard,
                        "chunk": chunk,
                        "keys": _pack(keys[indices]),
                    }
                )
        return pa.Table.from_pylist(requests, pa_schema)

    return chunked_docs.applyInArrow(build_chunk_requests, _CELL_SCHEMA)


def _resolve_lookup_requests(
    requests: DataFrame, models: Sequence[LanguageModel]
) -> DataFrame:
    """Populate ``values`` for each request. A task loads one shard at a time and streams through its requests."""
    scorers = [model.scorer for model in models]
    pa_schema = arrow_schema(_CELL_SCHEMA)

    def resolve_batches(batches: Batches) -> Iterator[Columns]:
        for (model_id, _), cells in groupby(
            _iter_records(batches), itemgetter("model", "shard")
        ):
            evaluate = scorers[model_id].evaluator(
                np.empty(0, np.uint64), np.empty(0, np.int64)
            )
            while request_batch := take_up_to(
                cells, _REQUEST_BYTES, lambda cell: len(cell["keys"])
            ):
                if request_batch[0]["chunk"] is None:
                    evaluate = scorers[model_id].evaluator(
                        *_unpack_counts(request_batch.pop(0))
                    )
                if keys := [_unpack(cell["keys"], np.uint64) for cell in request_batch]:
                    values = np.split(
                        evaluate(np.concatenate(keys)),
                        np.cumsum([len(cell_keys) for cell_keys in keys]),
                    )
                    responses = [
                        cell | {"values": _pack(cell_values)}
                        for cell, cell_values in zip(request_batch, values)
                    ]
                    yield pa.RecordBatch.from_pylist(responses, pa_schema)

    # Count rows have a NULL chunk, so they sort before the lookup requests for the same shard.
    count_tables = [
        model.counts.table.selectExpr(
            f"{model_id} AS model",
            "shard",
            "CAST(NULL AS long) AS chunk",
            "keys",
            "values",
        )
        for model_id, model in enumerate(models)
    ]
    combined_df = union_all([requests, *count_tables]).repartition("model", "shard")
    return map_batches(
        combined_df.sortWithinPartitions("model", "shard", "chunk"),
        resolve_batches,
        _CELL_SCHEMA,
    )


def _aggregate_scores(
    chunked_docs: GroupedData, responses: DataFrame, models: Sequence[LanguageModel]
) -> DataFrame:
    model_specs = [(model.counts.events, model.scorer) for model in models]
    schema = ", ".join(["doc_id long", *(model.scorer.schema for model in models)])
    pa_schema = arrow_schema(schema)

    def score_chunk(docs: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        cells, results = chunk_responses.to_pylist(), []
        lookups = [
            _build_lookup([cell for cell in cells if cell["model"] == model_id])
            for model_id in range(len(model_specs))
        ]
        for batch in rebatch_by_text_bytes(docs.to_batches()):
            columns = {"doc_id": batch["doc_id"]}
            for (extractor, scorer), lookup in zip(model_specs, lookups):
                for keys, offsets in extractor.of(batch["text"]):
                    for name, total in scorer.totals(lookup(keys), offsets).items():
                        columns[name] = columns.get(name, 0) + total
            results.append(to_batch(columns, pa_schema))
        return pa.Table.from_batches(results, pa_schema)

    return chunked_docs.cogroup(responses.groupBy("chunk")).applyInArrow(
        score_chunk, schema
    )


def _iter_event_keys(
    batches: Batches, extractor: EventExtractor
) -> Iterator[np.ndarray]:
    return (
        keys
        for batch in rebatch_by_text_bytes(batches)
        for keys, _ in extractor.of(batch["text"])
    )


def _total_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts count toward chunk size."""
    return texts.agg(F.sum(octet_length("text") + 32)).first()[0] or 0


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _partition_by_shard(hashes: np.ndarray, n_shards: int) -> dict[int, np.ndarray]:
    """Return the indices assigned to each shard, preserving input order."""
    shard_ids = (hashes % np.uint64(n_shards)).astype(np.uint16)
    order = np.argsort(shard_ids, kind="stable")
    return {
        int(shard_ids[order[start]]): order[start:end]
        for start, end in pairwise(run_offsets(shard_ids[order]))
    }


def _merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]], flush_threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Incrementally merge (keys, counts) pairs, flushing whenever a merged result reaches ``flush_threshold`` keys."""
    buffer, n_buffered, merge_threshold = [], 0, _MAX_BUFFERED_KEYS
    for keys, counts in partial_counts:
        buffer.append((keys, counts))
        n_buffered += len(keys)
        if n_buffered >= merge_threshold:
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
            if len(buffer[0][0]) >= flush_threshold:
                yield buffer.pop()
            n_buffered = sum(len(keys) for keys, _ in buffer)
            merge_threshold = max(2 * n_buffered, _MAX_BUFFERED_KEYS)
    if buffer:
        yield sum_by_key(*map(np.concatenate, zip(*buffer)))


def _build_lookup(cells: list[dict]) -> Callable[[np.ndarray], np.ndarray]:
    index = pd.Index(
        np.concatenate([_unpack(cell["keys"], np.uint64) for cell in cells])
    )
    values = np.concatenate([_unpack(cell["values"], np.float64) for cell in cells])
    return lambda keys: values[index.get_indexer(keys)]


def _unpack_counts(cell: dict) -> tuple[np.ndarray, np.ndarray]:
    return _unpack(cell["keys"], np.uint64), _unpack(cell["values"], np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit values. Byte shuffling helps sorted keys and small counts compress well."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )
