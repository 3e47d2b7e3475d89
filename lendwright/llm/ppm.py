"""Byte-level prediction by partial matching (PPM), pretrained on a corpus, with escape method D and full exclusion.

Each byte is encoded in the longest context in which it was observed. Every longer context emits an escape, and the
bytes it predicts are excluded from lower orders. If the t non-excluded bytes in a context have a total count of n, a
byte with count c has probability (c - 1/2) / n and the escape has t / 2n. Below order 0, the model is uniform over all
non-excluded bytes. A sentinel byte that never occurs in UTF-8 pads the initial context and marks the end of a text.

The context trie is stored as sorted arrays, level by level. An n-gram is a context plus the next byte, packed with the
oldest byte least significant, so dropping that byte gives the parent. Each subtree under a two-byte context is stored
in a single shard. The two levels above it have at most 65,536 n-grams and are available to every shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendwright.llm.arrays import (
    lookup_sorted,
    splitmix64_mix,
    segment_sums,
    sum_by_key,
)
from lendwright.llm.batches import iter_symbol_windows, to_utf8_buffer
from lendwright.llm.sharded_counts import ShardedCounts
from lendwright.llm.words import sliding_uint64

_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256


class PpmModel:
    """PPM model trained on every byte of the given documents, with a maximum context of ``order`` bytes (2 to 7).

    Scoring returns ``score``, the log10 probability of the text and its end marker, and ``n_symbols``, the byte length
    plus one. The code length in bits is ``-score / log10(2)``. With no training data, every symbol costs eight bits.
    """

    def __init__(self, docs: DataFrame, order: int = 4) -> None:
        if not 2 <= order <= 7:
            raise ValueError("The order must lie between 2 and 7.")
        self.counts = ShardedCounts(docs, _NgramExtractor(order))
        bigrams = self.counts.summed_by(
            lambda ngrams: _drop_oldest_bytes(ngrams, order - 1)
        ).toArrow()
        self.scorer = _PpmScorer(
            order,
            *sum_by_key(
                bigrams["key"].to_numpy().astype(np.uint64), bigrams["count"].to_numpy()
            )
        )


@dataclass(frozen=True)
class _NgramExtractor:
    order: int

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buffer, offsets = to_utf8_buffer(texts)
        padded = (
            _BOUNDARY * self.order + buffer[start:end] + _BOUNDARY
            for start, end in pairwise(offsets.tolist())
        )
        windows = sliding_uint64(b"".join(padded))
        for positions, text_offsets in iter_symbol_windows(
            np.diff(offsets) + 1, gap=self.order
        ):
            yield _keep_oldest_bytes(windows[positions], self.order + 1), text_offsets

    def family(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64_mix(
            _keep_oldest_bytes(_drop_oldest_bytes(keys, self.order - 2), 2)
        )


class _Level:
    """One level of the context trie, holding the contexts of a given length.

    For each context, ``statistics`` holds its total count, the number of distinct next bytes, and the total count of
    those bytes in the parent context, which is the count excluded from the parent after an escape.
    """

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: "_Level | None",
    ) -> None:
        self.order = order
        self.grams = ngrams
        self.counts = counts
        parent_counts = (
            lookup_sorted(parent.grams, parent.counts, _drop_oldest_bytes(ngrams, 1))
            if parent
            else counts
        )
        self.contexts, *totals = sum_by_key(
            _keep_oldest_bytes(ngrams, order),
            counts,
            np.ones_like(counts),
            parent_counts,
        )
        self.statistics = np.column_stack(totals)


@dataclass(frozen=True)
class _PpmScorer:
    order: int
    pairs: np.ndarray
    pair_counts: np.ndarray
    schema = "score double, n_symbols long"

    def evaluator(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        root = _Level(
            0, *sum_by_key(_drop_oldest_bytes(self.pairs, 1), self.pair_counts), None
        )
        levels = [root, _Level(1, self.pairs, self.pair_counts, root)]
        for order in range(2, self.order + 1):
            levels.append(
                _Level(
                    order,
                    *sum_by_key(_drop_oldest_bytes(ngrams, self.order - order), counts),
                    levels[-1]
                )
            )
        return lambda query_ngrams: np.log10(_probabilities(levels, query_ngrams))

    def totals(
        self, log_probabilities: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "score": segment_sums(log_probabilities, offsets, np.float64),
            "n_symbols": np.diff(offsets),
        }


def _probabilities(levels: list[_Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last byte given its context. Any byte observed in a context was also
    observed in its parent, so exclusions depend only on the most recently escaped context.
    """
    probabilities = np.ones(len(ngrams))
    pending_indices = np.arange(len(ngrams))
    excluded_count = n_excluded_symbols = np.zeros(len(ngrams), np.int64)
    for level in reversed(levels):
        context_count, n_symbols, count_in_parent = lookup_sorted(
            level.contexts, level.statistics, _keep_oldest_bytes(ngrams, level.order)
        ).T
        count = lookup_sorted(level.grams, level.counts, ngrams)
        remaining_count = context_count - excluded_count
        numerator = np.where(
            count > 0, count - 0.5, (n_symbols - n_excluded_symbols) / 2
        )
        probabilities[pending_indices] *= np.divide(
            numerator,
            remaining_count,
            out=np.ones(len(ngrams)),
            where=remaining_count > 0,
        )
        is_escape = count == 0
        pending_indices = pending_indices[is_escape]
        ngrams = _drop_oldest_bytes(ngrams[is_escape], 1)
        excluded_count = count_in_parent[is_escape]
        n_excluded_symbols = n_symbols[is_escape]
    probabilities[pending_indices] /= _ALPHABET_SIZE - n_excluded_symbols
    return probabilities


def _drop_oldest_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams >> np.uint64(8 * n_bytes)


def _keep_oldest_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * n_bytes) - 1)
