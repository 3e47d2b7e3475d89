"""A word unigram model with Laplace (add-one) smoothing, used as a baseline for stronger models."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.llm.arrays import lookup_sorted, segment_sums
from lendwright.llm.sharded_counts import ShardedCounts
from lendwright.llm.words import Words

_END_OF_TEXT = 0


class UnigramModel:
    """Counts the tokens in the given documents: ASCII lower-cased words, plus one end-of-text token per document.

    Scoring returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the sum over tokens of
    log10((count + 1) / (tokens + distinct tokens + 1)). Words are identified by 64-bit hashes. With no training
    documents, every token is unknown and the score is 0.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.counts = ShardedCounts(docs, _TokenExtractor())
        totals = self.counts.table.agg(F.sum("total"), F.sum("distinct")).first()
        self.tokens, vocab_size = (total or 0 for total in totals)
        self.scorer = _LaplaceScorer(self.tokens + vocab_size + 1)


class _TokenExtractor:
    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = Words.of(texts)
        yield np.insert(
            words.hashes(), words.offsets[1:], _END_OF_TEXT
        ), words.offsets + np.arange(len(texts) + 1)

    def family(self, keys: np.ndarray) -> np.ndarray:
        return keys


@dataclass(frozen=True)
class _LaplaceScorer:
    denominator: int
    schema = "n_tokens long, n_known long, base_score double"

    def evaluator(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda query_keys: lookup_sorted(keys, counts, query_keys).astype(
            np.float64
        )

    def totals(self, counts: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets, np.int64),
            "base_score": segment_sums(
                np.log10((counts + 1) / self.denominator), offsets, np.float64
            ),
        }
