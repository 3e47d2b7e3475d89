"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted arrays of n-gram hashes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from lendwright.llm.arrays import (
    lookup_sorted,
    odd_multipliers,
    segment_sums,
    sum_by_key,
)
from lendwright.llm.batches import iter_symbol_windows

_CODE_POINTS = 0x110000
# Normalise digits and whitespace, since the specific character carries no language signal.
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"000000000     ")


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: the distinct n-grams as rows of code points, the index of the n-gram ending at
    each character, and the start offset of each text."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def character_ngrams(texts: Sequence[str], order: int) -> Iterator[Ngrams]:
    """Yield the n-gram ending at each character of the lower-cased texts, in bounded-size chunks."""
    lowered = [text.lower() for text in texts]
    padding = " " * (order - 1)
    normalized = (
        "".join(padding + text for text in lowered)
        .encode()
        .translate(_NORMALIZATION_TABLE)
        .decode()
    )
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    for positions, offsets in iter_symbol_windows(
        np.array([len(text) for text in lowered], np.int64), gap=order - 1
    ):
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        codes, distinct = pd.factorize(
            _hash_ngrams(windows[positions[0] : positions[-1] + 1])[
                positions - positions[0]
            ]
        )
        distinct_positions = np.empty(len(distinct), np.int64)
        distinct_positions[codes] = positions
        yield Ngrams(windows[distinct_positions], codes, offsets)


class _NgramLevel(NamedTuple):
    grams: np.ndarray
    discounted_shares: np.ndarray
    contexts: np.ndarray
    lower_order_weights: np.ndarray


class KneserNey:
    """Character model built from the distinct highest-order n-grams (rows of code points) and their counts.

    Lower orders use continuation counts: the number of distinct preceding characters. Each order has one discount,
    estimated from n-grams seen once or twice. The lowest order is interpolated with a uniform code point distribution.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self.orders: list[_NgramLevel] = []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            hashes = _hash_ngrams(ngrams)
            context_hashes = _hash_ngrams(ngrams[:, :-1])
            contexts, totals, num_successors = sum_by_key(
                context_hashes, counts, np.ones_like(counts)
            )
            probs = (counts - discount) / lookup_sorted(
                contexts, totals, context_hashes
            )
            sort_idx = np.argsort(hashes)
            self.orders.insert(
                0,
                _NgramLevel(
                    hashes[sort_idx],
                    probs[sort_idx],
                    contexts,
                    discount * num_successors / totals,
                ),
            )
            _, first_idx, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        return next(_probabilities([self], ngrams))


def cross_entropies(
    models: Sequence[KneserNey], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies in bits per character, shaped (texts, models), and the character count of each text."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for distinct, codes, offsets in character_ngrams(texts, len(models[0].orders)):
        lengths += np.diff(offsets)
        for model_idx, probs in enumerate(_probabilities(models, distinct)):
            bits[:, model_idx] -= segment_sums(
                np.log2(probs)[codes], offsets, np.float64
            )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _probabilities(
    models: Sequence[KneserNey], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Interpolate probabilities from the lowest order up. Hashes are deduplicated and sorted once for all models."""
    suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
    queries = [
        [
            np.unique(_hash_ngrams(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in suffixes
    ]
    for model in models:
        probs = np.full(len(ngrams), 1 / _CODE_POINTS)
        for level, ((hashes, ngram_idx), (contexts, context_idx)) in zip(
            model.orders, queries
        ):
            probs *= lookup_sorted(
                level.contexts, level.lower_order_weights, contexts, default=1
            )[context_idx]
            probs += lookup_sorted(level.grams, level.discounted_shares, hashes)[
                ngram_idx
            ]
        yield probs


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points, multiplier in zip(
        ngrams.T, odd_multipliers(ngrams.shape[1], seed=6)
    ):
        hashes += code_points * multiplier
    return hashes
