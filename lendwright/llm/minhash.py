"""Word shingling, MinHash signatures, and the posterior and exact similarity tests for candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from lendwright.llm.arrays import (
    odd_multipliers,
    counts_to_offsets,
    run_offsets,
    splitmix64_mix,
    segment_sums,
    run_start_mask,
    window_hashes,
)
from lendwright.llm.batches import to_utf8_buffer, rebatch_by_text_bytes
from lendwright.llm.linking import SimilarityPredicate
from lendwright.llm.words import Words

_SHINGLE_BATCH_SIZE = 1024
_BYTE_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configured by a similarity threshold and a false negative probability.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is one shingle, and a text without words has none.
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        miss_probability: Upper bound on both the probability that a pair exactly at the threshold shares no band and
            the posterior probability at which a pair is pruned. More similar pairs are far less likely to be missed.
        band_hashes: Number of hashes per band. The number of bands is derived from this and the two values above.
        batch_hashes: Number of hashes compared between pruning checks.
        batches: Maximum number of hash batches compared before a pair goes to the exact test.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_probability: float = 1e-5
    band_hashes: int = 5
    batch_hashes: int = 32
    batches: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and miss_probability between 0 and 1."
            )

    @cached_property
    def bands(self) -> int:
        band_match_probability = (self.min_percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-band_match_probability)
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative number of matching hashes for a pair to remain a candidate after each batch.

        This is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Under a uniform prior, m matches among n
        hashes make the match rate Beta(m + 1, n - m + 1), whose mass above a rate p is P(Binomial(n + 1, p) <= m).
        """
        similarity = self.min_percent / 100
        match_rate = similarity + (1 - similarity) * _BYTE_COLLISION_PROBABILITY

        def compute_min_matches(n: int) -> int:
            terms = (
                math.comb(n + 1, m) * match_rate**m * (1 - match_rate) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(
                posterior < self.miss_probability / self.batches
                for posterior in accumulate(terms)
            )

        return [
            compute_min_matches(hash_batch * self.batch_hashes)
            for hash_batch in range(1, self.batches + 1)
        ]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(texts)
        weights = odd_multipliers(self.shingle_words, seed=2)
        hashes = words.hashes()
        shingles = window_hashes(hashes, weights)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                text_hash = (hashes[start:end] * weights[: end - start]).sum(
                    keepdims=True
                )
                return splitmix64_mix(text_hash) if end > start else text_hash[:0]
            sorted_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
            return sorted_shingles[run_start_mask(sorted_shingles)]

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(words.offsets.tolist())
        ]

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and signatures, with one row per shingle set. Signatures keep one byte per hash."""
        num_band_hashes = self.bands * self.band_hashes
        signature_length = self.batches * self.batch_hashes
        permutations = odd_multipliers(
            max(num_band_hashes, signature_length), seed=3
        ).astype(np.uint32)
        minima = np.full(
            (len(sets), len(permutations)), np.iinfo(np.uint32).max, np.uint32
        )
        for row_mins, shingles in zip(minima, sets):
            values = shingles.astype(np.uint32)[:, None] | np.uint32(1)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row_mins,
                    (values[start : start + _SHINGLE_BATCH_SIZE] * permutations).min(0),
                    out=row_mins,
                )
        hashes = splitmix64_mix(minima * odd_multipliers(len(permutations), seed=4))
        band_keys = (
            hashes[:, :num_band_hashes]
            .reshape(len(sets), self.bands, self.band_hashes)
            .sum(2)
        )
        return band_keys.view(np.int64), hashes[:, -signature_length:].astype(np.uint8)

    def posterior_test(self, batch: pa.RecordBatch) -> SimilarityPredicate:
        """Build a predicate that compares ``signature`` incrementally and prunes pairs unlikely to be similar."""
        buffer, _ = to_utf8_buffer(batch["signature"])
        signatures = np.frombuffer(buffer, np.uint8).reshape(
            len(batch), self.batches, self.batch_hashes
        )

        def may_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = np.zeros(len(left), np.int64)
            is_candidate = np.ones(len(left), bool)
            for hash_batch, min_matches in enumerate(self.least_matches):
                pairs = np.flatnonzero(is_candidate)
                if not len(pairs):
                    break
                matches[pairs] += (
                    signatures[left[pairs], hash_batch]
                    == signatures[right[pairs], hash_batch]
                ).sum(1)
                is_candidate[pairs] = matches[pairs] >= min_matches
            return is_candidate

        return may_be_similar

    def exact_test(self, batch: pa.RecordBatch) -> SimilarityPredicate:
        """Build a predicate that checks exact Jaccard similarity on ``text`` for pairs that pass the posterior test."""
        may_be_similar = self.posterior_test(batch)
        sets = [
            shingles
            for chunk in rebatch_by_text_bytes([batch])
            for shingles in self.shingle_sets(chunk["text"])
        ]
        sizes = np.array([len(shingles) for shingles in sets])

        def count_shared_shingles(row: int, others: np.ndarray) -> np.ndarray:
            other_shingles = np.concatenate([sets[other] for other in others])
            nearest = sets[row].take(
                np.searchsorted(sets[row], other_shingles), mode="clip"
            )
            return segment_sums(
                nearest == other_shingles, counts_to_offsets(sizes[others]), np.int64
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = may_be_similar(left, right) & (sizes[left] > 0)
            candidates = np.flatnonzero(is_match)
            for start, end in pairwise(run_offsets(left[candidates])):
                pairs = candidates[start:end]
                row, others = left[pairs[0]], right[pairs]
                intersection = count_shared_shingles(row, others)
                is_match[pairs] = 100 * intersection >= self.min_percent * (
                    sizes[row] + sizes[others] - intersection
                )
            return is_match

        return is_similar
