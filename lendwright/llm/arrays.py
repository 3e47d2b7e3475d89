"""NumPy utilities for ragged arrays, stored as flat values with ``offsets`` marking the start of each row."""

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sums of each integer column."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    offsets = run_offsets(sorted_keys)
    return sorted_keys[offsets[:-1]], *(
        segment_sums(values[order], offsets, np.int64) for values in columns
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float = 0
) -> np.ndarray:
    """Look up the value, or row of values, for each query key by binary search. Missing keys get ``default``."""
    if not len(sorted_keys):
        return np.full((len(queries), *values.shape[1:]), default, values.dtype)
    index = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    result = values[index]
    result[sorted_keys[index] != queries] = default
    return result


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge those that overlap. Adjacent intervals are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_new_interval], running_max_end[np.roll(is_new_interval, -1)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``len(weights)`` consecutive hashes."""
    num_windows = max(len(hashes) - len(weights) + 1, 0)
    return splitmix64_mix(
        sum(
            hashes[offset : offset + num_windows] * weight
            for offset, weight in enumerate(weights)
        )
    )


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines and NumPy versions."""
    return splitmix64_mix(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
