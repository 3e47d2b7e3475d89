"""Aggregate binned rows into histograms for one tree's open nodes, and find the best splits from them.

Statistics (``tallies``) are stored as complex numbers, so a single addition updates both the weight (real part) and
the row count (imaginary part).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from lendwright.model.voting import take_unchecked

# Rows with a bin index <= ``bin`` go left. ``own`` and ``sides`` hold per-class statistics for the node and its children.
SPLIT_DTYPE = np.dtype(
    [
        ("column", "i4"),
        ("bin", "u2"),
        ("gain", "f8"),
        ("own", "c16", 2),
        ("sides", "c16", (2, 2)),
    ]
)


class BinnedBlock:
    """A columnar block of binned rows, with each row's label and its statistics before bootstrap sampling.

    The bin and label are combined into the row's cell index in the column's histogram, which is the same for all trees.
    """

    def __init__(self, bins: np.ndarray, labels: np.ndarray, stats: np.ndarray) -> None:
        self.cells = bins.astype(np.min_scalar_type(2 * int(bins.max(initial=0)) + 1))
        self.tallies = stats
        self.cells += self.cells
        self.cells += labels.view(np.uint8)


class Frontier(NamedTuple):
    """A partially built tree, with the candidate columns, their bin counts and the statistics of each ``open`` node.

    A right child is stored directly after its ``left`` sibling. A leaf is its own left child and routes all rows there.
    """

    left: np.ndarray
    column: np.ndarray
    bin: np.ndarray
    depth: int
    open: np.ndarray
    tried: np.ndarray
    widths: np.ndarray
    tallies: np.ndarray

    def count(self, blocks: Iterable[tuple[BinnedBlock, np.ndarray]]) -> np.ndarray:
        """Aggregate statistics by candidate column, open node, bin and class.

        Each block is paired with the tree's bootstrap counts for its rows. Blocks are aggregated separately, one
        candidate column at a time, in a buffer small enough to fit in the CPU cache.
        """
        starts = 2 * self._starts()
        sizes = 2 * self.widths.sum(axis=0, dtype=np.intp)
        histograms = np.zeros(sizes.sum(), dtype=complex)
        buffer = np.empty(sizes.max(), dtype=complex)
        columns = self.tried.T.astype(np.intp, order="C")
        offsets = np.ascontiguousarray(starts - starts[:, :1])
        segments = list(zip(columns, offsets, np.split(histograms, starts[1:, 0])))
        left = self.left.astype(np.intp)
        column = self.column.astype(np.intp)
        node_to_position = np.full(len(self.left), -1)
        node_to_position[self.open] = np.arange(len(self.open))
        for block, sample_counts in blocks:
            cells = block.cells
            num_rows = len(block.tallies)
            row_ids = np.flatnonzero(sample_counts > 0)
            max_left_cell = np.minimum(
                2 * self.bin.astype(np.intp) + 1, np.iinfo(cells.dtype).max
            ).astype(cells.dtype)
            column_starts = column * num_rows
            node_ids = np.zeros(len(row_ids), dtype=np.intp)
            for _ in range(self.depth):
                goes_right = _gather_column_values(
                    cells, column_starts, node_ids, row_ids
                ) > take_unchecked(max_left_cell, node_ids)
                node_ids = take_unchecked(left, node_ids)
                node_ids += goes_right
            positions = take_unchecked(node_to_position, node_ids)
            if len(active := np.flatnonzero(positions >= 0)) < len(row_ids):
                row_ids = take_unchecked(row_ids, active)
                positions = take_unchecked(positions, active)
            sample_stats = take_unchecked(sample_counts, row_ids) * take_unchecked(
                block.tallies, row_ids
            )
            for candidate_cols, node_offsets, total in segments:
                row_cells = _gather_column_values(
                    cells, candidate_cols * num_rows, positions, row_ids
                )
                partial = buffer[: len(total)]
                indices = take_unchecked(node_offsets, positions)
                indices += row_cells
                partial.view(np.uint8).fill(0)
                np.add.at(partial, indices, sample_stats)
                total += partial
        return histograms

    def best_splits(self, histograms: np.ndarray, min_leaf_rows: int) -> np.ndarray:
        """Return the first split with the highest Gini gain per open node. The gain is negative if no split is valid."""
        starts = self._starts().T.ravel()
        stats = histograms.reshape(-1, 2)
        # Skip empty bins: splitting after one is equivalent to splitting before it.
        nonempty = np.flatnonzero(stats[:, 0].imag + stats[:, 1].imag > 0)
        histogram_ids = np.repeat(starts.argsort(), self.widths.T.ravel()).take(
            nonempty
        )
        stats = stats.take(nonempty, axis=0).T.copy()
        first_bins = np.flatnonzero(np.diff(histogram_ids, prepend=-1))
        sizes = np.diff(first_bins, append=len(nonempty))
        for offset in range(1, sizes.max(initial=0)):
            indices = first_bins[sizes > offset] + offset
            for class_stats in stats:
                class_stats[indices] += class_stats.take(indices - 1)
        left = stats
        right = (
            np.repeat(stats.take(first_bins + sizes - 1, axis=1), sizes, axis=1) - stats
        )

        splits = np.zeros(len(self.open), dtype=SPLIT_DTYPE)
        splits["gain"], splits["own"] = -1, (
            self.tallies if self.depth else self._root_tallies(histograms)
        )
        left_weight = left.real.sum(axis=0)
        right_weight = right.real.sum(axis=0)
        node = histogram_ids // self.tried.shape[1]
        with np.errstate(invalid="ignore"):
            gain = gini(splits["own"].real.T).take(node) - left_weight / (
                left_weight + right_weight
            ) * gini(left.real)
            gain -= right_weight / (left_weight + right_weight) * gini(right.real)
        gain[
            np.minimum(left.imag.sum(axis=0), right.imag.sum(axis=0)) < min_leaf_rows
        ] = -2
        max_gain = splits["gain"].copy()
        np.maximum.at(max_gain, node, gain)
        tied = np.flatnonzero(gain == max_gain.take(node))
        tied = tied[histogram_ids[tied].argsort(kind="stable")]
        best = tied[np.diff(node[tied], prepend=-1) > 0]
        splits["gain"], splits["column"][node[best]] = max_gain, self.tried.take(
            histogram_ids[best]
        )
        splits["bin"][node[best]] = nonempty[best] - starts[histogram_ids[best]]
        splits["sides"][node[best]] = np.stack(
            [left[:, best].T, right[:, best].T], axis=1
        )
        return splits

    def _root_tallies(self, histograms: np.ndarray) -> np.ndarray:
        """Sum both sides of the root's first candidate split, since it has no parent to supply its statistics."""
        candidate = (self.widths[0] > 1).argmax()
        cumulative = (
            histograms.reshape(-1, 2)
            .T[:, self._starts()[candidate, 0] :][:, : self.widths[0, candidate]]
            .cumsum(axis=1)
        )
        return cumulative[:, 0] + (cumulative[:, -1] - cumulative[:, 0])

    def _starts(self) -> np.ndarray:
        widths = self.widths.T
        return widths.cumsum(dtype=np.intp).reshape(widths.shape) - widths


def gini(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of the two class weights along the first axis, or NaN where both are zero."""
    repaid, defaulted = weights / weights.sum(axis=0)
    return 1 - repaid * repaid - defaulted * defaulted


def _gather_column_values(
    table: np.ndarray,
    column_starts: np.ndarray,
    node_ids: np.ndarray,
    row_ids: np.ndarray,
) -> np.ndarray:
    """Return each row's value in the column selected by its node."""
    indices = take_unchecked(column_starts, node_ids)
    indices += row_ids
    return take_unchecked(table, indices)
