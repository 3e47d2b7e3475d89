"""Vectorized random forest scoring of a batch of rows, one tree at a time.

A large forest does not fit in the CPU cache, so scoring row by row causes a cache miss at almost every node. A single
tree does fit. Votes are summed in the same order as in Spark ML, so the results are bitwise identical.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

_MAX_SLICE_ROWS = 2048
_MAX_SLICE_CELLS = 4_000_000


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays of split feature, threshold, children and class probabilities.

    Both children of a leaf point to the leaf itself, so every row can be traversed for exactly ``depth`` steps.
    """

    tested: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: pd.DataFrame, feature_indices: np.ndarray) -> "Tree":
        """Build a tree from nodes sorted by ID. Features are referenced by position in sorted ``feature_indices``."""
        children = np.where(
            nodes[["left"]] < 0, nodes[["node"]], nodes[["left", "right"]]
        ).copy()
        weights = nodes[["repaid", "defaulted"]].to_numpy()
        total_weight = weights.sum(axis=1, keepdims=True)
        # A tree whose bootstrap sample is empty does not vote.
        probabilities = np.divide(
            weights, total_weight, out=np.zeros(weights.shape), where=total_weight != 0
        )
        split_features = np.searchsorted(feature_indices, nodes.slot).astype(np.int32)
        return cls(
            split_features,
            nodes.threshold.to_numpy(),
            children,
            probabilities,
            len(_group_nodes_by_depth(children)) - 1,
        )

    def cut(self, depth: int) -> "Tree":
        """Prune the tree to ``depth``, merging sibling leaves that predict the same class, as Spark ML does."""
        if depth >= self.depth:
            return self
        levels = _group_nodes_by_depth(self.children)
        node_ids = np.arange(len(self.children), dtype=np.int32)
        is_leaf = self.children[:, 0] == node_ids
        predictions = self.shares.argmax(axis=1)
        is_leaf[levels[depth]] = True
        for level in reversed(levels[:depth]):
            left, right = self.children[level].T
            is_leaf[level] = (
                is_leaf[left]
                & is_leaf[right]
                & (predictions[left] == predictions[right])
            )
            predictions[level] = predictions[left]
        return self._replace(
            children=np.where(is_leaf[:, None], node_ids[:, None], self.children),
            depth=depth,
        )


def add_votes(
    trees: Sequence[Tree],
    feature_indices: np.ndarray,
    vectors: pa.StructArray,
    totals: np.ndarray,
    feature_groups: np.ndarray | None,
) -> None:
    """Add each tree's class probabilities in place to the first two columns of ``totals`` (one row per vector).

    If ``feature_groups`` maps each feature index to a group, the remaining columns accumulate each group's
    contribution to the default probability.
    """
    for row_slice, feature_matrix in iter_input_slices(vectors, feature_indices):
        slice_totals = totals[row_slice]
        row_indices = np.arange(len(slice_totals))
        votes = slice_totals[:, :2].copy()
        contributions = slice_totals[:, 2:].T.copy()
        for tree in trees:
            feature_offsets = tree.tested.astype(np.intp) * len(row_indices)
            children = tree.children.astype(np.intp)
            path = [np.zeros(len(row_indices), dtype=np.intp)]
            for _ in range(tree.depth):
                node_ids = path[-1]
                goes_right = take_unchecked(
                    feature_matrix,
                    take_unchecked(feature_offsets, node_ids) + row_indices,
                ) > take_unchecked(tree.threshold, node_ids)
                path.append(take_unchecked(children, node_ids + node_ids + goes_right))
            votes += tree.shares.take(path[-1], axis=0)
            if feature_groups is not None and tree.depth:
                group_offsets = feature_groups[feature_indices[tree.tested]] * len(
                    row_indices
                )
                default_probs = tree.shares[:, 1].copy()
                for node_ids, child_ids in pairwise(path):
                    contributions.ravel()[
                        group_offsets.take(node_ids) + row_indices
                    ] += default_probs.take(child_ids) - default_probs.take(node_ids)
        slice_totals[:, :2], slice_totals[:, 2:] = votes, contributions.T


def iter_input_slices(
    vectors: pa.StructArray, feature_indices: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield bounded slices of the vectors, each with a matrix of one row per selected feature plus a catch-all row."""
    slice_size = min(
        max(_MAX_SLICE_CELLS // (len(feature_indices) + 1), 1), _MAX_SLICE_ROWS
    )
    for start in range(0, len(vectors), slice_size):
        yield slice(start, start + slice_size), _inputs(
            vectors.slice(start, slice_size), feature_indices
        )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in bounds. Wrap mode is faster than the default, which can raise."""
    return values.take(indices, mode="wrap")


def _inputs(vectors: pa.StructArray, feature_indices: np.ndarray) -> np.ndarray:
    """Extract the given features from sparse or dense Spark ML vectors into a matrix with one column per vector.

    All other features are written to a final catch-all row.
    """
    values = vectors.field("values")
    sparse_indices = vectors.field("indices")
    lengths = values.value_lengths().to_numpy()
    vector_ids = np.repeat(np.arange(len(vectors)), lengths)
    element_indices = np.arange(len(vector_ids)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    element_indices[
        np.repeat(sparse_indices.is_valid().to_numpy(zero_copy_only=False), lengths)
    ] = sparse_indices.flatten().to_numpy()
    feature_to_row = np.full(
        max(element_indices.max(initial=0), feature_indices.max(initial=0)) + 1,
        len(feature_indices),
    )
    feature_to_row[feature_indices] = np.arange(len(feature_indices))
    feature_matrix = np.zeros((len(feature_indices) + 1, len(vectors)))
    feature_matrix[feature_to_row[element_indices], vector_ids] = (
        values.flatten().to_numpy()
    )
    return feature_matrix


def _group_nodes_by_depth(children: np.ndarray) -> list[np.ndarray]:
    """Return the node IDs at each depth, starting from the root."""
    levels = [np.zeros(1, dtype=np.intp)]
    while len(internal_nodes := levels[-1][children[levels[-1], 0] != levels[-1]]):
        levels.append(children[internal_nodes].ravel())
    return levels
