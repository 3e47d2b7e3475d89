"""Train a random forest in passes: tasks build partial histograms, and a shuffle aggregates them by tree.

``RandomForestClassifier.fit`` routes each row through all trees in turn, with a cache miss at almost every node, and
shuffles one histogram per node and partition. Here, each partition is converted to a block of compact bin indices. A
task processes one tile, which pairs a bounded run of consecutive blocks with a group of trees. It builds histograms
one tree at a time and emits one set of partial sums for the run.

The sampling and split criterion match the classifier's, so the forests are identical up to floating-point rounding.
Partial sums are added in run order here and in arrival order in Spark ML, which may break ties differently.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unwrap_udt

from lendwright.model.draws import (
    FeatureSubsetSampler,
    bootstrap_samples,
    candidate_thresholds,
    decode_bootstrap_counts,
    get_tree_queue_order,
)
from lendwright.model.histograms import SPLIT_DTYPE, BinnedBlock, Frontier, gini
from lendwright.model.trees import Trees
from lendwright.model.voting import iter_input_slices
from lendwright.scratch import checkpoint, ship_library

BLOCKS_PER_PARTITION = 20
_MIN_TREE_GROUPS = 4
_BYTES_PER_BIN = 2 * 8
_MAX_BIN_INDEX = 2**16 - 1
_NODE_DTYPE = np.dtype(
    [
        ("left", "i4"),
        ("column", "i4"),
        ("bin", "u2"),
        ("depth", "u1"),
        ("gain", "f8"),
        ("own", "c16", 2),
    ]
)


def train_forest(classifier: RandomForestClassifier, rows: DataFrame) -> Trees:
    """Train a binary classification forest on materialized rows, using Gini impurity and ``sqrt`` feature subsets."""
    spark = rows.sparkSession
    thresholds = candidate_thresholds(classifier, rows)
    ship_library(spark)
    # Each splittable feature gets its own block column; all others share a final single-bin column.
    # Features with one threshold, such as indicators, follow those with several and are bit-packed.
    threshold_counts = np.array(
        [len(feature_thresholds) for feature_thresholds in thresholds]
    )
    slots = np.concatenate(
        [np.flatnonzero(threshold_counts > 1), np.flatnonzero(threshold_counts == 1)]
    )
    slot_to_column = np.full(len(thresholds), len(slots), dtype=np.int32)
    slot_to_column[slots] = np.arange(len(slots))
    # A feature can exceed ``maxBins`` if the rows sampled for its thresholds have a higher total weight than expected.
    bin_edges = np.full((len(slots) + 1, threshold_counts.max() + 1), np.nan)
    for column, slot in enumerate(slots):
        bin_edges[column, : len(thresholds[slot])] = thresholds[slot]
    num_bins = (np.isnan(bin_edges).argmax(axis=1) + 1).astype(np.uint16)
    tiles_df = _build_tiles(classifier, rows, slots, bin_edges)

    trees = [
        _create_leaves(0, np.zeros(1), np.zeros((1, 2)))
        for _ in range(classifier.getNumTrees())
    ]
    pending = np.array([(tree, 0) for tree in reversed(range(len(trees)))])
    sampler = FeatureSubsetSampler(len(thresholds), classifier.getSeed())
    while len(pending):
        candidate_cols = slot_to_column[sampler.peek(len(pending))]
        cumulative_bytes = (
            num_bins[candidate_cols].sum(axis=1).cumsum() * _BYTES_PER_BIN
        )
        batch_size = max(
            np.count_nonzero(cumulative_bytes <= classifier.getMaxMemoryInMB() * 2**20),
            1,
        )
        # The first node that exceeds the memory budget discards its feature subset and resamples in a later pass.
        sampler.skip(min(batch_size + 1, len(pending)))
        frontiers = {}
        for tree in get_tree_queue_order(
            spark, np.unique(pending[:batch_size, 0]).tolist()
        ):
            indices = np.flatnonzero(pending[:batch_size, 0] == tree)
            frontiers[tree] = _build_frontier(
                trees[tree], pending[indices, 1], candidate_cols[indices], num_bins
            )
        splits = _find_best_splits(
            tiles_df, frontiers, classifier.getMinInstancesPerNode()
        )
        queued = []
        for tree in filter(splits.__contains__, frontiers):
            trees[tree], open_nodes = _apply_splits(
                trees[tree],
                frontiers[tree].open,
                splits[tree],
                classifier.getMaxDepth(),
            )
            queued.append(
                np.column_stack([np.full(len(open_nodes), tree), open_nodes[::-1]])
            )
        pending = np.concatenate([*reversed(queued), pending[batch_size:]])
    return Trees.of_nodes(
        spark,
        [_finalize_tree(nodes, slots, bin_edges) for nodes in trees],
        classifier,
        len(thresholds),
    )


def _build_tiles(
    classifier: RandomForestClassifier,
    rows: DataFrame,
    slots: np.ndarray,
    bin_edges: np.ndarray,
) -> DataFrame:
    """Join the binned blocks to their bootstrap samples, with one partition per run of blocks and group of trees."""
    num_trees = classifier.getNumTrees()
    num_blocks = rows.rdd.getNumPartitions()
    num_runs = math.ceil(num_blocks / BLOCKS_PER_PARTITION)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_groups = min(
        max(math.ceil(num_cores / num_runs), _MIN_TREE_GROUPS), num_blocks, num_trees
    )
    bin_type = np.min_scalar_type(bin_edges.shape[1]).name
    num_non_binary = np.count_nonzero(~np.isnan(bin_edges[:, 1:2]))

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = [np.empty((len(bin_edges), 0), dtype=bin_type)]
        labels = bytearray()
        weights = bytearray()
        for vectors, label, weight in (batch.columns for batch in batches):
            for _, features in iter_input_slices(vectors, slots):
                bins.append(
                    np.array(
                        list(map(np.searchsorted, bin_edges, features)), dtype=bin_type
                    )
                )
            labels += label.to_numpy().astype(bool).tobytes()
            weights += weight.to_numpy().tobytes()
        non_binary_bins, binary_bins = np.split(np.hstack(bins), [num_non_binary])
        packed = {
            "bins": non_binary_bins.tobytes(),
            "bits": np.packbits(binary_bins, axis=1).tobytes(),
        }
        yield _to_record_batch(
            block=TaskContext.get().partitionId(),
            **packed,
            labels=labels,
            weights=weights,
        )

    def decode_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (batch,) = batches
        counts = decode_bootstrap_counts(batch["drawn"][0].as_py(), num_trees)
        for group in range(num_groups if len(counts) else 0):
            tree_ids = list(range(group, num_trees, num_groups))
            yield _to_record_batch(
                block=TaskContext.get().partitionId(),
                group=group,
                trees=tree_ids,
                copies=counts.T[tree_ids].tobytes(),
            )

    input_df = rows.select(
        unwrap_udt(classifier.getFeaturesCol()),
        classifier.getLabelCol(),
        classifier.getWeightCol(),
    )
    samples_df = bootstrap_samples(rows, num_trees, classifier.getSeed())
    blocks_df = input_df.mapInArrow(
        bin_partition,
        "block long, bins binary, bits binary, labels binary, weights binary",
    )
    tiles_df = (
        samples_df.mapInArrow(
            decode_samples, "block long, group long, trees array<long>, copies binary"
        )
        .join(blocks_df.hint("merge"), "block")
        .withColumn("run", expr(f"block * {num_runs} div {num_blocks}"))
        .withColumn("bin_type", lit(bin_type))
    )
    tile_id = (col("run") * num_groups + col("group")).cast("int")
    return checkpoint(
        tiles_df.repartitionById(num_runs * num_groups, tile_id).sortWithinPartitions(
            "block"
        )
    )


def _find_best_splits(
    tiles_df: DataFrame, frontiers: dict[int, Frontier], min_leaf_rows: int
) -> dict[int, np.ndarray]:
    """Find the best split for every open node in a single pass over the data."""
    sc = tiles_df.sparkSession.sparkContext
    frontiers_bc = sc.broadcast(frontiers)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled_blocks = defaultdict(list)
        for tile in _iter_batch_rows(batches):
            block = _decode_block(tile)
            samples = np.frombuffer(tile["copies"], np.uint8).reshape(
                len(tile["trees"]), -1
            )
            for tree, sample_counts in zip(tile["trees"], samples):
                if tree in frontiers_bc.value:
                    sampled_blocks[tree, tile["run"]].append(
                        (block, sample_counts[: len(block.tallies)])
                    )
        for (tree, run), blocks in sampled_blocks.items():
            yield _to_record_batch(
                tree=tree,
                run=run,
                sums=frontiers_bc.value[tree].count(blocks).tobytes(),
            )

    def select_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        sums = partials["sums"]
        total = sum(
            np.frombuffer(sums[index].as_buffer(), complex)
            for index in partials["run"].to_numpy().argsort()
        )
        return pa.table(
            {
                "tree": [tree],
                "splits": [
                    frontiers_bc.value[tree].best_splits(total, min_leaf_rows).tobytes()
                ],
            }
        )

    histograms_df = tiles_df.mapInArrow(
        build_histograms, "tree long, run long, sums binary"
    )
    by_tree = histograms_df.repartition(
        tiles_df.rdd.getNumPartitions(), "tree"
    ).groupBy("tree")
    best_splits = by_tree.applyInArrow(
        select_splits, "tree long, splits binary"
    ).collect()
    frontiers_bc.destroy()
    return {tree: np.frombuffer(splits, SPLIT_DTYPE) for tree, splits in best_splits}


def _decode_block(tile: dict) -> BinnedBlock:
    labels = np.frombuffer(tile["labels"], bool)
    stats = np.frombuffer(tile["weights"]) + 1j
    bins = np.frombuffer(tile["bins"], tile["bin_type"]).reshape(-1, len(labels))
    bits = np.frombuffer(tile["bits"], np.uint8).reshape(-1, math.ceil(len(labels) / 8))
    return BinnedBlock(
        np.vstack([bins, np.unpackbits(bits, axis=1, count=len(labels))]), labels, stats
    )


def _to_record_batch(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict keyed by column name. Binary values are zero-copy views into their batch."""
    for batch in batches:
        for values in zip(*batch.columns):
            converted = (
                value.as_buffer() if value.type == pa.binary() else value.as_py()
                for value in values
            )
            yield dict(zip(batch.schema.names, converted))


def _create_leaves(first: int, depths: np.ndarray, stats: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(depths), dtype=_NODE_DTYPE)
    leaves["left"], leaves["bin"] = first + np.arange(len(leaves)), _MAX_BIN_INDEX
    leaves["depth"], leaves["own"] = depths, stats
    return leaves


def _build_frontier(
    nodes: np.ndarray,
    open_nodes: np.ndarray,
    candidate_cols: np.ndarray,
    num_bins: np.ndarray,
) -> Frontier:
    tree_arrays = (nodes[field].copy() for field in ("left", "column", "bin"))
    return Frontier(
        *tree_arrays,
        int(nodes["depth"][open_nodes].max()),
        open_nodes,
        candidate_cols,
        num_bins[candidate_cols],
        nodes["own"][open_nodes],
    )


def _apply_splits(
    nodes: np.ndarray, open_nodes: np.ndarray, splits: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the open nodes with positive gain. Return the updated tree and the children that can be split further."""
    nodes["gain"][open_nodes], nodes["own"][open_nodes] = splits["gain"], splits["own"]
    should_split = (splits["gain"] > 0) & (nodes["depth"][open_nodes] < max_depth)
    parents = open_nodes[should_split]
    splits = splits[should_split]
    children = _create_leaves(
        len(nodes),
        np.repeat(nodes["depth"][parents] + 1, 2),
        splits["sides"].reshape(-1, 2),
    )
    nodes["left"][parents] = children["left"][::2]
    nodes["column"][parents], nodes["bin"][parents] = splits["column"], splits["bin"]
    is_impure = np.abs(gini(children["own"].real.T)) >= np.finfo(float).eps
    return (
        np.concatenate([nodes, children]),
        children["left"][is_impure & (children["depth"] < max_depth)],
    )


def _finalize_tree(
    nodes: np.ndarray, slots: np.ndarray, bin_edges: np.ndarray
) -> pa.Table:
    """Return a tree's nodes in depth-first order, pruning sibling leaves that predict the same class."""
    left, weights = nodes["left"], nodes["own"].real
    has_children = left != np.arange(len(nodes))
    levels = [
        np.flatnonzero(has_children & (nodes["depth"] == depth))
        for depth in range(nodes["depth"].max())
    ]
    prediction = weights.argmax(axis=1)
    subtree_size = np.ones(len(nodes), dtype=int)
    node_id = np.full(len(nodes), -1)
    for level in reversed(levels):
        left_idx, right_idx = left[level], left[level] + 1
        pruned = (subtree_size[left_idx] + subtree_size[right_idx] == 2) & (
            prediction[left_idx] == prediction[right_idx]
        )
        subtree_size[level] = np.where(
            pruned, 1, subtree_size[left_idx] + subtree_size[right_idx] + 1
        )
        prediction[level[pruned]] = prediction[left_idx[pruned]]
    node_id[0], is_split = 0, subtree_size > 1
    for level in (level[is_split[level]] for level in levels):
        node_id[left[level]], node_id[left[level] + 1] = (
            node_id[level] + 1,
            node_id[level] + 1 + subtree_size[left[level]],
        )
    with np.errstate(invalid="ignore"):
        impurity = np.where(
            nodes["gain"] < 0, -1, np.nan_to_num(gini(weights.T), nan=-1)
        )
    fields = {
        "node": node_id,
        "left": np.where(is_split, node_id[left], -1),
        "right": np.where(is_split, node_id.take(left + 1, mode="clip"), -1),
        "slot": np.where(is_split, np.append(slots, -1)[nodes["column"]], -1),
        "threshold": bin_edges[nodes["column"], np.where(is_split, nodes["bin"], 0)],
        "repaid": weights[:, 0],
        "defaulted": weights[:, 1],
        "gain": np.where(is_split, nodes["gain"], -1),
        "row_count": nodes["own"].imag.sum(axis=1),
        "favoured": prediction,
        "impurity": impurity,
    }
    order = node_id.argsort()[-subtree_size[0] :]
    return pa.table({name: values[order] for name, values in fields.items()})
