"""Find which members of a group are connected by similarity, without materialising all of the group's pairs.

Members are compared within tasks, in tiles of bounded size, skipping pairs that are already known to be connected.
A tile emits at most one edge per member. A large group is first split into blocks, with its leader replicated to each.
Members that connect to the leader there need no further comparison with each other, so a group of duplicates takes
linear time. Each remaining member is then compared against every block, so no connection is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lendwright.llm.arrays import run_start_mask
from lendwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    numbers,
    rebatch_by_group,
)
from lendwright.llm.bloom import Store
from lendwright.llm.joins import filter_by_group_totals

SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes two equal-length arrays of row indices and returns a mask of similar pairs. Equal left indices are adjacent."""


def find_spanning_edges(
    members: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], SimilarityPredicate],
    store: Store,
) -> DataFrame:
    """Return edges (``doc_id``, ``label``) that connect group members if and only if a path of similar pairs does.

    Args:
        members: Rows with ``group``, ``doc_id``, the group's ``leader``, the member's ``weight`` as a fraction of one
            block, the group's number of ``blocks``, and any columns the predicate reads.
        make_predicate: Builds the similarity predicate for a batch of these rows.
        store: Materialises the DataFrames that are read more than once.
    """
    is_leader = col("doc_id") == col("leader")
    block_id = _assign_block("blocks")
    tiles = when(is_leader, _all_block_ids("blocks")).otherwise(array(block_id))
    tiled_members = _replicate_to_tiles(
        members.withColumn("label", col("doc_id")), tiles, asks=True, answers=True
    )
    labelled = store(
        _label_tiles(tiled_members, make_predicate).filter(
            "doc_id != label OR blocks > 1"
        )
    )
    edges = labelled.select("doc_id", "label")
    if labelled.filter("blocks > 1 AND NOT with_leader").count() == 0:
        return edges

    query_blocks = ceil(F.sum(when(~col("with_leader"), col("weight"))))
    unresolved_labels = filter_by_group_totals(
        labelled.filter("blocks > 1"),
        ["group"],
        "doc_id",
        col("loose_blocks") > 0,
        store,
        loose_blocks=query_blocks,
    ).selectExpr(
        "group", "doc_id", "loose_blocks", "if(with_leader, leader, label) AS label"
    )
    unresolved_members = store(
        members.join(unresolved_labels.distinct(), ["group", "doc_id"])
    )
    query_tiles = transform(
        _all_block_ids("blocks"),
        lambda block: _assign_block("loose_blocks") * col("blocks") + block,
    )
    candidate_tiles = transform(
        _all_block_ids("loose_blocks"), lambda block: block * col("blocks") + block_id
    )
    queries = _replicate_to_tiles(
        unresolved_members.filter("label != leader"),
        query_tiles,
        asks=True,
        answers=False,
    )
    candidates = _replicate_to_tiles(
        unresolved_members, candidate_tiles, asks=False, answers=True
    )
    return edges.union(
        _label_tiles(queries.union(candidates), make_predicate).select(
            "doc_id", "label"
        )
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "group"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _replicate_to_tiles(
    members: DataFrame, tiles: Column, asks: bool, answers: bool
) -> DataFrame:
    return members.withColumns(
        {"tile": explode(tiles), "asks": lit(asks), "answers": lit(answers)}
    )


def _label_tiles(
    df: DataFrame, make_predicate: Callable[[pa.RecordBatch], SimilarityPredicate]
) -> DataFrame:
    def label_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, ("group", "tile")):
            yield dict(
                zip(batch.column_names, batch.columns)
            ) | _merge_similar_clusters(batch, make_predicate(batch))

    leader_first = col("doc_id") != col("leader")
    sorted_df = df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", leader_first, "doc_id", "asks"
    )
    schema = "group long, doc_id long, leader long, weight double, blocks long, label long, with_leader boolean"
    return map_batches(sorted_df, label_batches, schema)


def _merge_similar_clusters(
    batch: pa.RecordBatch, is_similar: SimilarityPredicate
) -> Columns:
    """Merge the clusters of similar rows, vectorised across all tiles in a batch.

    Rows with the same tile and label start in one cluster. In each iteration, one query row (``asks``) per tile is
    compared with the candidate rows (``answers``) in other clusters, then removed from the active set. Rows that have
    joined the leader's cluster are skipped as queries.
    """
    is_tile_start = run_start_mask(numbers(batch, "group"), numbers(batch, "tile"))
    tile = np.cumsum(is_tile_start) - 1
    leader = numbers(batch, "leader")
    is_query = numbers(batch, "asks")
    is_candidate = numbers(batch, "answers")
    is_leader = numbers(batch, "doc_id") == leader

    # The leader may be in another block, so each tile gets a sentinel entry that represents the leader's cluster.
    sentinel = len(batch) + tile
    labels = np.append(numbers(batch, "label"), leader[is_tile_start])
    tiles = np.append(tile, tile[is_tile_start])
    order = np.lexsort((labels, tiles))
    clusters = np.empty(len(labels), np.int64)
    clusters[order] = np.cumsum(run_start_mask(tiles[order], labels[order])) - 1

    active = np.arange(len(batch))
    while len(active):
        queries = active[
            is_query[active]
            & (is_leader[active] | (clusters[active] != clusters[sentinel[active]]))
        ]
        queries = queries[run_start_mask(tile[queries])]
        query_by_tile = np.full(tile[-1] + 1, -1)
        query_by_tile[tile[queries]] = queries
        query_by_row = query_by_tile[tile[active]]
        remains_active = (query_by_row >= 0) & (query_by_row != active)
        active = active[remains_active]
        query_by_row = query_by_row[remains_active]

        should_compare = is_candidate[active] & (
            clusters[active] != clusters[query_by_row]
        )
        left = query_by_row[should_compare]
        right = active[should_compare]
        is_match = is_similar(left, right)
        if is_match.any():
            cluster_mapping = np.arange(len(clusters))
            cluster_mapping[clusters[right[is_match]]] = clusters[left[is_match]]
            clusters = cluster_mapping[clusters]

    min_labels = np.full(len(clusters), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, clusters, labels)
    row_clusters = clusters[: len(batch)]
    return {
        "label": min_labels[row_clusters],
        "with_leader": row_clusters == clusters[sentinel],
    }
