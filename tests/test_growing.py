import tracemalloc

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64

from lendwright.model import growing
from lendwright.model.draws import bootstrap_samples, candidate_thresholds
from lendwright.model.forest import ForestSettings
from lendwright.model.growing import train_forest
from lendwright.model.histograms import BinnedBlock, Frontier
from lendwright.scratch import checkpoint


def create_weighted_df(spark, num_rows: int, weight_expr: str):
    """Create weighted training data with four features in [0, 1), of which the first is the most predictive."""
    *features, random_draw = (
        pmod(xxhash64("id", lit(i)), 10**6) / 10**6 for i in range(5)
    )
    label = (random_draw < features[0]).cast("double").alias("target")
    columns = (
        array_to_vector(array(features)).alias("_inputs"),
        label,
        expr(f"double({weight_expr})").alias("_weight"),
    )
    return checkpoint(spark.range(num_rows, numPartitions=4).select(*columns))


def describe_trees(model) -> list[str]:
    return model.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    "count, weight, seed, least",
    [
        (20_000, "if(id % 500 = 0, 500, 1)", 0, 32),
        (100_000, "if(id = 0, 1e7, 1)", 3, 256),
    ],
)
def test_forest_matches_spark_ml_with_more_thresholds_than_requested(
    spark, count, weight, seed, least
):
    df = create_weighted_df(spark, count, weight)
    classifier = ForestSettings(4, 3, seed=seed).classifier()
    assert max(map(len, candidate_thresholds(classifier, df))) >= least
    assert describe_trees(train_forest(classifier, df).forest) == describe_trees(
        classifier.fit(df)
    )


@pytest.mark.parametrize("count, trees", [(3, 2), (700, 7), (90, 300)])
def test_bootstrap_emits_one_row_per_partition_and_forest_matches_spark_ml(
    spark, count, trees
):
    df = create_weighted_df(spark, count, "1")
    classifier = ForestSettings(trees, 2).classifier()
    assert (
        bootstrap_samples(df, trees, classifier.getSeed()).count()
        == df.rdd.getNumPartitions()
    )
    assert describe_trees(train_forest(classifier, df).forest) == describe_trees(
        classifier.fit(df)
    )


@pytest.mark.parametrize("values", [[2] * 40, [2] * 20 + [100, 1, 3] + [2] * 20])
def test_binary_features_are_bit_packed_and_forest_matches_spark_ml(
    spark, monkeypatch, values
):
    features = [
        pmod(xxhash64("id", lit(i)), cardinality).cast("double")
        for i, cardinality in enumerate(values)
    ]
    label = (
        (features[0] + features[22] + col("id") % 2 > 1).cast("double").alias("target")
    )
    columns = (
        array_to_vector(array(features)).alias("_inputs"),
        label,
        lit(1.0).alias("_weight"),
    )
    df = checkpoint(spark.range(1001, numPartitions=4).select(*columns))
    checkpoints = []
    monkeypatch.setattr(
        growing,
        "checkpoint",
        lambda tiles_df: checkpoints.append(checkpoint(tiles_df)) or checkpoints[-1],
    )
    classifier = ForestSettings(8, 3).classifier()
    assert describe_trees(train_forest(classifier, df).forest) == describe_trees(
        classifier.fit(df)
    )

    tile = checkpoints[0].drop("copies", "weights").first()
    assert sum(len(value) for value in tile if isinstance(value, bytes)) < 10 * len(
        tile.labels
    )


def test_blocks_are_aggregated_exactly_into_a_single_histogram():
    rng = np.random.default_rng(0)
    nodes = np.arange(2047)
    feature_subsets = np.tile(np.arange(10), (1024, 1))
    is_leaf = nodes >= 1023
    depth = np.log2(nodes + 1).astype(int)
    routing = (
        np.where(is_leaf, nodes, 2 * nodes + 1),
        depth % 10,
        np.where(is_leaf, 255, 15),
    )
    frontier = Frontier(
        *routing,
        10,
        nodes[is_leaf],
        feature_subsets,
        np.full(feature_subsets.shape, 32),
        np.zeros((1024, 2)),
    )
    blocks = []
    expected = np.zeros((10, 1024, 32, 2), dtype=complex)
    for size in (300, 0, 1, 200):
        bins = rng.integers(32, size=(size, 10), dtype=np.uint8)
        labels = rng.random(size) < 0.2
        row_stats = np.where(labels, 2.5, 0.625) + 1j
        bootstrap_counts = rng.poisson(size=size).astype(np.uint8)
        blocks.append((BinnedBlock(bins.T.copy(), labels, row_stats), bootstrap_counts))
        for row, label, stats in zip(bins, labels, row_stats * bootstrap_counts):
            expected[
                np.arange(10), (row > 15) @ 2 ** np.arange(10)[::-1], row, int(label)
            ] += stats

    tracemalloc.start()
    histogram = frontier.count(blocks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(histogram, expected.ravel())
    assert peak_bytes < 1.5 * expected.nbytes


@pytest.mark.parametrize("highest", [31, 127, 128, 255])
def test_block_cell_indices_do_not_overflow_at_highest_bin(highest):
    block = BinnedBlock(
        np.array([[0, 0, highest, highest]], dtype=np.uint8),
        np.array([False, True] * 2),
        np.full(4, 1 + 1j),
    )
    assert block.cells.tolist() == [[0, 1, 2 * highest, 2 * highest + 1]]
