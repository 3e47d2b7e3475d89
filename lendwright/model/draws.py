"""Seeded sampling for a random forest: candidate thresholds, bootstrap samples and per-node feature subsets.

The sampling matches ``RandomForestClassifier``, so both implementations train the same forest from the same seed.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)


def candidate_thresholds(
    classifier: RandomForestClassifier, df: DataFrame
) -> list[np.ndarray]:
    """Return Spark ML's ascending split thresholds for each feature. They are only available through the JVM API."""
    jvm = df.sparkSession._jvm
    estimator = classifier._to_java()
    ml = jvm.org.apache.spark.ml
    mllib = jvm.org.apache.spark.mllib
    instances = _get_scala_object(ml.util, "DatasetUtils").extractInstances(
        estimator, df._jdf, jvm.scala.Some(2)
    )
    strategy = mllib.tree.configuration.Strategy.defaultStrategy("Classification")
    strategy.setMaxBins(classifier.getMaxBins())
    metadata = _get_scala_object(ml.tree.impl, "DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = _get_scala_object(ml.tree.impl, "RandomForest").findSplits(
        instances, metadata, classifier.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def bootstrap_samples(df: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Return the bootstrap samples as one row per partition, with one byte for each time a tree samples a row.

    The (row, tree) pairs are indexed in row-major order, and each draw is encoded as the low byte of its pair's index.
    Transferring one row per draw to Python would cost several times as much as the sampling itself. Use
    ``decode_bootstrap_counts`` to decode the result.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    position = monotonically_increasing_id() % 2**33
    num_cycles = expr(
        f"int(((position + 1) * {num_trees} + 255) div 256 - (position * {num_trees} + 255) div 256)"
    )
    cycles = df.select(position.alias("position")).select(
        explode(array_repeat(lit(True), num_cycles))
    )
    low_bytes = spark.range(256, numPartitions=1).selectExpr(
        "tinyint((id + 128) % 256 - 128)"
    )
    cycles = getattr(cycles._jdf, "as")(encoders.BOOLEAN())
    low_bytes = getattr(low_bytes._jdf, "as")(encoders.BYTE())
    pairs = cycles.javaRDD().cartesian(
        spark.sparkContext._jsc.parallelize(low_bytes.collectAsList(), 1)
    )
    class_tags = encoders.BOOLEAN().clsTag(), encoders.scalaByte().clsTag()
    candidates = jvm.org.apache.spark.api.java.JavaPairRDD.fromRDD(
        pairs.rdd(), *class_tags
    )
    sampled_rdd = (
        candidates.sampleByKey(True, {True: 1.0}, seed + 1).values().rdd().glom()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd, encoders.BINARY()).toDF(), spark
    ).toDF("drawn")


def decode_bootstrap_counts(encoded: bytes, num_trees: int) -> np.ndarray:
    """Decode bootstrap draws into a matrix of sample counts indexed by row and tree.

    The matrix ends at the last draw, which may be past the last input row. Consecutive draws are assumed to be fewer
    than 256 indices apart; the probability of a larger gap is below 1e-110.
    """
    indices = np.diff(np.frombuffer(encoded, np.uint8), prepend=np.uint8(0)).cumsum(
        dtype=np.intp
    )
    counts = np.zeros(
        (indices.max(initial=-1) // num_trees + 1, num_trees), dtype=np.uint8
    )
    np.add.at(counts.ravel(), indices, np.uint8(1))
    return counts


def get_tree_queue_order(spark: SparkSession, tree_ids: list[int]) -> list[int]:
    """Return the order in which trees enqueue new nodes in a pass, which is the iteration order of a Scala map."""
    collections = spark._jvm.scala.collection
    tree_map = collections.mutable.HashMap()
    for tree in tree_ids:
        tree_map.update(tree, tree)
    return [
        int(tree)
        for tree in getattr(collections.immutable.Map, "from")(tree_map)
        .keys()
        .mkString(" ")
        .split()
    ]


class FeatureSubsetSampler:
    """An infinite sequence of random feature subsets, each of size ``ceil(sqrt(num_features))``."""

    def __init__(self, num_features: int, seed: int) -> None:
        self._slots = num_features
        self._seeds = _generate_java_longs(seed)
        self._ahead = []

    def peek(self, count: int) -> np.ndarray:
        """Return the next ``count`` subsets, one per row, without consuming them.

        Each subset is reservoir-sampled with its own xorshift generator.
        """
        self._ahead.extend(islice(self._seeds, max(count - len(self._ahead), 0)))
        subset_size = math.ceil(math.sqrt(self._slots))
        state = _hash_seeds(self._ahead[:count])
        subsets = np.tile(np.arange(subset_size, dtype=np.int32), (count, 1))
        for slot in range(subset_size, self._slots):
            high = _xorshift(state) & 2**26 - 1
            low = _xorshift(state) & 2**27 - 1
            positions = ((high << 27 | low) / 2**53 * (slot + 1)).astype(np.intp)
            to_update = np.flatnonzero(positions < subset_size)
            subsets[to_update, positions[to_update]] = slot
        return subsets

    def skip(self, count: int) -> None:
        """Consume ``count`` of the subsets already returned by ``peek``."""
        del self._ahead[:count]


def _get_scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")


def _generate_java_longs(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random.nextLong`` sequence as unsigned integers."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield ((high >> 16) - (state >> 47)) % 2**32 << 32 | state >> 16


def _hash_seeds(seeds: list[int]) -> np.ndarray:
    words = np.array(seeds, dtype=">u8").view("<u4").reshape(-1, 2)
    low = _murmur3(words, np.uint32(0x3C074A61))
    return _murmur3(words, low).astype(np.uint64) << 32 | low


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words.T * np.uint32(0xCC9E2D51):
        state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
    state ^= 4 * words.shape[1]
    state = (state ^ state >> 16) * np.uint32(0x85EBCA6B)
    state = (state ^ state >> 13) * np.uint32(0xC2B2AE35)
    return state ^ state >> 16


def _xorshift(state: np.ndarray) -> np.ndarray:
    state ^= state << 21
    state ^= state >> 35
    state ^= state << 4
    return state
