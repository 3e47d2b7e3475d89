"""Persist a fitted random forest in Spark ML's native format, in parts with a bounded number of nodes.

When saving or loading a model, Spark ML converts all nodes to rows in the driver JVM and processes them in a single
task. That takes several times the memory of the model, so a large forest is stored as several smaller ones.
"""

import json
import math
import time
from functools import cached_property

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, get, lit, unwrap_udt

from lendwright.functions.aggregates import named
from lendwright.model.voting import Tree, add_votes
from lendwright.operators.frames import create_small_dataframe, union_all
from lendwright.scratch import new_scratch_path, ship_library
from lendwright.session import map_concurrently
from lendwright.sources.files import SharedPath

NODES_PER_PART = 50_000
_MAX_CONCURRENT_PARTS = 3
_PART_PREFIX = "from-tree-"
_SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, gain: double, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >"""
_SAVED_NODE_EXPR = """
    named_struct(
        'id', int(node), 'prediction', double(favoured), 'impurity', impurity,
        'impurityStats', array(repaid, defaulted), 'rawCount', bigint(row_count), 'gain', gain,
        'leftChild', int(`left`), 'rightChild', int(`right`),
        'split', named_struct(
            'featureIndex', int(slot), 'leftCategoriesOrThreshold', if(slot < 0, array(), array(threshold)),
            'numCategories', -1
        )
    ) AS nodeData"""


class Trees:
    """A random forest backed by an in-memory model or a saved model folder. The other form is created lazily."""

    def __init__(
        self, spark: SparkSession, source: RandomForestClassificationModel | str
    ) -> None:
        self._spark, self._source = spark, source

    @classmethod
    def of_nodes(
        cls,
        spark: SparkSession,
        trees: list[pa.Table],
        classifier: RandomForestClassifier,
        num_features: int,
    ) -> "Trees":
        """Save per-tree node tables as a model with the classifier's params and ``num_features`` input features."""
        folder = new_scratch_path(spark)
        trees_per_part = math.ceil(len(trees) * NODES_PER_PART / sum(map(len, trees)))
        forest_params = {
            param.name: value for param, value in classifier.extractParamMap().items()
        }
        tree_params = {
            name: forest_params[name]
            for name in ("featuresCol", "maxDepth", "minInstancesPerNode", "seed")
        }

        def build_metadata_json(
            model_type: str, params: dict, **extra_metadata: int
        ) -> str:
            provenance = {
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
                "uid": classifier.uid,
            }
            model = {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "paramMap": params,
            }
            return json.dumps(
                {**model, **provenance, "defaultParamMap": {}, **extra_metadata}
            )

        def save_part(start: int) -> None:
            part_path = (
                f"{folder}/{_PART_PREFIX}{start}"
                if trees_per_part < len(trees)
                else folder
            )
            part_trees = trees[start : start + trees_per_part]
            tree_ids = pa.array(
                np.repeat(
                    np.arange(len(part_trees), dtype=np.int32),
                    list(map(len, part_trees)),
                )
            )
            nodes_df = spark.createDataFrame(
                pa.concat_tables(part_trees)
                .append_column("treeID", tree_ids)
                .combine_chunks()
            )
            nodes_df.coalesce(1).selectExpr("treeID", _SAVED_NODE_EXPR).write.parquet(
                f"{part_path}/data"
            )
            tree_metadata = [
                (tree_id, build_metadata_json("DecisionTree", tree_params), 1.0)
                for tree_id in range(len(part_trees))
            ]
            tree_metadata_df = create_small_dataframe(
                spark, tree_metadata, "treeID int, metadata string, weights double"
            )
            tree_metadata_df.coalesce(1).write.parquet(f"{part_path}/treesMetadata")
            part_params = {"numTrees": len(part_trees)}
            forest_metadata = build_metadata_json(
                "RandomForest",
                forest_params | part_params,
                numFeatures=num_features,
                numClasses=2,
                **part_params,
            )
            SharedPath(spark, f"{part_path}/metadata/part-00000").create_text(
                forest_metadata
            )

        map_concurrently(
            spark,
            save_part,
            range(0, len(trees), trees_per_part),
            _MAX_CONCURRENT_PARTS,
        )
        return cls(spark, folder)

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        """All trees as one Spark ML model."""
        if not isinstance(self._source, str):
            return self._source
        parts = map_concurrently(
            self._spark,
            RandomForestClassificationModel.load,
            self._parts.values(),
            _MAX_CONCURRENT_PARTS,
        )
        return self._with_trees(
            parts[0], [tree for part in parts for tree in part._java_obj.trees()]
        )

    def save(self, folder: str) -> None:
        SharedPath(self._spark, self._folder).copy_to(folder)

    def nodes(self) -> DataFrame:
        """Return one row per node with its children, split feature index (``slot``) and weighted class counts.

        Within a tree, nodes are numbered from 0 in depth-first order. A leaf's children and slot are -1. A split's
        ``gain`` is its impurity decrease per unit of weight.
        """
        node_cols = named(
            node=col("id"),
            left=col("leftChild"),
            right=col("rightChild"),
            slot=col("split.featureIndex"),
            threshold=get("split.leftCategoriesOrThreshold", 0),
            repaid=col("impurityStats")[0],
            defaulted=col("impurityStats")[1],
            gain=col("gain"),
        )
        reader = self._spark.read.schema(_SAVED_NODE_SCHEMA)
        return union_all(
            reader.parquet(f"{part_path}/data").selectExpr(
                f"treeID + {start} AS tree", "nodeData.*"
            )
            for start, part_path in self._parts.items()
        ).select("tree", *node_cols)

    def importances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return split feature indices and their normalized impurity decrease, weighting trees with splits equally.

        For a saved forest, these are aggregated from the stored nodes to avoid loading the model in the driver JVM.
        """
        if not isinstance(self._source, str):
            importances = self._source.featureImportances
            return importances.indices, importances.values
        impurity_decrease = F.sum(
            col("gain") * (col("repaid") + col("defaulted"))
        ).alias("decrease")
        per_tree_df = (
            self.nodes()
            .where("slot >= 0 AND gain > 0")
            .groupBy("tree", "slot")
            .agg(impurity_decrease)
        )
        per_tree_pdf = per_tree_df.toArrow().to_pandas().sort_values(["tree", "slot"])
        importances = (
            (
                per_tree_pdf.decrease
                / per_tree_pdf.groupby("tree").decrease.transform("sum")
            )
            .groupby(per_tree_pdf.slot)
            .sum()
        )
        return (
            importances.index.to_numpy(),
            (importances / importances.sum()).to_numpy(),
        )

    def votes(self, features_col: str, depth: int | None = None) -> Column:
        """Return an array of the repaid and defaulted probabilities for each feature vector, summed over all trees.

        If ``depth`` is given, the trees are pruned to that depth before scoring.
        """
        trees = (
            self._all_trees if depth is None else self._broadcast(self.nodes(), depth)
        )
        return _accumulate_votes(trees, features_col, array_repeat(lit(0.0), 2))

    def votes_and_moves(
        self,
        features_col: str,
        feature_groups: np.ndarray,
        trees: range,
        running_totals: Column,
    ) -> Column:
        """Add the given trees' two class votes, followed by per-group contributions, to ``running_totals``.

        Contributions are to the default probability. ``feature_groups`` maps each feature index to its group index.
        """
        nodes_df = self.nodes().where(col("tree").between(trees.start, trees.stop - 1))
        return _accumulate_votes(
            self._broadcast(nodes_df), features_col, running_totals, feature_groups
        )

    @cached_property
    def _all_trees(self) -> Broadcast:
        return self._broadcast(self.nodes())

    def _broadcast(self, nodes_df: DataFrame, depth: int | None = None) -> Broadcast:
        ship_library(self._spark)
        nodes_pdf = nodes_df.toArrow().to_pandas().sort_values(["tree", "node"])
        feature_indices = np.unique(nodes_pdf.slot[nodes_pdf.left >= 0])
        trees = [
            Tree.of(tree_nodes, feature_indices)
            for _, tree_nodes in nodes_pdf.groupby("tree")
        ]
        if depth is not None:
            trees = [tree.cut(depth) for tree in trees]
        return self._spark.sparkContext.broadcast((trees, feature_indices))

    @cached_property
    def _folder(self) -> str:
        if isinstance(self._source, str):
            return self._source
        folder = new_scratch_path(self._spark)
        forest = self._source
        if forest.totalNumNodes <= NODES_PER_PART:
            forest.save(folder)
            return folder
        trees = list(forest._java_obj.trees())
        trees_per_part = math.ceil(len(trees) * NODES_PER_PART / forest.totalNumNodes)

        def save_part(start: int) -> None:
            self._with_trees(forest, trees[start : start + trees_per_part]).save(
                f"{folder}/{_PART_PREFIX}{start}"
            )

        map_concurrently(
            self._spark,
            save_part,
            range(0, len(trees), trees_per_part),
            _MAX_CONCURRENT_PARTS,
        )
        return folder

    @cached_property
    def _parts(self) -> dict[int, str]:
        """The path of each part, keyed by the index of its first tree. A forest saved whole has a single part."""
        names = (
            name
            for name in SharedPath(self._spark, self._folder).names()
            if name.startswith(_PART_PREFIX)
        )
        start_indices = sorted(int(name.removeprefix(_PART_PREFIX)) for name in names)
        return {
            start: f"{self._folder}/{_PART_PREFIX}{start}" for start in start_indices
        } or {0: self._folder}

    def _with_trees(
        self, template: RandomForestClassificationModel, trees: list[JavaObject]
    ) -> RandomForestClassificationModel:
        """Build a model from ``trees`` with the params of ``template``. Only the JVM class has such a constructor."""
        java_package = self._spark._jvm.org.apache.spark.ml.classification
        java_trees = template._new_java_array(
            trees, java_package.DecisionTreeClassificationModel
        )
        java_model = java_package.RandomForestClassificationModel(
            template.uid, java_trees, template.numFeatures, template.numClasses
        )
        model = template._copyValues(
            RandomForestClassificationModel(java_model), {template.numTrees: len(trees)}
        )
        model._transfer_params_to_java()
        return model


def votes_to_default_probability(votes_col: str) -> Column:
    """Convert a column of class votes to the probability of default."""
    repaid = col(votes_col)[0]
    defaulted = col(votes_col)[1]
    return defaulted / (repaid + defaulted)


def _accumulate_votes(
    trees: Broadcast,
    features_col: str,
    running_totals: Column,
    feature_groups: np.ndarray | None = None,
) -> Column:
    @arrow_udf("array<double>")
    def with_votes(vectors: pa.Array, previous_totals: pa.Array) -> pa.Array:
        totals = previous_totals.flatten().to_numpy().reshape(len(vectors), -1).copy()
        add_votes(*trees.value, vectors, totals, feature_groups)
        return pa.ListArray.from_arrays(
            np.arange(0, totals.size + 1, totals.shape[1]), totals.ravel()
        )

    return with_votes(unwrap_udt(features_col), running_totals)
