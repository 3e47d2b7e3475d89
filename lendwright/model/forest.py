"""The class-balanced random forest for probability of default (PD), together with its feature encoding.

Class balancing makes the forest rank well but overstates the PD, because the scores assume a 50% default rate.
:mod:`lendwright.evaluation.calibration` measures and corrects this bias.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from lendwright.functions.risk import DEFAULT_CUTOFF, predict_default
from lendwright.functions.scalar import quoted
from lendwright.model.encoding import Encoding
from lendwright.model.growing import train_forest
from lendwright.model.trees import Trees, votes_to_default_probability
from lendwright.operators.columnwise import columns_to_array
from lendwright.operators.joins import join_stored_lookup
from lendwright.operators.sizing import repartition_if_small
from lendwright.operators.splits import (
    SEED,
    balanced_class_weight,
    count_by_class,
    filter_labelled,
)
from lendwright.schemas import APPLICANT_ID, LABEL, PD
from lendwright.scratch import Scratch, checkpoint
from lendwright.session import run_concurrently
from lendwright.sources.warehouse import Version, Warehouse

DEFAULT_MODEL = "default_model"

# Partitioning determines the bootstrap samples, so these are fixed rather than derived from the cluster. Each
# partition emits one histogram per open node per pass, so much smaller partitions would cost more than they gain.
ROWS_PER_PARTITION = 25_000
_MIN_PARTITIONS = 4
# Histogram memory budget per task. A larger budget means fewer passes over the data.
_HISTOGRAM_MEGABYTES = 384
# Histogram size per feature and node: at most 32 bins, each with one weight per class.
_HISTOGRAM_BYTES = 32 * 2 * 8
# Declare both classes so that the model is binary even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Splits always use Gini impurity and the ``sqrt`` feature subset strategy."""

    trees: int = 300
    max_depth: int = 12
    min_leaf_rows: int = 1
    seed: int = SEED

    def classifier(self) -> RandomForestClassifier:
        """Build a Spark ML classifier with these settings, configured for the columns of a ``TrainingSet``."""
        return RandomForestClassifier(
            numTrees=self.trees,
            seed=self.seed,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            maxMemoryInMB=_HISTOGRAM_MEGABYTES,
            featuresCol="_inputs",
            labelCol=LABEL,
            weightCol="_weight",
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
        )


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class DefaultModel:
    """A fitted forest, its feature encoding, and the PD cutoff for predicting a default."""

    encoding: Encoding
    trees: Trees
    cutoff: float = DEFAULT_CUTOFF

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.trees.forest

    def vectors(self, features: DataFrame) -> DataFrame:
        """Add the ``_inputs`` feature vector used by the trees."""
        return self.encoding.encode(repartition_if_small(features), "_inputs")

    def score(self, features: DataFrame, depth: int | None = None) -> DataFrame:
        """Add ``pd_default``, averaged over all trees, to a batch or streaming DataFrame of features.

        Each row is scored independently. If ``depth`` is given, the trees are evaluated as if truncated at that depth.
        """
        votes_df = self.vectors(features).withColumn(
            "_votes", self.trees.votes("_inputs", depth)
        )
        return votes_df.withColumn(PD, votes_to_default_probability("_votes")).drop(
            "_inputs", "_votes"
        )

    def decide(self, scored_df: DataFrame) -> DataFrame:
        """Add the model's ``cutoff`` and a ``predicted`` column, which is 1 for scores at or above the cutoff."""
        return scored_df.withColumns(
            {"cutoff": lit(self.cutoff), "predicted": predict_default(PD, self.cutoff)}
        )

    def save(self, warehouse: Warehouse, name: str = DEFAULT_MODEL) -> None:
        """Replace the named model, committing the trees, encoding and cutoff atomically."""
        version = Version(warehouse.new_folder(name), notes={"cutoff": self.cutoff})
        path = warehouse.path(version.folder)
        run_concurrently(
            warehouse.spark,
            lambda: self.trees.save(f"{path}/forest"),
            lambda: self.encoding.save(path),
        )
        warehouse.commit(name, version)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str = DEFAULT_MODEL) -> "DefaultModel":
        spark = warehouse.spark
        version = warehouse.current(name)
        path = warehouse.path(version.folder)
        return cls(
            Encoding.load(spark, path),
            Trees(spark, f"{path}/forest"),
            version.notes["cutoff"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, weighted and checkpointed training data that can be reused to fit multiple forests."""

    encoding: Encoding
    rows: DataFrame

    @classmethod
    def prepare(
        cls, train_df: DataFrame, encoding: Encoding | None = None
    ) -> "TrainingSet":
        """Fit the class weights, and the encoding unless one is given, on the labelled rows of ``train_df``.

        Spark's bootstrap sampling depends on row position. Partitioning and sorting by a content hash therefore makes
        the forest reproducible, regardless of storage layout and cluster size.
        """
        train_df = filter_labelled(train_df)
        class_counts, fitted_encoding, num_duplicate_ids = run_concurrently(
            train_df.sparkSession,
            lambda: count_by_class(train_df),
            lambda: encoding or Encoding.learn(train_df),
            train_df.groupBy(APPLICANT_ID).count().filter("count > 1").count,
        )
        if not class_counts:
            raise ValueError("There are no labelled rows to train on.")
        num_partitions = max(
            math.ceil(sum(class_counts.values()) / ROWS_PER_PARTITION), _MIN_PARTITIONS
        )
        # Hash in single precision to ignore the low-order bits, which can change when a feature table is rebuilt.
        feature_arrays = columns_to_array(
            list(fitted_encoding.medians), "float"
        ), columns_to_array(list(fitted_encoding.vocabulary.sizes), "string")
        row_hash = xxhash64(APPLICANT_ID, LABEL, *feature_arrays).alias("_place")
        with Scratch(train_df.sparkSession) as scratch:
            # Duplicate rows share an ID, so deduplication can be skipped when all IDs are unique.
            distinct_df = train_df.withColumn("_copies", lit(1))
            if num_duplicate_ids:
                distinct_df = _with_copies_merged(
                    train_df.select(
                        row_hash, LABEL, *map(quoted, fitted_encoding.widths)
                    ),
                    scratch,
                )
                row_hash = col("_place")
            weighted_df = fitted_encoding.encode(distinct_df, "_inputs").select(
                row_hash,
                "_inputs",
                col(LABEL).cast("double").alias(LABEL, metadata=_BINARY_LABEL_METADATA),
                (balanced_class_weight(class_counts) * col("_copies")).alias("_weight"),
            )
            return cls(
                fitted_encoding,
                checkpoint(
                    weighted_df.repartition(
                        num_partitions, "_place"
                    ).sortWithinPartitions("_place")
                ),
            )

    def is_top_of_deeper_forests(self, settings: ForestSettings) -> bool:
        """Return whether truncating a deeper forest with otherwise equal settings gives exactly these trees.

        Feature subsets are assigned to nodes in pass order, so this holds as long as each level fits in a single pass.
        """
        features_per_node = math.ceil(math.sqrt(sum(self.encoding.widths.values())))
        max_nodes_per_level = settings.trees * 2 ** (settings.max_depth - 1)
        return (
            max_nodes_per_level * features_per_node * _HISTOGRAM_BYTES
            <= _HISTOGRAM_MEGABYTES * 2**20
        )

    def fit(self, settings: ForestSettings = DEFAULT_FOREST_SETTINGS) -> DefaultModel:
        return DefaultModel(
            self.encoding, train_forest(settings.classifier(), self.rows)
        )


def train_model(
    train_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DefaultModel:
    """Fit the fill values, vocabulary, class weights and trees on the labelled rows of a feature table."""
    return TrainingSet.prepare(train_df).fit(settings)


def _with_copies_merged(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate rows to avoid partition skew, recording the number of occurrences in ``_copies``.

    Only duplicated rows are shuffled in full; for all other rows, only the hash is shuffled.
    """
    duplicate_hashes_df = scratch.store(
        rows.groupBy("_place").count().filter("count > 1").select("_place")
    )
    unique_df, duplicates_df = (
        join_stored_lookup(rows, duplicate_hashes_df, "_place", how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated_df = duplicates_df.groupBy(*map(quoted, rows.columns)).agg(
        count("*").alias("_copies")
    )
    return deduplicated_df.unionByName(unique_df.withColumn("_copies", lit(1)))
