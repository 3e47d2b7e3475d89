import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    unwrap_udt,
)

from lendwright.model import forest, queries, trees
from lendwright.model.forest import (
    DEFAULT_FOREST_SETTINGS,
    DefaultModel,
    ForestSettings,
    train_model,
)
from lendwright.operators.frames import create_small_dataframe
from lendwright.operators.splits import assign_holdout
from lendwright.plans.training import train_on_split
from tests.support import compute_pairwise_auc, get_physical_plan, rows_of

SMALL_FOREST = ForestSettings(trees=12, max_depth=4)
LARGER_FOREST = ForestSettings(trees=61, max_depth=4)
FEATURES_SCHEMA = "sk_id_curr bigint, target bigint, amt_credit double, pos_risk double, noise double, same int, kind string"


def applicants(spark, num_rows: int, first_id: int = 0):
    """Generate applicants whose label depends strongly on ``pos_risk``, weakly on ``kind``, and on no other feature."""
    rng, rows = random.Random(first_id), []
    for applicant_id in range(first_id, first_id + num_rows):
        risk = rng.random()
        kind = rng.choice(["safe", "risky", "", None])
        label = int(rng.random() < risk**4 + 0.1 * (kind == "risky"))
        rows.append(
            (
                applicant_id,
                label,
                rng.choice([1000.0, 2000.0, None]),
                risk,
                rng.random(),
                1,
                kind,
            )
        )
    return create_small_dataframe(spark, rows, FEATURES_SCHEMA)


def collect_scores(model: DefaultModel, features_df) -> dict[int, float]:
    return dict(model.score(features_df).select("sk_id_curr", "pd_default").collect())


@pytest.fixture(scope="module")
def known(spark):
    return applicants(spark, 1500)


@pytest.fixture(scope="module")
def unseen(spark):
    return applicants(spark, 1000, first_id=10_000)


@pytest.fixture(scope="module")
def model(known):
    return train_model(known, LARGER_FOREST)


def test_default_forest_settings():
    assert DEFAULT_FOREST_SETTINGS == ForestSettings(
        trees=300, max_depth=12, min_leaf_rows=1, seed=42
    )


def test_model_ranks_unseen_applicants_and_balances_classes(model, unseen):
    scored_rows = rows_of(model.score(unseen).select("target", "pd_default"))
    labels, scores = np.array(scored_rows).T
    assert compute_pairwise_auc(scored_rows) > 0.8
    assert labels.mean() < 0.3
    assert (
        scores[labels == 0].mean() + scores[labels == 1].mean()
    ) / 2 == pytest.approx(0.5, abs=0.03)


def test_score_is_mean_of_tree_probabilities(model, unseen):
    row = model.vectors(model.score(unseen)).first()
    tree_probabilities = [
        tree.predictProbability(row["_inputs"])[1] for tree in model.forest.trees
    ]
    assert len(tree_probabilities) == 61
    assert row.pd_default == pytest.approx(np.mean(tree_probabilities))


def test_batch_scoring_exactly_matches_spark_ml_on_sparse_and_dense_vectors(
    model, unseen
):
    zeroed_cols = {
        name: expr(f"if(sk_id_curr % 3 = 0, 0, {name})")
        for name in ("amt_credit", "noise", "same")
    }
    df = unseen.withColumns(zeroed_cols)
    expected_df = model.forest.transform(model.vectors(df))
    assert expected_df.select(unwrap_udt("_inputs")["type"]).distinct().count() == 2
    assert collect_scores(model, df) == dict(
        expected_df.select("sk_id_curr", vector_to_array("_probabilities")[1]).collect()
    )
    assert get_physical_plan(model.score(df)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "rows_per_partition, partitions", [(forest.ROWS_PER_PARTITION, 4), (100, 15)]
)
def test_fit_uses_default_settings_regardless_of_partition_count(
    known, monkeypatch, rows_per_partition, partitions
):
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", rows_per_partition)
    training_set = forest.TrainingSet.prepare(known)
    fitted_forest = training_set.fit().forest
    assert training_set.rows.rdd.getNumPartitions() == partitions
    assert (
        fitted_forest.getNumTrees,
        fitted_forest.getMaxDepth(),
        fitted_forest.getSeed(),
    ) == (300, 12, 42)


def test_duplicates_are_merged_into_one_weighted_row(known):
    duplicates_df = (
        known.filter("sk_id_curr = 5")
        .withColumn("copy", explode(sequence(lit(1), lit(750))))
        .drop("copy")
    )
    prepared_df = forest.TrainingSet.prepare(known.union(duplicates_df)).rows
    assert tuple(prepared_df.agg(F.count("*"), F.sum("_weight")).first()) == (
        1500,
        pytest.approx(2250),
    )


def test_unique_ids_skip_deduplication_with_same_partitioning_and_order(
    model, known, monkeypatch
):
    def collect_partition_layout(df):
        prepared_df = forest.TrainingSet.prepare(df, model.encoding).rows
        return prepared_df.select(
            spark_partition_id(), "_place", "_inputs", "target"
        ).collect()

    expected = collect_partition_layout(known.union(known.filter("sk_id_curr = 5")))
    monkeypatch.setattr(
        forest,
        "_with_copies_merged",
        lambda *_: pytest.fail("The rows were searched for copies."),
    )
    assert collect_partition_layout(known) == expected


def test_reloaded_model_produces_identical_scores(model, known, unseen, warehouse):
    train_model(known, SMALL_FOREST).save(warehouse)
    model.save(warehouse)
    loaded_model = DefaultModel.load(warehouse)
    assert loaded_model.encoding == model.encoding
    assert collect_scores(loaded_model, unseen) == collect_scores(model, unseen)


def test_large_forest_round_trips_through_size_limited_part_files(
    spark, model, unseen, warehouse, monkeypatch
):
    monkeypatch.setattr(trees, "NODES_PER_PART", 300)
    DefaultModel(model.encoding, trees.Trees(spark, model.forest)).save(warehouse)
    nodes_df = spark.read.parquet(
        f"{warehouse.path(warehouse.current(forest.DEFAULT_MODEL).folder)}/forest/*/data"
    )
    nodes_per_file = [
        count for _, count in nodes_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert max(nodes_per_file) < 450 < sum(nodes_per_file) == model.forest.totalNumNodes

    loaded_model = DefaultModel.load(warehouse)
    assert collect_scores(loaded_model, unseen) == collect_scores(model, unseen)
    assert loaded_model.forest.toDebugString == model.forest.toDebugString
    assert loaded_model.forest.featureImportances == model.forest.featureImportances
    assert (
        loaded_model.forest.getNumTrees,
        loaded_model.forest.getMaxDepth(),
        loaded_model.forest.getSeed(),
    ) == (61, 4, 42)


def test_score_is_independent_of_id_label_and_other_rows(model, unseen):
    single_row_df = (
        unseen.filter("sk_id_curr = 10007")
        .withColumn("sk_id_curr", lit(1))
        .drop("target")
    )
    assert collect_scores(model, single_row_df) == {
        1: collect_scores(model, unseen)[10_007]
    }


def test_training_is_independent_of_partitioning_and_row_order(
    known, unseen, many_partitions, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", 400)
    shuffled_df = known.repartition(5, "noise").sortWithinPartitions("pos_risk")
    expected, actual = (
        collect_scores(train_model(df, SMALL_FOREST), unseen)
        for df in (known, shuffled_df)
    )
    assert expected == actual


def test_holdout_rows_do_not_leak_into_training(known, unseen):
    baseline_model, split_df = train_on_split(known, SMALL_FOREST)
    corrupted_cols = {
        "pos_risk": expr("if(held_out, 1e6, pos_risk)"),
        "kind": expr("if(held_out, 'new', kind)"),
    }
    retrained_model, _ = train_on_split(
        split_df.withColumns(corrupted_cols).drop("held_out"), SMALL_FOREST
    )
    assert retrained_model.encoding == baseline_model.encoding
    assert collect_scores(retrained_model, unseen) == collect_scores(
        baseline_model, unseen
    )
