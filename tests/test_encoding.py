import math
from collections import Counter

import pytest
from pyspark.ml.linalg import SparseVector

from lendwright.features.sql import LABELLED_FEATURE_TABLE
from lendwright.model import queries, sql
from lendwright.model.encoding import Encoding
from lendwright.model.forest import DefaultModel, ForestSettings, TrainingSet
from lendwright.operators.frames import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_name,
    rows_of,
    run_sql,
)

FEATURES_SCHEMA = "sk_id_curr bigint, target bigint, kind string, `amount.paid` int, never double, blank string, flag boolean"


@pytest.fixture
def training(spark):
    kinds = ["b", "a", "b", "a", "c", None, None, None]
    amounts = [1, 2, 3, 4, None, None, None, None]
    return create_small_dataframe(
        spark,
        [(9, 1, *values, None, None, True) for values in zip(kinds, amounts)],
        FEATURES_SCHEMA,
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.label_and_inputs, sql.LABEL_AND_INPUTS),
        (queries.inputs_by_type, sql.INPUTS_BY_TYPE),
        (queries.aligned_new_applications, sql.ALIGNED_NEW_APPLICATIONS),
        (queries.balanced_class_weights, sql.BALANCED_CLASS_WEIGHTS),
        (queries.impute_median, sql.MEDIAN_IMPUTED),
        (queries.impute_mode, sql.MODE_IMPUTED),
        (queries.one_hot_encode, sql.ONE_HOT_SLOTS),
        (queries.assemble_features, sql.ASSEMBLED_FEATURES),
    ],
    ids=query_name,
)
def test_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query, statement, spark, folder)


def test_inputs_are_selected_by_type_and_all_null_columns_are_not_encoded(training):
    encoding = Encoding.learn(training)
    assert list(encoding.inputs) == ["amount.paid", "never", "kind", "blank"]
    assert (encoding.medians, encoding.modes) == ({"amount.paid": 2.5}, {"kind": "a"})
    assert encoding.widths == {"amount.paid": 1, "kind": 3}


def test_imputes_missing_values_and_encodes_unseen_category_as_zeros(spark, training):
    rows = [("c", 7.0, "x"), (None, math.nan, "x"), ("zz", None, "x")]
    new_df = create_small_dataframe(
        spark, rows, "KIND string, `amount.paid` double, extra string"
    )
    encoded_df = Encoding.learn(training).encode(new_df)
    assert encoded_df.columns == [*new_df.columns, "features"]
    assert [list(row.features) for row in encoded_df.collect()] == [
        [7, 0, 0, 1],
        [2.5, 1, 0, 0],
        [2.5, 0, 0, 0],
    ]


def test_missing_input_columns_are_imputed(spark, training):
    assert list(Encoding.learn(training).encode(spark.range(1)).first().features) == [
        2.5,
        1,
        0,
        0,
    ]


def test_null_can_be_encoded_as_separate_category(spark, training):
    encoding = Encoding.learn(training, null_is_category=True)
    expected = [
        ("kind", "a", 0),
        ("kind", "b", 1),
        ("kind", "c", 2),
        ("kind", None, 3),
        ("blank", None, 0),
    ]
    assert_same_rows(encoding.vocabulary.table, expected)
    assert list(encoding.encode(spark.range(1)).first().features) == [
        2.5,
        0,
        0,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("kept", ["kind", "amount.paid"])
def test_encodes_categorical_only_or_numeric_only_input(training, kept):
    single_column_df = training.select(f"`{kept}`")
    encoding = Encoding.learn(single_column_df)
    assert encoding == Encoding.learn(training).restricted_to([kept])
    assert len(encoding.encode(single_column_df).first().features) == sum(
        encoding.widths.values()
    )


def test_high_cardinality_column_is_passed_to_model_as_sparse_vector(spark, warehouse):
    df = spark.range(120_000).selectExpr(
        "id AS sk_id_curr", "id % 2 AS target", "lpad(id, 6, '0') AS code", "1 AS n"
    )
    encoding = Encoding.learn(df)
    sample_df = df.filter("sk_id_curr % 9999 = 0")
    TrainingSet.prepare(sample_df, encoding).fit(
        ForestSettings(trees=2, max_depth=2)
    ).save(warehouse)
    model = DefaultModel.load(warehouse)
    for row in model.vectors(model.score(sample_df)).collect():
        assert row["_inputs"] == SparseVector(120_001, {0: 1, 1 + row.sk_id_curr: 1})
        assert 0 <= row.pd_default <= 1


def test_matches_sql_when_vocabulary_is_too_large_to_broadcast(
    spark, odd_folder, as_if_large
):
    assert_matches_sql(queries.impute_mode, sql.MODE_IMPUTED, spark, odd_folder)
    assert_matches_sql(queries.one_hot_encode, sql.ONE_HOT_SLOTS, spark, odd_folder)
    assert_matches_sql(
        queries.assemble_features, sql.ASSEMBLED_FEATURES, spark, odd_folder
    )


def test_approx_medians_are_within_rank_error(spark, folder):
    features = run_sql(LABELLED_FEATURE_TABLE, folder)
    estimates = rows_of(queries.approx_feature_medians(spark, folder))
    assert len(estimates) == 64
    for name, non_null_count, estimate in estimates:
        values = sorted(features[name].drop_null().to_pylist())
        assert non_null_count == len(values)
        if values:
            assert (
                values[max(math.floor(0.499 * non_null_count) - 1, 0)] - 1e-9
                <= estimate
            )
            assert estimate <= values[math.ceil(0.501 * non_null_count) - 1] + 1e-9
        else:
            assert estimate is None


def test_stratified_split_preserves_default_rate(spark, folder):
    counts = Counter(
        row[1:] for row in rows_of(queries.stratified_split(spark, folder))
    )
    holdout_size = counts[0, True] + counts[1, True]
    assert holdout_size == math.ceil(counts.total() / 5)
    assert counts[1, True] == pytest.approx(
        holdout_size * (counts[1, True] + counts[1, False]) / counts.total(), abs=0.5
    )
