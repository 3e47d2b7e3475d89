import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, rand, spark_partition_id

from lendwright.operators import selection
from lendwright.operators.frames import align_to_schema, create_small_dataframe
from lendwright.operators.joins import (
    KeyedTable,
    join_lookups,
    find_hot_keys,
    join_many_to_many,
)
from lendwright.operators.ranking import with_running_totals
from lendwright.operators.sizing import is_small, measured
from lendwright.operators.splits import (
    assign_folds,
    balanced_class_weight,
    allocate_class_quotas,
    count_by_class,
    assign_holdout,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


def skewed(spark, num_rows: int, value_col: str):
    """Create skewed rows: a third are duplicates with key 0, a sixth have a NULL key, and the rest have unique keys."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END")
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), (key % 5).alias(value_col)
    )


def get_max_partition_fraction(df) -> float:
    sizes = [
        row[1]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def applicants(spark, labels):
    return create_small_dataframe(
        spark, list(enumerate(labels)), "sk_id_curr bigint, target bigint"
    )


def test_only_keys_exceeding_partition_size_are_hot(spark, as_if_large):
    assert {
        row.key for row in find_hot_keys(skewed(spark, 60_000, "a"), "key").collect()
    } == {0, None}
    assert find_hot_keys(spark.range(60_000), "id") is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = skewed(spark, 3000, "a")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS b")
    assert_same_rows(
        join_lookups(df, [lookup_df], "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("left_rows, right_rows", [(900, 30), (30, 900), (700, 700)])
def test_salted_many_to_many_join_matches_plain_join(
    spark, as_if_large, how, left_rows, right_rows
):
    left = skewed(spark, left_rows, "a")
    right = skewed(spark, right_rows, "b").coalesce(2)
    assert Counter(rows_of(join_many_to_many(left, right, "key", how))) == Counter(
        rows_of(left.join(right, "key", how))
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    df = skewed(spark, 60_000, "a")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS b")
    assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(join_lookups(df, [lookup_df], "key")) < 1 / 4
    assert get_max_partition_fraction(join_many_to_many(lookup_df, df, "key")) < 1 / 4


def test_key_with_few_rows_but_high_join_fanout_is_spread_across_partitions(
    spark, as_if_large
):
    left, right = (
        spark.range(20_000).selectExpr("if(id < 500, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    assert find_hot_keys(left, "key") is None
    joined_df = join_many_to_many(left, right, "key")
    assert joined_df.count() == 500**2 + 19_500
    assert get_max_partition_fraction(joined_df) < 1 / 3


def test_unique_join_key_skips_skew_sampling(spark, as_if_large):
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('was read'), id) AS key"
    )
    assert join_lookups(
        failing_df, [spark.range(9).toDF("key")], "key", unique=True
    ).columns == ["key"]


def test_keyed_table_filter_matches_semi_join(spark, as_if_large):
    df = skewed(spark, 6000, "a")
    keys_df = spark.range(0, 6000, 5).toDF("key")
    filtered_df = KeyedTable.of(df, "key").having(keys_df)
    assert_same_rows(filtered_df, df.join(keys_df, "key", "left_semi"))
    assert get_max_partition_fraction(filtered_df) < 1 / 2


def test_running_totals_accumulate_per_group_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big", "big", "small", None]), position, rng.randrange(9))
        for position in range(500)
    ]
    expected = []
    for group in ("big", "small", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    df = create_small_dataframe(
        spark, rows, "grouping string, place bigint, amount bigint"
    )
    assert_same_rows(
        with_running_totals(df, [desc("place")], ["amount"], ["grouping"]), expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.none(), st.sampled_from([0.0, 1.0]), st.floats(allow_nan=False)),
        max_size=30,
    )
)
def test_selecting_all_ranks_returns_sorted_non_null_values(spark, values):
    df = create_small_dataframe(
        spark, [(0, value) for value in values], "group int, value double"
    )
    actual = selection.find_values_at_ranks(
        df, lambda sizes: {group: range(1, size + 1) for group, size in sizes.items()}
    )
    assert actual.get(0, []) == sorted(value for value in values if value is not None)


def test_rank_selection_is_exact_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(selection, "SKETCH_STEPS", 20)
    monkeypatch.setattr(selection, "MAX_CANDIDATES", 30)
    rng = random.Random(2)
    groups = {
        0: [rng.lognormvariate(0, 9) for _ in range(6000)],
        1: [
            rng.choice([7.0, 7.0, rng.random(), 7 + rng.random()]) for _ in range(6000)
        ],
    }
    ranks = [1, 2, 1400, 3000, 3001, 4700, 6000]
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, "group int, value double").repartition(7)
    actual = selection.find_values_at_ranks(
        df, lambda sizes: dict.fromkeys(sizes, ranks)
    )
    assert actual == {
        group: [sorted(values)[rank - 1] for rank in ranks]
        for group, values in groups.items()
    }


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 90, 1: 10}, {0: 18, 1: 2}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 4, 1: 7}, {0: 1, 1: 2}),
        ({1: 6}, {1: 2}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(spark, sizes, quotas):
    assert allocate_class_quotas(sizes, Fraction(1, 5)) == quotas
    split_rows = assign_holdout(applicants(spark, Counter(sizes).elements())).collect()
    assert Counter(row.target for row in split_rows if row.held_out) == Counter(quotas)


def test_holdout_and_fold_assignment_allow_column_pruning(spark, tmp_path):
    applicants(spark, [0, 0, 0, 1] * 25).withColumn("unread", rand(1)).write.parquet(
        str(tmp_path / "rows")
    )
    folds_df = assign_folds(
        assign_holdout(spark.read.parquet(str(tmp_path / "rows"))).filter(
            "NOT held_out"
        ),
        4,
    )
    train_df = folds_df.filter("fold != 2").select("target")
    assert train_df.count() == 60
    assert "unread" not in get_physical_plan(train_df)


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    applicants_df = applicants(spark, [0, 0, 0, 1] * 250)

    def get_holdout_ids(df, seed=42):
        return {
            row.sk_id_curr
            for row in assign_holdout(df, seed=seed).filter("held_out").collect()
        }

    holdout_ids = get_holdout_ids(applicants_df)
    assert holdout_ids == get_holdout_ids(
        applicants_df.repartition(5).withColumn("other", rand(1))
    )
    assert len(holdout_ids & get_holdout_ids(applicants_df, seed=43)) < 70
    assert 70 < sum(applicant_id < 500 for applicant_id in holdout_ids) < 130


def test_rows_without_a_valid_label_are_never_held_out(spark):
    split_rows = assign_holdout(applicants(spark, [None, 2, 0, 0, 0, 0, 0])).collect()
    assert [row.target for row in split_rows if row.held_out] == [0]
    assert len(split_rows) == 7
    assert assign_holdout(applicants(spark, [])).count() == 0


def test_holdout_split_includes_rows_with_null_ids(spark):
    df = applicants(spark, [0] * 50).selectExpr(
        "bigint(NULL) AS sk_id_curr", "target", "sk_id_curr AS income"
    )
    assert assign_holdout(df).filter("held_out").count() == 10


def test_folds_are_stratified_by_class(spark):
    sizes = Counter(
        (row.target, row.fold)
        for row in assign_folds(applicants(spark, [0] * 103 + [1] * 3), 5).collect()
    )
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [20, 20, 21, 21, 21]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize(
    "labels, weights", [([0] * 8 + [1] * 2, {0: 0.625, 1: 2.5}), ([1, 1], {1: 1.0})]
)
def test_class_weights_give_every_class_the_same_total(spark, labels, weights):
    df = applicants(spark, labels)
    assert (
        dict(df.select("target", balanced_class_weight(count_by_class(df))).collect())
        == weights
    )


def test_align_to_schema_drops_adds_casts_and_reorders_columns(spark):
    df = create_small_dataframe(spark, [(3, 9, "x")], "C int, extra int, a string")
    aligned_df = align_to_schema(df, {"a": "string", "b": "bigint", "c": "double"})
    assert aligned_df.dtypes == [("a", "string"), ("b", "bigint"), ("c", "double")]
    assert rows_of(aligned_df) == [("x", None, 3.0)]


def test_measured_dataframe_is_detected_as_small_and_unpersisted_on_exit(spark):
    filtered_df = spark.range(3_000_000).filter("id < 5")
    assert not is_small(filtered_df)
    with measured(filtered_df) as measured_df:
        assert is_small(measured_df)
    assert not filtered_df.storageLevel.useMemory
