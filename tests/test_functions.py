import math

import pytest
from pyspark.sql.functions import col, lit

from lendwright.functions.aggregates import any_row, correlation, share_if, total
from lendwright.functions.risk import BASE_POLICY, RiskPolicy, predict_default
from lendwright.functions.scalar import (
    bucketize,
    clip,
    column,
    constant,
    days_to_years,
    non_finite_to_null,
    holds,
    membership_flag,
    ratio_or_zero,
    safe_ratio,
    zero_to_null,
)
from lendwright.operators.frames import create_small_dataframe
from tests.odd_tables import TEXTS


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, dtype="double"):
        df = create_small_dataframe(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_zero_and_non_finite_values_convert_to_null(evaluate):
    assert evaluate(zero_to_null("x"), [0.0, -0.0, 2.0, None]) == [
        None,
        None,
        2.0,
        None,
    ]
    assert evaluate(non_finite_to_null("x"), [math.nan, math.inf, -math.inf, -1.0]) == [
        None,
        None,
        None,
        -1.0,
    ]


def test_ratios_handle_division_by_zero(evaluate):
    assert evaluate(safe_ratio(lit(3), "x"), [2, 0, None], "bigint") == [
        1.5,
        None,
        None,
    ]
    assert evaluate(ratio_or_zero(lit(3), "x"), [2, 0], "bigint") == [1.5, 0.0]


def test_days_to_years_flips_sign_without_negative_zero(evaluate):
    assert (
        str(evaluate(days_to_years("x"), [-730, 0, 365, None], "bigint"))
        == "[2.0, 0.0, -1.0, None]"
    )


def test_clip_preserves_nulls(evaluate):
    assert evaluate(clip("x", lower=0), [-3, 4, None], "bigint") == [0, 4, None]
    assert evaluate(clip("x", lower=-1, upper=1), [-3, 0, 4, None], "bigint") == [
        -1,
        0,
        1,
        None,
    ]


def test_conditions_are_false_for_nulls(evaluate):
    assert evaluate(holds(col("x") > 0), [1.0, 0.0, None]) == [True, False, False]
    assert evaluate(
        membership_flag("x", ["1", "2"]), ["1", " 1", "C", None], "string"
    ) == [1, 0, 0, 0]


def test_bucketize_lower_bound_is_inclusive(evaluate):
    assert evaluate(bucketize("x", [10, 20]), [9.99, 10.0, 25.0, None]) == [0, 1, 2, -1]


def test_literals_and_column_names_support_special_characters(spark):
    assert spark.range(1).select(constant([*TEXTS, None], "array<string>")).first()[
        0
    ] == [*TEXTS, None]
    assert spark.range(1).toDF("a.b `c`").select(column("a.b `c`")).first()[0] == 0


def test_aggregates_handle_nulls(evaluate):
    is_positive = col("x") > 0
    assert evaluate(total("x"), [None, None]) == [0.0]
    assert evaluate(share_if(is_positive), [1.0, -1.0, None, None]) == [0.25]
    assert evaluate(any_row(is_positive), [None]) == [False]


def test_correlation_is_null_when_undefined(evaluate):
    x = col("x")
    assert evaluate(correlation(x, -3 * x), [0.1, 0.2, None, 0.7]) == [
        pytest.approx(-1.0)
    ]
    assert evaluate(correlation(x, lit(0.1)), [0.1, 0.2, 0.7]) == [None]
    assert evaluate(correlation(x, x), [0.1, None]) == [None]


def test_score_at_threshold_is_assigned_to_higher_risk_bucket(evaluate):
    buckets = evaluate(
        BASE_POLICY.bucket("x"), [0.0, 0.0499, 0.05, 0.1999, 0.2, 1.5, math.nan, None]
    )
    assert buckets == ["Low", "Low", "Medium", "Medium", "High", "High", "High", "High"]


def test_predict_default_cutoff_is_inclusive(evaluate):
    assert evaluate(predict_default("x"), [0.4999, 0.5]) == [0, 1]


def test_policy_supports_custom_thresholds_labels_and_loss_given_default(spark):
    policy = RiskPolicy((0.1, 0.2, 0.3), ("A", "B", "C", "D"), loss_given_default=0.5)
    scores_df = create_small_dataframe(
        spark, [(0.25, 1000.0), (0.1, None)], "pd_default double, amt_credit double"
    )
    assert [row[2:] for row in policy.apply(scores_df).collect()] == [
        ("C", 125.0),
        ("B", None),
    ]
    assert [
        row.expected_loss
        for row in policy.apply(scores_df.drop("amt_credit")).collect()
    ] == [None, None]


@pytest.mark.parametrize(
    "setting",
    [{"thresholds": (0.2, 0.05)}, {"labels": ("A",)}, {"loss_given_default": 45}],
)
def test_invalid_policy_is_rejected(setting):
    with pytest.raises(ValueError):
        RiskPolicy(**setting)
