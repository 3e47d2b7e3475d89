import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from lendwright.evaluation import classification, queries, ranking, sql
from lendwright.operators.frames import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    compute_pairwise_auc,
    query_name,
    rows_of,
    run_sql,
)

EXAMPLE_SCORES = [
    (0, 0.1),
    (0, 0.2),
    (0, 0.4),
    (0, 0.5),
    (1, 0.4),
    (1, 0.5),
    (1, 0.8),
    (1, None),
    (None, 0.9),
]

QUERIES = [
    (queries.roc_auc, sql.ROC_AUC),
    (queries.roc_curve, sql.ROC_CURVE),
    (queries.high_recall_cutoff, sql.HIGH_RECALL_CUTOFF),
    (queries.score_quality_by_group, sql.SCORE_QUALITY_BY_GROUP),
    (queries.predicted_defaults, sql.PREDICTED_DEFAULTS),
    (queries.confusion_matrix, sql.CONFUSION_MATRIX),
    (queries.default_recall, sql.DEFAULT_RECALL),
    (queries.classification_report, sql.CLASSIFICATION_REPORT),
    (queries.threshold_sweep, sql.THRESHOLD_SWEEP),
]


def create_scores_df(spark, rows):
    return create_small_dataframe(spark, rows, "target bigint, pd_default double")


@pytest.mark.parametrize("query, statement", QUERIES, ids=query_name)
def test_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query, statement, spark, folder)


@pytest.mark.parametrize("query, statement", QUERIES, ids=query_name)
def test_matches_sql_on_empty_input(spark, empty_folder, query, statement):
    assert_matches_sql(query, statement, spark, empty_folder)


def test_metrics_match_worked_example(spark):
    scores_df = create_scores_df(spark, EXAMPLE_SCORES)
    assert_same_rows(ranking.roc_auc(scores_df), [(3, 4, 10 / 12)])
    assert_same_rows(
        classification.confusion_matrix(scores_df),
        [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    )
    assert_same_rows(
        classification.classification_report(scores_df),
        [
            ("0", 3 / 4, 3 / 4, 3 / 4, 4),
            ("1", 2 / 3, 2 / 3, 2 / 3, 3),
            ("accuracy", None, None, 5 / 7, 7),
            ("macro avg", 17 / 24, 17 / 24, 17 / 24, 7),
            ("weighted avg", 5 / 7, 5 / 7, 5 / 7, 7),
        ],
    )


@pytest.mark.parametrize("label", [0, 1])
def test_auc_is_null_for_single_class(spark, label):
    scores_df = create_scores_df(spark, [(label, 0.1), (label, 0.7)])
    class_counts = (2 * label, 2 - 2 * label)
    assert (
        rows_of(ranking.roc_auc(scores_df))
        == rows_of(ranking.approx_roc_auc(scores_df))
        == [(*class_counts, None)]
    )
    assert ranking.recall_cutoffs(scores_df).count() == 7 * label


@pytest.mark.parametrize(
    "shape",
    [
        pytest.param(lambda risk: risk, id="even"),
        pytest.param(lambda risk: 0.5 + risk * 1e-12, id="crowded"),
        pytest.param(lambda risk: round(risk, 1), id="coarse"),
        pytest.param(lambda risk: max(risk, 0.6), id="one large tie"),
        pytest.param(lambda risk: risk**40, id="long tail"),
        pytest.param(lambda risk: 0.2, id="constant"),
    ],
)
def test_approx_auc_is_within_tolerance_across_score_distributions(
    spark, many_partitions, shape
):
    rng = random.Random(3)
    risks = [rng.random() for _ in range(60_000)]
    scores_df = create_scores_df(
        spark, [(int(rng.random() < risk / 2), shape(risk)) for risk in risks]
    ).repartition(9)
    exact = ranking.roc_auc(scores_df).first()
    estimate = ranking.approx_roc_auc(scores_df).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="pd_default", labelCol="target", numBins=0
    )
    assert exact.auc == pytest.approx(evaluator.evaluate(scores_df), abs=1e-9)
    assert estimate[:2] == exact[:2]
    assert estimate.approx_auc == pytest.approx(exact.auc, abs=0.0015)


def test_scorecard_approx_auc_matches_pairwise_auc(spark, folder):
    outcomes = rows_of(run_sql(f"SELECT target, pd FROM ({sql.OUTCOMES})", folder))
    assert queries.approx_roc_auc(spark, folder).first().approx_auc == pytest.approx(
        compute_pairwise_auc(outcomes), abs=0.0015
    )


def assert_maximum_likelihood_fit(
    outcomes, intercept: float, slope: float
) -> np.ndarray:
    labels, scores = np.array(outcomes).T
    scores = scores.clip(0.0001, 0.9999)
    log_odds = np.log(scores / (1 - scores))
    fitted = np.exp(-np.logaddexp(0, -(intercept + slope * log_odds)))
    assert np.mean(labels - fitted) == pytest.approx(0, abs=1e-10)
    assert np.mean(
        (labels - fitted) * (log_odds - log_odds.mean()) / log_odds.std()
    ) == pytest.approx(0, abs=1e-10)
    return fitted
