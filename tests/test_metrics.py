import random
from statistics import mean

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.comparing import assert_same_rows
from tests.settings import LARGE_DATA_CONF, settings
from tests.shops import create_df
from tillroll.operators import metrics

SCORED_SCHEMA = "score double, label bigint"


@pytest.fixture(scope="module")
def scored(spark):
    return create_df(spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], SCORED_SCHEMA)


def test_ranking_metrics_match_worked_example(scored):
    assert_same_rows(metrics.roc_auc(scored, "label", "score"), [(2, 2, 0.75)])
    assert_same_rows(metrics.average_precision(scored, "label", "score"), [(2, 5 / 6)])


def test_classification_report_matches_worked_example(scored):
    expected = [
        ("0", 2 / 3, 1, 0.8, 2),
        ("1", 1, 0.5, 2 / 3, 2),
        ("accuracy", 0.75, 0.75, 0.75, 4),
        ("macro avg", 5 / 6, 0.75, 11 / 15, 4),
        ("weighted avg", 5 / 6, 0.75, 11 / 15, 4),
    ]
    assert_same_rows(
        metrics.classification_report(scored, "label", "int(score > 0.5)"), expected
    )
    assert_same_rows(
        metrics.balanced_accuracy(scored, "label", "int(score > 0.5)"), [(0.75,)]
    )


def test_ranking_metrics_with_tied_scores_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (float(rng.randrange(30) + 6 * label), label)
        for label in rng.choices([0, 1], k=400)
    ]
    positives, negatives = (
        [score for score, label in rows if label == target_label]
        for target_label in (1, 0)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    average_precision = mean(
        mean(label for score, label in rows if score >= threshold)
        for threshold in positives
    )
    scores = create_df(spark, rows, SCORED_SCHEMA)
    with settings(spark, LARGE_DATA_CONF):
        result = metrics.ranking_metrics(metrics.score_curve(scores, "label", "score"))
        assert_same_rows(
            result, [(len(positives), len(negatives), auc, average_precision)]
        )
    assert BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scores
    ) == pytest.approx(auc)


def test_missing_class_yields_nulls_or_zeros_without_raising(scored):
    negatives = scored.filter("label = 0")
    curve = metrics.score_curve(negatives, "label", "score")
    assert_same_rows(metrics.ranking_metrics(curve), [(0, 2, None, None)])
    assert_same_rows(
        metrics.threshold_sweep(curve), [(0.1, None, 0, 0), (0.4, None, 0.5, 0.5)]
    )
    report = metrics.classification_report(negatives, "label", "1").filter(
        "row_name IN ('0', '1')"
    )
    assert_same_rows(report, [("0", 0, 0, 0, 2), ("1", 0, 0, 0, 0)])


def test_regression_metrics(spark):
    predictions = create_df(
        spark,
        [(0.0, 5.0), (0.0, 0.0), (10.0, 10.0), (30.0, 20.0)],
        "label double, guess double",
    )
    assert_same_rows(
        metrics.regression_metrics(predictions, "label", "guess"),
        [(4, 40, 35, 3.75, 19 / 24)],
    )
    assert_same_rows(
        metrics.regression_metrics(predictions.filter("label = 0"), "label", "guess"),
        [(2, 0, 5, 2.5, None)],
    )
