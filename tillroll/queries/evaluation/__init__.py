"""Evaluation metrics for the simple baselines that a trained model should outperform."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features, metrics, orders
from tillroll.operators.features import CHURN, HORIZON_DAYS, NUMERIC_FEATURES, SPEND
from tillroll.queries.features import complete_cases
from tillroll.queries.inputs import read_sales


def classification_report(
    spark: SparkSession, source_dir: str, inactivity_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute precision, recall and F1 for predicting churn when recency exceeds ``inactivity_days`` (90 by default)."""
    users = complete_cases(spark, source_dir)
    return metrics.classification_report(
        users, CHURN, f"int(recency_days > {inactivity_days})"
    )


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used alone as a churn score."""
    return _feature_metrics(spark, source_dir).select(
        "feature", "positives", "negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact average precision of each numeric feature used alone as a churn score."""
    return _feature_metrics(spark, source_dir).select(
        "feature", "positives", "average_precision"
    )


def balanced_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the balanced accuracy of the inactivity churn baseline at every recency threshold."""
    sweep = metrics.threshold_sweep(
        metrics.score_curve(complete_cases(spark, source_dir), CHURN, "recency_days")
    )
    return sweep.withColumnsRenamed(
        {"recall_positive": "recall_churned", "recall_negative": "recall_retained"}
    )


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute MAE and R-squared for a naive baseline that forecasts each user's spend as that of the previous 90 days."""
    sales = read_sales(spark, source_dir)
    cutoff = features.cutoff_date(sales)
    lookback_sales = sales.before(cutoff).since(
        cutoff and cutoff - datetime.timedelta(HORIZON_DAYS)
    )
    users = features.complete_cases(features.labelled_features(sales, cutoff))
    forecast = users.join(
        orders.spend_per_user(lookback_sales, "last_spend"), "user_id", "left"
    )
    return metrics.regression_metrics(
        forecast, SPEND, "coalesce(last_spend, 0)"
    ).select("users", "mae", "r2")


def _feature_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.single_feature_metrics(
        complete_cases(spark, source_dir), CHURN, NUMERIC_FEATURES
    )
