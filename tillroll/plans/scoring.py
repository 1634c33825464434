"""Batch inference with the saved models. This module does no training."""

import datetime

from pyspark.sql import DataFrame

from tillroll.functions.columns import day, collect_scalar
from tillroll.functions.joins import build_pushdown_filter
from tillroll.operators import features, models, orders, rfm, segments
from tillroll.parallel import run_parallel
from tillroll.plans.training import FEATURE_MART, load_models
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse

PREDICTION_COLUMNS = ["churn_probability", "predicted_spend"]


def score_users(warehouse: Warehouse) -> DataFrame:
    """Predict churn probability and spend for every user in the feature mart with no missing features."""
    churn_model, spend_model = load_models(warehouse)
    return models.score_users(
        warehouse.mart(FEATURE_MART), churn_model, spend_model
    ).select("user_id", "scored", *PREDICTION_COLUMNS)


def user_prediction_lookup(
    warehouse: Warehouse, requested_users: DataFrame
) -> DataFrame:
    """Return both predictions and their eleven input features for each distinct requested ``user_id``.

    ``outcome`` explains null predictions: ``no_history`` (not in the feature mart) or ``incomplete`` (missing features).
    """
    user_features = warehouse.mart(FEATURE_MART).filter(
        build_pushdown_filter(requested_users, "user_id")
    )
    scores = models.score_users(user_features, *load_models(warehouse))
    outcome_expr = "CASE scored WHEN true THEN 'scored' WHEN false THEN 'incomplete' ELSE 'no_history' END AS outcome"
    results = (
        requested_users.select("user_id").distinct().join(scores, "user_id", "left")
    )
    return results.selectExpr(
        "user_id",
        outcome_expr,
        *PREDICTION_COLUMNS,
        *features.NUMERIC_FEATURES,
        *features.CATEGORICAL_FEATURES
    )


def retention_targets(sales: Sales, warehouse: Warehouse) -> DataFrame:
    """Score current high-value buyers for the next 90 days and rank them by churn risk."""

    def build_candidates() -> DataFrame:
        totals = materialize(orders.buyer_totals(sales, *features.DEMOGRAPHICS))
        latest_date = collect_scalar(totals, "max(last_line_date)")
        user_features = features.features_from_totals(
            totals, day(latest_date and latest_date + datetime.timedelta(1))
        )
        high_value_buyers = segments.high_value_buyers(
            rfm.rfm_user_features(rfm.rfm_metrics(totals))
        )
        buyer_segments = high_value_buyers.selectExpr(
            "user_id", "user_segment", "monetary AS true_spend"
        )
        return features.complete_cases(user_features).join(buyer_segments, "user_id")

    (churn_model, spend_model), buyers = run_parallel(
        warehouse.spark, lambda: load_models(warehouse), build_candidates
    )
    scores = models.score_users(buyers, churn_model, spend_model).selectExpr(
        "user_id",
        "user_segment",
        "true_spend AS monetary",
        "recency_days",
        *PREDICTION_COLUMNS
    )
    return segments.rank_by_churn_risk(materialize(scores))
