"""Training, evaluation and scoring for the churn and spend models."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import scoring, training
from tillroll.queries.inputs import (
    read_sales,
    prepare_warehouse_with_marts,
    prepare_warehouse_with_models,
)
from tillroll.sources.shop import Shop
from tillroll.storage.warehouse import Warehouse


def train_churn_model(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train, evaluate and save a classifier that predicts which users will place no orders in the next 90 days."""
    return training.train_churn_model(
        prepare_warehouse_with_marts(
            spark, source_dir, warehouse, training.FEATURE_MART
        )
    )


def train_clv_model(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train, evaluate and save a regressor for next-90-day spend. Include the probabilistic CLV for comparison."""
    return training.train_clv_model(
        prepare_warehouse_with_marts(
            spark, source_dir, warehouse, training.FEATURE_MART
        )
    )


def score_users(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each user's churn and spend with the saved models. Train them first if no warehouse is given."""
    return scoring.score_users(
        prepare_warehouse_with_models(spark, source_dir, warehouse)
    )


def retention_targets(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank current high-value buyers by churn risk. Train the models first if no warehouse is given."""
    return scoring.retention_targets(
        read_sales(spark, source_dir),
        prepare_warehouse_with_models(spark, source_dir, warehouse),
    )


def churn_backtest(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run out-of-time validation of the churn model: train on the previous period and predict the latest one."""
    return training.churn_backtest(
        read_sales(spark, source_dir), warehouse or Warehouse.temporary(spark)
    )


def clv_model_comparison(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the gradient-boosted and probabilistic forecasts with actual spend on the same held-out users."""
    return training.clv_model_comparison(train_clv_model(spark, source_dir, warehouse))


def churn_drivers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank the churn model's eleven features by importance."""
    return training.churn_drivers(
        prepare_warehouse_with_marts(
            spark, source_dir, warehouse, training.FEATURE_MART
        )
    )


def churn_early_stopping(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Select the churn model's tree count by validation loss, save the model and return its learning curve."""
    return training.churn_early_stopping(
        prepare_warehouse_with_marts(
            spark, source_dir, warehouse, training.FEATURE_MART
        )
    )


def churn_calibration(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare predicted and actual churn by risk decile, with and without correcting for class weights."""
    return training.churn_calibration(train_churn_model(spark, source_dir, warehouse))


def churn_browsing_gain(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each modelled user's churn probability with and without clickstream features to measure their effect."""
    warehouse = prepare_warehouse_with_marts(
        spark, source_dir, warehouse, training.FEATURE_MART
    )
    return training.churn_browsing_gain(Shop(spark, source_dir), warehouse)


def user_prediction_lookup(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return predictions and input features for every account. Train the models first if no warehouse is given."""
    accounts = Shop(spark, source_dir).table("users").selectExpr("id AS user_id")
    return scoring.user_prediction_lookup(
        prepare_warehouse_with_models(spark, source_dir, warehouse), accounts
    )
