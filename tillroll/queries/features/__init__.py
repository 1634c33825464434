"""Features, labels and preprocessing for model training."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import encoding, features, sampling
from tillroll.operators.features import CHURN
from tillroll.queries.inputs import read_sales, prepare_warehouse_with_marts
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each valid order line as history or future, using a cutoff 90 days before the latest line."""
    return features.time_split(read_sales(spark, source_dir))


def user_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's eleven features as of the cutoff, without labels."""
    sales = read_sales(spark, source_dir)
    return features.user_features(sales, features.cutoff_date(sales))


def ml_churn_clv_features(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the feature mart, which holds pre-cutoff features and post-cutoff churn and spend labels."""
    return prepare_warehouse_with_marts(
        spark, source_dir, warehouse, "ml_churn_clv_features"
    ).mart("ml_churn_clv_features")


def user_features_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature mart's rows with true spend and a return rate between 0 and 1."""
    return features.ml_churn_clv_features(read_sales(spark, source_dir), inflated=False)


def complete_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the users who have all eleven features and can be used for training."""
    return features.complete_cases(_build_feature_mart(spark, source_dir))


def holdout_split(
    spark: SparkSession, source_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the complete cases."""
    users = materialize(complete_cases(spark, source_dir).select("user_id"))
    return sampling.holdout_split(users, "user_id", seed=seed)


def stratified_split(
    spark: SparkSession, source_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Return a reproducible random 80/20 train/test split, stratified by the churn label."""
    users = materialize(complete_cases(spark, source_dir).select("user_id", CHURN))
    return sampling.stratified_split(users, "user_id", CHURN, seed=seed)


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count, share and balancing weight of each churn class."""
    return sampling.class_balance(complete_cases(spark, source_dir), CHURN)


def one_hot_encode(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Encode each user's features as a numeric vector and save the fitted vocabulary as ``feature_vocabulary``."""
    users = materialize(
        _build_feature_mart(spark, source_dir).select("user_id", *features.FEATURES)
    )
    fitted_vocabulary = encoding.fit_vocabulary(features.complete_cases(users))
    vocabulary = (warehouse or Warehouse.temporary(spark)).replace_mart(
        "feature_vocabulary", fitted_vocabulary
    )
    return encoding.one_hot_encode(users, vocabulary)


def sample_users(
    spark: SparkSession, source_dir: str, count: int = 50, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of users for inspection."""
    return sampling.sample_users(_build_feature_mart(spark, source_dir), count, seed)


def user_profile(
    spark: SparkSession, source_dir: str, user_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return features as name/value rows for ``user_ids``, or for all users by default."""
    return features.user_profile(user_features(spark, source_dir), user_ids)


def _build_feature_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.ml_churn_clv_features(read_sales(spark, source_dir))
