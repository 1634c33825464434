"""Train, evaluate, save and backtest the churn and spend models."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from tillroll.errors import MissingArtifactError
from tillroll.functions.columns import create_enumerated_df, collect_scalar
from tillroll.operators import (
    features,
    journeys,
    lifetime_value,
    metrics,
    models,
    sampling,
)
from tillroll.operators.features import CHURN, SPEND
from tillroll.operators.models import BoostedModel, Boosting
from tillroll.parallel import parallel_map, run_parallel
from tillroll.sources.sales import Sales
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import materialize, run_and_materialize, scratch_scope
from tillroll.storage.warehouse import Warehouse

FEATURE_MART = "ml_churn_clv_features"
CHURN_MODEL = "churn_model"
SPEND_MODEL = "clv_regressor"
TRAINING_JOB_BY_MODEL = {
    CHURN_MODEL: "train_churn_model",
    SPEND_MODEL: "train_clv_model",
}
TRAIN, TEST = "split = 'train'", "split = 'test'"
SPEND_FORECASTS = {
    "boosted": "predicted_spend",
    "probabilistic": "probabilistic_clv",
    "train_mean": "train_mean",
}
PREDICTED_CHURN_SQL = "bigint(churn_probability > 0.5) AS predicted_churn"
# Sentinel browsing recency passed to the tree models for users with no browsing history.
MISSING_RECENCY_DAYS = 100_000


class TrainingResult(NamedTuple):
    """All users with their ``split`` assignment, and the model fitted on the training set."""

    users: DataFrame
    model: BoostedModel


def train_churn_model(
    warehouse: Warehouse,
    config: Boosting = Boosting(),
    complete_cases: DataFrame | None = None,
) -> DataFrame:
    """Fit the classifier on 80% of the feature mart's complete cases, evaluate it on the rest, and save it.

    Pass ``complete_cases`` if they are already materialized.
    """

    def train() -> DataFrame:
        users, model = _fit_churn(
            (
                _load_complete_cases(warehouse)
                if complete_cases is None
                else complete_cases
            ),
            config,
        )
        return _publish_churn_model(warehouse, users, model).selectExpr(
            "*", PREDICTED_CHURN_SQL
        )

    return run_and_materialize(warehouse.spark, train)


def churn_early_stopping(
    warehouse: Warehouse, config: Boosting = Boosting()
) -> DataFrame:
    """Train, evaluate and save like ``train_churn_model``, and return the learning curve up to early stopping."""
    with scratch_scope(warehouse.spark):
        users = sampling.stratified_split(
            _load_complete_cases(warehouse), "user_id", CHURN, seed=config.seed
        )
        model = models.churn_model(users.filter(TRAIN), config, must_validate=True)
        _publish_churn_model(warehouse, users, model)
    return models.learning_curve(model)


def train_clv_model(
    warehouse: Warehouse,
    config: Boosting = Boosting(),
    complete_cases: DataFrame | None = None,
) -> DataFrame:
    """Fit, evaluate and save the spend regressor, and join its predictions with the probabilistic CLV.

    Pass the feature mart's ``complete_cases`` if they are already materialized.
    """

    def train_boosted(users: DataFrame) -> DataFrame:
        split_users, model = _fit_spend(users, config)
        scored_users = models.predict_spend(split_users, model)
        predictions = materialize(
            scored_users.select("user_id", "split", SPEND, "predicted_spend")
        )
        test_metrics = metrics.regression_metrics(
            predictions.filter(TEST), SPEND, "predicted_spend"
        )
        run_parallel(
            warehouse.spark,
            lambda: _save_model(warehouse, SPEND_MODEL, model),
            lambda: warehouse.report(
                SPEND_MODEL,
                {"trees": model.trees.getNumTrees, **_collect_single_row(test_metrics)},
            ),
        )
        return predictions

    def train_probabilistic(users: DataFrame) -> DataFrame:
        clv_estimates = materialize(
            probabilistic_clv(lifetime_value.purchase_summary(users), warehouse)
        )
        warehouse.report(
            "clv_summary",
            _collect_single_row(lifetime_value.clv_summary(clv_estimates)),
        )
        return clv_estimates.withColumnRenamed("clv", "probabilistic_clv")

    def train() -> DataFrame:
        users = (
            _load_complete_cases(warehouse)
            if complete_cases is None
            else complete_cases
        )
        predictions, clv_estimates = run_parallel(
            warehouse.spark,
            lambda: train_boosted(users),
            lambda: train_probabilistic(users),
        )
        return predictions.join(clv_estimates, "user_id", "left")

    return run_and_materialize(warehouse.spark, train)


def train_both_models(warehouse: Warehouse, config: Boosting = Boosting()) -> None:
    """Run both training jobs in parallel, sharing one materialized copy of the complete cases."""
    with scratch_scope(warehouse.spark):
        users = _load_complete_cases(warehouse)
        run_parallel(
            warehouse.spark,
            lambda: train_churn_model(warehouse, config, users),
            lambda: train_clv_model(warehouse, config, users),
        )


def probabilistic_clv(summary: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit both probabilistic models to a materialized purchase summary, report their parameters, and estimate CLV per buyer."""
    purchase_model, order_value_model = lifetime_value.fit_clv_models(summary)
    warehouse.report(
        "clv_parameters", purchase_model._asdict() | order_value_model._asdict()
    )
    return lifetime_value.discounted_clv(summary, purchase_model, order_value_model)


def save_both_models(warehouse: Warehouse, config: Boosting = Boosting()) -> None:
    """Fit and save the same two models as the training jobs, skipping evaluation."""
    with scratch_scope(warehouse.spark):
        users = _load_complete_cases(warehouse)
        run_parallel(
            warehouse.spark,
            lambda: _save_model(
                warehouse, CHURN_MODEL, _fit_churn(users, config).model
            ),
            lambda: _save_model(
                warehouse, SPEND_MODEL, _fit_spend(users, config).model
            ),
        )


def load_models(warehouse: Warehouse) -> list[BoostedModel]:
    """Load the saved churn and spend models and return them in that order."""
    paths = {
        name: warehouse.model(name).latest_path() for name in TRAINING_JOB_BY_MODEL
    }
    required_jobs = [
        TRAINING_JOB_BY_MODEL[name] for name, path in paths.items() if path is None
    ]
    if required_jobs:
        raise MissingArtifactError(
            f"A model is missing in {warehouse.root}; run {' and '.join(required_jobs)} first."
        )
    return parallel_map(
        warehouse.spark,
        lambda path: BoostedModel.load(warehouse.spark, path),
        paths.values(),
    )


def churn_backtest(
    sales: Sales, warehouse: Warehouse, config: Boosting = Boosting()
) -> DataFrame:
    """Train on a point-in-time snapshot as of the feature mart's cutoff, then predict the following period."""
    cutoff = features.cutoff_date(sales)
    historical_sales = sales.as_known_on(cutoff)
    training_cutoff = features.cutoff_date(historical_sales)

    def build_dataset(snapshot: Sales, cutoff_date) -> DataFrame:
        return materialize(
            features.complete_cases(features.labelled_features(snapshot, cutoff_date))
        )

    def train_and_predict() -> DataFrame:
        model, users = run_parallel(
            warehouse.spark,
            lambda: models.churn_model(
                build_dataset(historical_sales, training_cutoff), config
            ),
            lambda: build_dataset(sales, cutoff),
        )
        return models.predict_churn(users, model).select(
            "user_id", CHURN, "churn_probability"
        )

    predictions = run_and_materialize(warehouse.spark, train_and_predict)
    backtest_report = {
        "training_cutoff": training_cutoff,
        "test_cutoff": cutoff,
        **_compute_classifier_metrics(predictions),
    }
    warehouse.report("churn_backtest", backtest_report)
    return predictions


def churn_drivers(warehouse: Warehouse, config: Boosting = Boosting()) -> DataFrame:
    """Fit the churn model and compute feature importance on the test set."""

    def compute_importance() -> DataFrame:
        users, model = _fit_churn(_load_complete_cases(warehouse), config)
        return models.churn_drivers(users.filter(TEST), model, config.seed)

    return run_and_materialize(warehouse.spark, compute_importance)


def churn_browsing_gain(
    shop: Shop, warehouse: Warehouse, config: Boosting = Boosting()
) -> DataFrame:
    """Fit the churn model with and without browsing features, and compare both on the same test set."""

    def train_and_predict() -> DataFrame:
        browsing = journeys.browsing_features(
            _load_complete_cases(warehouse),
            shop.table("web_events"),
            features.cutoff_date(shop.sales()),
        )
        users = materialize(
            browsing.fillna(MISSING_RECENCY_DAYS, "browsing_recency_days")
        )
        users = sampling.stratified_split(users, "user_id", CHURN, seed=config.seed)
        feature_sets = {
            "base": features.NUMERIC_FEATURES,
            "browsing": features.NUMERIC_FEATURES + journeys.BROWSING_FEATURES,
        }
        fit = partial(models.churn_model, users.filter(TRAIN), config)
        for name, model in zip(
            feature_sets, parallel_map(shop.spark, fit, feature_sets.values())
        ):
            users = models.predict_churn(users, model).withColumnRenamed(
                "churn_probability", f"{name}_probability"
            )
        return users.selectExpr(
            "user_id",
            "split",
            CHURN,
            "sessions > 0 AS has_browsed",
            "base_probability",
            "browsing_probability",
        )

    def evaluate_model(name: str) -> tuple[str, dict]:
        return name, _compute_classifier_metrics(
            predictions.filter(TEST).withColumnRenamed(
                f"{name}_probability", "churn_probability"
            )
        )

    predictions = run_and_materialize(shop.spark, train_and_predict)
    warehouse.report(
        "churn_browsing_gain",
        dict(parallel_map(shop.spark, evaluate_model, ["base", "browsing"])),
    )
    return predictions


def churn_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual churn by risk decile on the test set from ``train_churn_model``."""
    return models.churn_calibration(
        predictions.filter(TEST),
        collect_scalar(predictions.filter(TRAIN), f"avg({CHURN})"),
    )


def clv_model_comparison(predictions: DataFrame) -> DataFrame:
    """Evaluate both spend forecasts and the training-mean baseline on the test set from ``train_clv_model``."""
    forecasts = (
        predictions.filter(f"{TEST} AND probabilistic_clv IS NOT NULL")
        .withColumn("train_mean", predictions.filter(TRAIN).agg(avg(SPEND)).scalar())
        .selectExpr(
            SPEND, *(f"{column} AS {name}" for name, column in SPEND_FORECASTS.items())
        )
        .unpivot(SPEND, list(SPEND_FORECASTS), "model", "forecast")
    )
    test_metrics = metrics.regression_metrics(forecasts, SPEND, "forecast", ["model"])
    comparison = create_enumerated_df(
        predictions.sparkSession, SPEND_FORECASTS, "model"
    ).join(test_metrics, "model", "left")
    return comparison.drop("position").fillna(0, "users")


def _load_complete_cases(warehouse: Warehouse) -> DataFrame:
    """Materialize the feature mart's complete cases so that later scans need not read every feature to filter them."""
    return materialize(features.complete_cases(warehouse.mart(FEATURE_MART)))


def _fit_churn(users: DataFrame, config: Boosting) -> TrainingResult:
    users = sampling.stratified_split(users, "user_id", CHURN, seed=config.seed)
    return TrainingResult(users, models.churn_model(users.filter(TRAIN), config))


def _fit_spend(users: DataFrame, config: Boosting) -> TrainingResult:
    users = sampling.holdout_split(users, "user_id", seed=config.seed)
    return TrainingResult(users, models.fit_clv_model(users.filter(TRAIN), config))


def _save_model(warehouse: Warehouse, name: str, model: BoostedModel) -> None:
    warehouse.model(name).publish(model.save)


def _publish_churn_model(
    warehouse: Warehouse, users: DataFrame, model: BoostedModel
) -> DataFrame:
    """Save the model, report its test metrics, and return predictions for all users."""
    predictions = materialize(
        models.predict_churn(users, model).select(
            "user_id", "split", CHURN, "churn_probability"
        )
    )
    test_metrics, _ = run_parallel(
        warehouse.spark,
        lambda: _compute_classifier_metrics(predictions.filter(TEST)),
        lambda: _save_model(warehouse, CHURN_MODEL, model),
    )
    warehouse.report(CHURN_MODEL, {"trees": model.trees.getNumTrees, **test_metrics})
    return predictions


def _compute_classifier_metrics(predictions: DataFrame) -> dict:
    """Compute class shares, the classification report and three summary metrics from materialized churn predictions."""

    def compute_ranking_metrics() -> dict:
        curve = metrics.score_curve(predictions, CHURN, "churn_probability")
        return _collect_single_row(
            metrics.ranking_metrics(curve).select("roc_auc", "average_precision")
        )

    class_report = metrics.classification_report(
        predictions.selectExpr(CHURN, PREDICTED_CHURN_SQL), CHURN, "predicted_churn"
    )
    with scratch_scope(predictions.sparkSession):
        report_rows, ranking_metrics = run_parallel(
            predictions.sparkSession, class_report.collect, compute_ranking_metrics
        )
    rows_by_name = {row.row_name: row for row in sorted(report_rows)}
    class_rows = [
        row for row in rows_by_name.values() if row.row_name.isdigit() and row.support
    ]
    return {
        "class_shares": {
            row.row_name: row.support / rows_by_name["accuracy"].support
            for row in class_rows
        },
        "classification_report": [row.asDict() for row in rows_by_name.values()],
        "balanced_accuracy": (
            sum(row.recall for row in class_rows) / len(class_rows)
            if class_rows
            else None
        ),
        **ranking_metrics,
    }


def _collect_single_row(df: DataFrame) -> dict:
    return df.collect()[0].asDict()
