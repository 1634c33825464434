"""Probabilistic customer lifetime value, from fitted or from given parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import day, named_exprs, number
from tillroll.operators import features, lifetime_value, orders
from tillroll.operators.features import HORIZON_DAYS
from tillroll.operators.lifetime_value import FitResult, OrderValueModel, PurchaseModel
from tillroll.plans import training
from tillroll.queries.features import user_features
from tillroll.queries.inputs import read_sales
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse

# Estimates published by Fader, Hardie and Lee (2005), used as defaults to score users without fitting.
PUBLISHED_PURCHASES = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
PUBLISHED_ORDER_VALUES = OrderValueModel(p=6.25, q=3.74, v=15.44)


def purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's repeat order count, time to last order, observation period and mean order value."""
    return lifetime_value.purchase_summary(
        features.complete_cases(user_features(spark, source_dir))
    )


def bgnbd_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the BG/NBD repeat purchase model to all users by penalised maximum likelihood."""
    return _fit_result_to_df(
        spark, lifetime_value.bgnbd_fit(purchase_summary(spark, source_dir)), "users"
    )


def gamma_gamma_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the Gamma-Gamma order value model to all repeat buyers by penalised maximum likelihood."""
    return _fit_result_to_df(
        spark,
        lifetime_value.gamma_gamma_fit(purchase_summary(spark, source_dir)),
        "repeat_buyers",
    )


def expected_purchases(
    spark: SparkSession,
    source_dir: str,
    model: PurchaseModel = PUBLISHED_PURCHASES,
    days: float = HORIZON_DAYS,
) -> DataFrame:
    """Predict each user's order count over the next ``days`` days (default 90), using the given parameters."""
    summary = materialize(purchase_summary(spark, source_dir))
    return lifetime_value.expected_purchases(summary, model, days).select(
        "user_id", "expected_orders"
    )


def expected_order_value(
    spark: SparkSession,
    source_dir: str,
    model: OrderValueModel = PUBLISHED_ORDER_VALUES,
) -> DataFrame:
    """Return each user's mean order value shrunk towards the population mean, using the given parameters."""
    summary = purchase_summary(spark, source_dir)
    return lifetime_value.expected_order_value(summary, model).select(
        "user_id", "expected_order_value"
    )


def discounted_clv(
    spark: SparkSession,
    source_dir: str,
    purchase_model: PurchaseModel = PUBLISHED_PURCHASES,
    order_value_model: OrderValueModel = PUBLISHED_ORDER_VALUES,
) -> DataFrame:
    """Compute each user's discounted three-month CLV from the given parameters, without refitting."""
    return lifetime_value.discounted_clv(
        materialize(purchase_summary(spark, source_dir)),
        purchase_model,
        order_value_model,
    )


def probability_alive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the purchase model and return the probability that each user is still active at the cutoff."""
    summary = materialize(purchase_summary(spark, source_dir))
    probabilities = lifetime_value.probability_alive(
        summary, lifetime_value.bgnbd_fit(summary).model
    )
    return probabilities.select("user_id", "probability_alive")


def probabilistic_clv(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit both models, report their parameters and return each user's discounted three-month CLV."""
    summary = materialize(purchase_summary(spark, source_dir))
    return training.probabilistic_clv(summary, warehouse or Warehouse.temporary(spark))


def clv_summary(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise the distribution of the fitted CLV estimates and the share of users with zero CLV."""
    return lifetime_value.clv_summary(
        materialize(probabilistic_clv(spark, source_dir, warehouse))
    )


def purchase_forecast_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the fitted purchase model's forecast with actual orders after the cutoff, by prior repeat order count."""
    sales = read_sales(spark, source_dir)
    cutoff = features.cutoff_date(sales)
    users = features.complete_cases(features.user_features(sales, cutoff))
    summary = materialize(lifetime_value.purchase_summary(users))
    forecast = lifetime_value.expected_purchases(
        summary, lifetime_value.bgnbd_fit(summary).model, HORIZON_DAYS + 1
    )
    holdout_orders = orders.order_totals(sales.lines()).filter(
        f"date(order_date) >= {day(cutoff)}"
    )
    return lifetime_value.purchase_forecast_check(forecast, holdout_orders)


def _fit_result_to_df(
    spark: SparkSession, fit_result: FitResult, count_column: str
) -> DataFrame:
    fields = fit_result.model._asdict() | {
        "objective": fit_result.objective,
        count_column: fit_result.users,
    }
    return spark.range(1, numPartitions=1).select(
        *named_exprs(**{name: number(value) for name, value in fields.items()})
    )
