"""Check the Spark fits and forecasts against the published formulas, evaluated per user in plain Python."""

import math
from statistics import fmean

import numpy as np
import pytest

from tests.comparing import assert_same_rows, get_reference_rows
from tests.shops import create_df
from tillroll.errors import FitError
from tillroll.functions.likelihood import minimise
from tillroll.operators import lifetime_value
from tillroll.operators.lifetime_value import OrderValueModel, PurchaseModel
from tillroll.parallel import run_parallel
from tillroll.queries import lifetime_value as queries
from tillroll.queries.lifetime_value import PUBLISHED_ORDER_VALUES, PUBLISHED_PURCHASES

SUMMARY_SCHEMA = "user_id bigint, x bigint, t_x double, t_obs double, m double"


def reference_churn_odds(x, t_x, t_obs, r, alpha, a, b):
    return a / (b + x - 1) * ((alpha + t_obs) / (alpha + t_x)) ** (r + x) if x else 0


def purchase_objective(users, r, alpha, a, b):
    time_scale = max(user["t_obs"] for user in users)
    scaled_alpha = alpha / time_scale

    def log_likelihood(x, t_x, t_obs, **_):
        frequency_term = sum(
            math.log((r + j) * (b + j) / (a + b + j)) for j in range(x)
        )
        time_term = r * math.log(scaled_alpha) - (r + x) * math.log(
            scaled_alpha + t_obs / time_scale
        )
        return (
            frequency_term
            + time_term
            + math.log1p(reference_churn_odds(x, t_x, t_obs, r, alpha, a, b))
        )

    return 0.01 * (r * r + scaled_alpha * scaled_alpha + a * a + b * b) - fmean(
        log_likelihood(**user) for user in users
    )


def order_value_objective(users, p, q, v):
    def log_likelihood(x, m, **_):
        gamma_terms = math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q)
        power_terms = q * math.log(v) + (p * x - 1) * math.log(m) + p * x * math.log(x)
        return gamma_terms + power_terms - (p * x + q) * math.log(x * m + v)

    return 0.01 * (p * p + q * q + v * v) - fmean(
        log_likelihood(**user) for user in users if user["x"]
    )


def reference_expected_orders(days, model, x, t_x, t_obs, **_):
    r, alpha, a, b = model
    z = days / (alpha + t_obs + days)
    c = a + b + x - 1
    series, term, k = 0.0, 1.0, 0
    while abs(term) > 1e-17:
        series = series + term
        term = term * (a + b - 1 - r + k) * (a - 1 + k) / (c + k) / (k + 1) * z
        k = k + 1
    return (
        c
        / (a - 1)
        * (1 - (1 - z) ** (a - 1) * series)
        / (1 + reference_churn_odds(x, t_x, t_obs, *model))
    )


def reference_three_month_value(user, purchase_model, p, q, v):
    cumulative_orders = [
        reference_expected_orders(30 * month, purchase_model, **user)
        for month in range(4)
    ]
    order_value = p * (v + user["x"] * user["m"]) / (p * user["x"] + q - 1)
    return max(
        0,
        sum(
            order_value
            * (cumulative_orders[month] - cumulative_orders[month - 1])
            / 1.01**month
            for month in (1, 2, 3)
        ),
    )


def assert_local_minimum(objective, parameters, minimum):
    """Assert that the objective equals `minimum` and increases under random parameter perturbations of up to 0.05%."""
    assert objective(*parameters) == pytest.approx(minimum, abs=1e-9)
    for perturbation in np.random.default_rng(0).uniform(
        -5e-4, 5e-4, (40, len(parameters))
    ):
        assert objective(*(np.array(parameters) * (1 + perturbation))) > minimum


@pytest.fixture(scope="module", params=["tiny_dir", "messy_dir"])
def fitted(request, spark):
    source_dir = request.getfixturevalue(request.param)
    purchase_fit, order_value_fit = run_parallel(
        spark,
        lambda: queries.bgnbd_fit(spark, source_dir).first(),
        lambda: queries.gamma_gamma_fit(spark, source_dir).first(),
    )
    return (
        source_dir,
        get_reference_rows("purchase_summary", source_dir),
        purchase_fit,
        order_value_fit,
    )


def test_both_fits_reach_local_minimum(fitted):
    _, users, purchase_fit, order_value_fit = fitted
    assert (purchase_fit.users, order_value_fit.repeat_buyers) == (
        len(users),
        sum(user["x"] > 0 for user in users),
    )
    assert_local_minimum(
        lambda *params: purchase_objective(users, *params),
        purchase_fit[:4],
        purchase_fit.objective,
    )
    assert_local_minimum(
        lambda *params: order_value_objective(users, *params),
        order_value_fit[:3],
        order_value_fit.objective,
    )


def test_fits_are_insensitive_to_initial_parameters(spark, fitted):
    _, users, purchase_fit, order_value_fit = fitted
    summary = create_df(spark, [user.values() for user in users], SUMMARY_SCHEMA)
    purchase_refit, order_value_refit = run_parallel(
        spark,
        lambda: lifetime_value.bgnbd_fit(
            summary, start=PurchaseModel(20.0, 0.001, 0.01, 30.0)
        ),
        lambda: lifetime_value.gamma_gamma_fit(
            summary, start=OrderValueModel(0.01, 50.0, 0.1)
        ),
    )
    assert purchase_refit.model == pytest.approx(purchase_fit[:4], rel=1e-4)
    assert order_value_refit.model == pytest.approx(order_value_fit[:3], rel=1e-4)


def test_clv_values_summary_and_forecast_check_match_reference(
    spark, fitted, warehouse
):
    source_dir, users, purchase_fit, order_value_fit = fitted
    clv_by_user, summary, forecast_rows = run_parallel(
        spark,
        lambda: dict(queries.probabilistic_clv(spark, source_dir, warehouse).collect()),
        lambda: queries.clv_summary(spark, source_dir).first(),
        lambda: queries.purchase_forecast_check(spark, source_dir).collect(),
    )
    expected = {
        user["user_id"]: reference_three_month_value(
            user, purchase_fit[:4], *order_value_fit[:3]
        )
        for user in users
    }
    assert clv_by_user == pytest.approx(expected, rel=1e-5, abs=1e-9)
    assert list(warehouse.read_report("clv_parameters").values()) == pytest.approx(
        [*purchase_fit[:4], *order_value_fit[:3]]
    )

    amounts = np.array(list(expected.values()))
    quantiles = np.quantile(amounts, [0, 0.25, 0.5, 0.75, 1])
    expected_stats = (
        len(users),
        amounts.mean(),
        amounts.std(ddof=1),
        *quantiles,
        fmean(amounts == 0),
    )
    assert tuple(summary) == pytest.approx(expected_stats)

    cutoff = get_reference_rows("time_split", source_dir)[0]["cutoff"]
    orders = get_reference_rows("order_rollup", source_dir)
    holdout_order_user_ids = [
        order["user_id"] for order in orders if order["order_date"].date() >= cutoff
    ]
    assert {row.x for row in forecast_rows} == {user["x"] for user in users}
    for row in forecast_rows:
        frequency_group = [user for user in users if user["x"] == row.x]
        forecast = fmean(
            reference_expected_orders(91, purchase_fit[:4], **user)
            for user in frequency_group
        )
        assert row[1:] == pytest.approx(
            (
                len(frequency_group),
                forecast,
                fmean(
                    holdout_order_user_ids.count(user["user_id"])
                    for user in frequency_group
                ),
            )
        )


def test_probability_alive_matches_reference(spark, fitted):
    source_dir, users, purchase_fit, _ = fitted
    odds = {
        user["user_id"]: reference_churn_odds(
            user["x"], user["t_x"], user["t_obs"], *purchase_fit[:4]
        )
        for user in users
    }
    expected = {user_id: 1 / (1 + value) for user_id, value in odds.items()}
    assert dict(
        queries.probability_alive(spark, source_dir).collect()
    ) == pytest.approx(expected, rel=1e-5)


def test_unpenalised_fit_recovers_true_parameters(spark):
    purchase_model = PurchaseModel(0.8, 30.0, 0.9, 3.0)
    order_value_model = OrderValueModel(5.0, 4.0, 20.0)
    num_users = 30_000
    rng = np.random.default_rng(4)
    t_obs = rng.uniform(200, 700, num_users)
    potential_orders = rng.poisson(
        rng.gamma(purchase_model.r, 1 / purchase_model.alpha, num_users) * t_obs
    )
    x = np.minimum(
        potential_orders,
        rng.geometric(rng.beta(purchase_model.a, purchase_model.b, num_users)),
    )
    t_x = np.where(
        x > 0, t_obs * rng.beta(np.maximum(x, 1), potential_orders - x + 1), 0
    )
    rate = rng.gamma(order_value_model.q, 1 / order_value_model.v, num_users)
    m = rng.gamma(order_value_model.p * np.maximum(x, 1), 1 / (rate * np.maximum(x, 1)))
    fitted_models = lifetime_value.fit_clv_models(
        create_df(spark, zip(range(num_users), x, t_x, t_obs, m), SUMMARY_SCHEMA),
        penalty=0.0,
    )
    assert fitted_models == (
        pytest.approx(purchase_model, rel=0.15),
        pytest.approx(order_value_model, rel=0.15),
    )


def test_published_examples(spark):
    summary = create_df(
        spark, [(1, 2, 30.43, 38.86, 22.35), (2, 0, 0.0, 38.86, 1.0)], SUMMARY_SCHEMA
    )
    orders = lifetime_value.expected_purchases(summary, PUBLISHED_PURCHASES, 39)
    predictions = sorted(
        lifetime_value.expected_order_value(orders, PUBLISHED_ORDER_VALUES).collect()
    )
    assert [row.expected_orders for row in predictions] == pytest.approx(
        [1.226028, 0.195098], abs=1e-6
    )
    assert [row.expected_order_value for row in predictions] == pytest.approx(
        [24.663714, 35.218978], abs=1e-6
    )


@pytest.mark.parametrize(
    "model",
    [
        (0.5, 0.01, 0.3, 0.4),
        (0.5, 4.0, 1.0, 2.0),
        (0.5, 4.0, 0.25, 0.75),
        (0.2, 1, 6, 2),
    ],
)
def test_forecast_handles_new_buyers_and_formula_singularities(spark, model):
    users = [
        {"user_id": x, "x": x, "t_x": 0.0, "t_obs": 1.0, "m": 1.0} for x in (0, 1, 5)
    ]
    summary = create_df(spark, map(dict.values, users), SUMMARY_SCHEMA)
    forecast = lifetime_value.expected_purchases(summary, PurchaseModel(*model), 90)
    perturbed_model = PurchaseModel(*model)._replace(a=model[2] + 1e-7)
    expected = [
        reference_expected_orders(90, perturbed_model, **user) for user in users
    ]
    assert [row.expected_orders for row in sorted(forecast.collect())] == pytest.approx(
        expected, rel=1e-5
    )


def test_clv_is_finite_for_extreme_purchase_frequency(spark):
    summary = create_df(
        spark,
        [(1, 10**9, 100.0, 900.0, 50.0), (2, 10**9, 900.0, 900.0, 50.0)],
        SUMMARY_SCHEMA,
    )
    clv_by_user = dict(
        lifetime_value.discounted_clv(
            summary, PUBLISHED_PURCHASES, PUBLISHED_ORDER_VALUES
        ).collect()
    )
    assert clv_by_user[1] == 0
    assert clv_by_user[2] == pytest.approx(50 * 10**8, rel=0.1)


def test_one_time_buyer_clv_is_zero_when_population_mean_is_undefined(spark):
    summary = create_df(spark, [(1, 0, 0.0, 30.0, 50.0)], SUMMARY_SCHEMA)
    clv = lifetime_value.discounted_clv(
        summary, PUBLISHED_PURCHASES, OrderValueModel(4.0, 0.6, 4.0)
    )
    assert_same_rows(lifetime_value.clv_summary(clv), [(1, 0, None, 0, 0, 0, 0, 0, 1)])


@pytest.mark.parametrize(
    "fit", [lifetime_value.bgnbd_fit, lifetime_value.gamma_gamma_fit]
)
@pytest.mark.parametrize("rows", [[], [(1, 0, 0.0, 5.0, 9.0)]])
def test_fit_raises_without_repeat_buyers(spark, fit, rows):
    with pytest.raises(FitError, match="needs repeat buyers"):
        fit(create_df(spark, rows, SUMMARY_SCHEMA))


def test_minimise_raises_on_unbounded_objective():
    with pytest.raises(FitError, match="did not converge"):
        minimise(lambda points: points.sum(axis=1), np.zeros(2))
