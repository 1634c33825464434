"""Probabilistic customer lifetime value.

BG/NBD (Fader, Hardie and Lee 2005, "Counting Your Customers the Easy Way") models purchase frequency
and dropout. Gamma-Gamma (the same authors 2005, "RFM and CLV") models order value.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillroll.errors import FitError
from tillroll.functions.columns import named_exprs, number, collect_scalar
from tillroll.functions.joins import join_small_dimension
from tillroll.functions.likelihood import fit_parameters
from tillroll.functions.selection import exact_quantiles
from tillroll.parallel import run_parallel
from tillroll.storage.scratch import Scratch, materialize

DEFAULT_PENALTY = 0.01
DAYS_PER_MONTH = 30


class PurchaseModel(NamedTuple):
    """BG/NBD parameters: daily purchase rates are Gamma(r, alpha), and the dropout probability is Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


class OrderValueModel(NamedTuple):
    """Gamma-Gamma parameters. For q < 1 the population mean is undefined, and one-time buyers are valued at 0."""

    p: float
    q: float
    v: float


class FitResult(NamedTuple):
    model: PurchaseModel | OrderValueModel
    objective: float
    users: int


class RepeatCounts(NamedTuple):
    """Histogram of users by repeat order count, a sufficient statistic for the likelihoods' gamma terms.

    k distinct counts require at least k * (k - 1) / 2 orders, so the histogram stays small even for large datasets.
    """

    users_with: dict[int, int]
    users: int

    @classmethod
    def of(cls, weighted_df: DataFrame, model_name: str) -> RepeatCounts:
        histogram = dict(sorted(weighted_df.groupBy("x").sum("weight").collect()))
        user_count = sum(histogram.values())
        if not any(histogram):
            raise FitError(
                f"The {model_name} model needs repeat buyers, and there is none among {user_count} users."
            )
        return cls(histogram, user_count)

    def mean_log_gamma(self, offset: float, slope: float = 1.0) -> float:
        """Return the mean of ``lgamma(offset + slope * x)`` over all users."""
        return (
            math.fsum(
                user_count * math.lgamma(offset + slope * x)
                for x, user_count in self.users_with.items()
            )
            / self.users
        )


# Initial optimizer values, typical for a shop of mostly one-time buyers. alpha is in units of the observation span.
INITIAL_PURCHASE_PARAMS = PurchaseModel(r=0.4, alpha=0.1, a=0.5, b=0.5)
INITIAL_ORDER_VALUE_PARAMS = OrderValueModel(p=4.0, q=0.7, v=4.0)

# Log-odds that a buyer has dropped out since their last order. Only repeat buyers can drop out.
DROPOUT_LOG_ODDS_SQL = "if(x > 0, ln(a / (b + (x - 1))) + (r + x) * ln((alpha + t_obs) / (alpha + t_x)), double('-inf'))"
HISTORY_KEY_SQL = "concat_ws(' ', x, t_obs)"


def purchase_summary(model_users: DataFrame) -> DataFrame:
    """Build the model inputs for each user with a positive mean order value ``m``.

    ``x`` is the repeat order count, ``t_x`` the days from first to last order, and ``t_obs`` the days observed.
    """
    return model_users.filter("avg_order_value > 0").select(
        "user_id",
        *named_exprs(
            x="frequency - 1",
            t_x="tenure_days",
            t_obs="recency_days + tenure_days",
            m="avg_order_value",
        ),
    )


def bgnbd_fit(
    summary: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    start: PurchaseModel = INITIAL_PURCHASE_PARAMS,
) -> FitResult:
    """Fit the BG/NBD purchase model to all users.

    Time is normalized by the longest observation period during the fit, and the penalty applies on that scale.
    Buyers whose repeat orders all fall on their first day make the likelihood unbounded as alpha approaches 0.
    The fit finds the interior minimum of the objective, and fails if there are too many such buyers for one to exist.
    """
    with Scratch(summary.sparkSession) as scratch:
        histories = _collapse_to_weighted_rows(summary, ["x", "t_x", "t_obs"], scratch)
        repeat_counts = RepeatCounts.of(histories, "purchase")
        max_t_obs = collect_scalar(histories, "max(t_obs)")
        scaled = histories.withColumns(
            {column: col(column) / max_t_obs for column in ("t_x", "t_obs")}
        )

        def compute_shared_term(r: float, alpha: float, a: float, b: float) -> float:
            log_rising_factorials = [
                repeat_counts.mean_log_gamma(base) - math.lgamma(base)
                for base in (r, b, a + b)
            ]
            return (
                r * math.log(alpha)
                + log_rising_factorials[0]
                + log_rising_factorials[1]
                - log_rising_factorials[2]
            )

        # Numerically stable ln(1 + e^log_odds), which avoids overflow for an account with millions of orders.
        softplus_sql = f"greatest({DROPOUT_LOG_ODDS_SQL}, 0D) + log1p(exp(-abs({DROPOUT_LOG_ODDS_SQL})))"
        row_term_sql = f"{softplus_sql} - (r + x) * ln(alpha + t_obs)"
        fit = fit_parameters(
            scaled, row_term_sql, compute_shared_term, start._asdict(), penalty
        )
    model = PurchaseModel(**fit.parameters)
    return FitResult(
        model._replace(alpha=model.alpha * max_t_obs),
        fit.objective,
        repeat_counts.users,
    )


def gamma_gamma_fit(
    summary: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    start: OrderValueModel = INITIAL_ORDER_VALUE_PARAMS,
) -> FitResult:
    """Fit the Gamma-Gamma order value model to the repeat buyers."""
    with Scratch(summary.sparkSession) as scratch:
        histories = _collapse_to_weighted_rows(
            summary.filter("x > 0"), ["x", "m"], scratch
        )
        repeat_counts = RepeatCounts.of(histories, "order value")

        def compute_shared_term(p: float, q: float, v: float) -> float:
            return (
                repeat_counts.mean_log_gamma(q, p)
                - repeat_counts.mean_log_gamma(0, p)
                - math.lgamma(q)
                + q * math.log(v)
            )

        row_term_sql = "-p * x * log1p(v / (x * m)) - q * ln(x * m + v) - ln(m)"
        fit = fit_parameters(
            histories, row_term_sql, compute_shared_term, start._asdict(), penalty
        )
    return FitResult(
        OrderValueModel(**fit.parameters), fit.objective, repeat_counts.users
    )


def fit_clv_models(
    summary: DataFrame, penalty: float = DEFAULT_PENALTY
) -> tuple[PurchaseModel, OrderValueModel]:
    """Fit both models in parallel on a materialized ``purchase_summary``."""
    purchase_fit, order_value_fit = run_parallel(
        summary.sparkSession,
        lambda: bgnbd_fit(summary, penalty),
        lambda: gamma_gamma_fit(summary, penalty),
    )
    return purchase_fit.model, order_value_fit.model


def probability_alive(summary: DataFrame, model: PurchaseModel) -> DataFrame:
    """Add ``probability_alive``: the probability that a user has not dropped out. It is 1 for one-time buyers."""
    alive_exprs = named_exprs(
        probability_alive=f"1 / (1 + exp({DROPOUT_LOG_ODDS_SQL}))"
    )
    return _with_parameters(summary, model).select(*summary.columns, *alive_exprs)


def expected_purchases(
    summary: DataFrame, model: PurchaseModel, horizon_days: float
) -> DataFrame:
    """Add each user's ``expected_orders`` over the forecast horizon to a materialized ``purchase_summary``."""
    return _combined_forecast(summary, model, {horizon_days: 1.0})


def expected_order_value(summary: DataFrame, model: OrderValueModel) -> DataFrame:
    """Add ``expected_order_value``: the user's mean, shrunk towards the population mean (more for fewer orders)."""
    p, q, v = map(number, model)
    return summary.select(
        "*",
        *named_exprs(
            expected_order_value=f"try_divide({p} * ({v} + x * m), {p} * x + {q} - 1)"
        ),
    )


def discounted_clv(
    summary: DataFrame,
    purchase_model: PurchaseModel,
    order_value_model: OrderValueModel,
    months: int = 3,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Compute each user's expected spend over the next ``months`` months, discounted monthly and clipped at 0."""
    discount_factors = [
        (1 + discount_rate) ** -month for month in range(1, months + 1)
    ] + [0.0]
    # Monthly orders are the difference of two cumulative forecasts, so each forecast appears in two terms.
    weights = {
        DAYS_PER_MONTH * (index + 1): discount_factors[index]
        - discount_factors[index + 1]
        for index in range(months)
    }
    forecast = expected_order_value(
        _combined_forecast(summary, purchase_model, weights), order_value_model
    )
    return forecast.select(
        "user_id",
        *named_exprs(clv="greatest(0D, expected_orders * expected_order_value)"),
    )


def clv_summary(clv_df: DataFrame) -> DataFrame:
    """Summarize materialized ``clv`` values in one row, including exact quartiles and the share of zeros."""
    quartiles = exact_quantiles(clv_df, "clv", "user_id", [0.25, 0.5, 0.75])
    return clv_df.agg(
        *named_exprs(
            users="count(clv)",
            mean_clv="avg(clv)",
            std_clv="stddev_samp(clv)",
            min_clv="min(clv)",
            **dict(zip(["p25_clv", "median_clv", "p75_clv"], map(number, quartiles))),
            max_clv="max(clv)",
            zero_share="avg(double(clv = 0))",
        )
    )


def purchase_forecast_check(
    forecast: DataFrame, holdout_orders: DataFrame
) -> DataFrame:
    """Compare mean ``expected_purchases`` with the mean holdout order count, grouped by prior repeat order count."""
    actuals = holdout_orders.groupBy("user_id").agg(
        *named_exprs(actual_orders="count(*)")
    )
    return (
        forecast.join(actuals, "user_id", "left")
        .groupBy("x")
        .agg(
            *named_exprs(
                users="count(*)",
                avg_expected_orders="avg(expected_orders)",
                avg_actual_orders="avg(coalesce(actual_orders, 0))",
            )
        )
    )


def _collapse_to_weighted_rows(
    summary: DataFrame, columns: list[str], scratch: Scratch
) -> DataFrame:
    """Group users by ``columns`` with their count as ``weight``. Repartition because each row is costly to evaluate."""
    weighted_df = summary.groupBy(*columns).agg(*named_exprs(weight="count(*)"))
    return scratch.keep(
        weighted_df.repartition(
            summary.sparkSession.sparkContext.defaultParallelism, xxhash64(*columns)
        )
    )


def _combined_forecast(
    summary: DataFrame, model: PurchaseModel, weight_by_days: dict[float, float]
) -> DataFrame:
    """Add ``expected_orders``: a weighted sum of the forecasts for several horizons.

    The expensive series depends only on x and t_obs, so it is evaluated once per distinct pair, not once per user.
    """
    horizons_sql = ", ".join(
        f"{number(float(days))}, {number(weight)}"
        for days, weight in weight_by_days.items()
    )
    histories = summary.select("x", "t_obs").distinct()
    history_horizons = histories.selectExpr(
        "*", f"stack({len(weight_by_days)}, {horizons_sql}) AS (days, weight)"
    )
    forecasts = (
        _with_expected_orders_if_alive(_with_parameters(history_horizons, model))
        .groupBy("x", "t_obs")
        .agg(
            *named_exprs(
                history=HISTORY_KEY_SQL, if_alive="greatest(0D, sum(weight * orders))"
            )
        )
        .drop("x", "t_obs")
    )
    users = probability_alive(summary, model).select(
        "*", *named_exprs(history=HISTORY_KEY_SQL)
    )
    return join_small_dimension(users, materialize(forecasts), "history").select(
        *summary.columns, *named_exprs(expected_orders="if_alive * probability_alive")
    )


def _with_parameters(df: DataFrame, model: PurchaseModel) -> DataFrame:
    return df.select(
        "*",
        *named_exprs(
            **{name: number(float(value)) for name, value in model._asdict().items()}
        ),
    )


def _with_expected_orders_if_alive(df: DataFrame) -> DataFrame:
    """Add ``orders`` = c / (a - 1) * (1 - (1 - z)^(a - 1) * 2F1(u, a - 1; c; z)) for each row's ``days``.

    The factors a - 1 and c are cancelled against the series to avoid 0 / 0 at a = 1 or c = 0. The
    number of terms grows as z approaches 1, which happens for new buyers and long horizons.
    """
    series_sql = """aggregate(
        sequence(1, int(ceil((30 + 8 * greatest(0, a - r - 1)) / -ln(greatest(z, 1e-3))))),
        named_struct('term', u * z, 'total', 0D),
        (so_far, k) -> named_struct(
            'term', so_far.term * (u + k) * (a - 1 + k) / ((c + k) * (k + 1)) * z,
            'total', so_far.total + so_far.term
        ),
        so_far -> so_far.total
    )"""
    leading_term_sql = "if(a = 1, -log1p(-z), -expm1((a - 1) * log1p(-z)) / (a - 1))"
    series_args = named_exprs(
        z="days / (alpha + t_obs + days)", c="a + b + x - 1", u="a + b - 1 - r"
    )
    return df.select("*", *series_args).select(
        "*",
        *named_exprs(
            orders=f"c * {leading_term_sql} - pow(1 - z, a - 1) * {series_sql}"
        ),
    )
