"""Penalised maximum likelihood estimation over a DataFrame.

Spark sums the log-likelihood at a few nearby parameter points in one pass. Those sums give the gradient and
Hessian for a Newton step, so a fit takes about ten passes, and only a few aggregates are collected to the driver.
"""

import json
from collections.abc import Callable, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, lit

from tillroll.errors import FitError

# Step sizes and tolerance are in log-parameter space, which keeps the parameters positive.
FINITE_DIFFERENCE_STEP = 1e-3
MAX_STEP_SIZE = 1.5
TOLERANCE = 1e-4

ROUNDING_NOISE = 1e-14
MAX_PASSES = 60


class FitResult(NamedTuple):
    parameters: dict[str, float]
    objective: float


def fit_parameters(
    df: DataFrame,
    row_term: str,
    shared_term: Callable[..., float],
    initial_params: Mapping[str, float],
    l2_penalty: float,
    max_passes: int = MAX_PASSES,
) -> FitResult:
    """Minimise ``l2_penalty`` * (sum of squared parameters) - (mean log-likelihood) over positive parameters.

    The mean log-likelihood is ``shared_term(**parameters)`` plus the weighted mean of ``row_term``, a SQL expression
    over the parameters and the columns of ``df``. ``df`` must have a ``weight`` column and is scanned once per pass.
    """
    param_names = list(initial_params)
    points_schema = f"array<struct<point: int, {', '.join(f'{name}: double' for name in param_names)}>>"

    def objective(log_points: np.ndarray) -> np.ndarray:
        points = [
            dict(zip(param_names, point)) for point in np.exp(log_points).tolist()
        ]
        # Pass the points as one array literal so that every pass reuses the same generated code.
        points_json = json.dumps(
            [{"point": index, **point} for index, point in enumerate(points)]
        )
        exploded_df = df.select("*", inline(from_json(lit(points_json), points_schema)))
        means = dict(
            exploded_df.groupBy("point")
            .agg(expr(f"sum(weight * ({row_term})) / sum(weight)"))
            .collect()
        )
        log_likelihoods = [
            shared_term(**point) + means[index] for index, point in enumerate(points)
        ]
        return l2_penalty * np.exp(2 * log_points).sum(axis=1) - log_likelihoods

    best_log_params, value = minimise(
        objective, np.log(list(initial_params.values())), max_passes
    )
    return FitResult(dict(zip(param_names, np.exp(best_log_params).tolist())), value)


def minimise(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_point: np.ndarray,
    max_passes: int = MAX_PASSES,
) -> tuple[np.ndarray, float]:
    """Minimise a vectorised ``objective`` using Newton's method with a bounded step size."""
    point, step_limit = initial_point, MAX_STEP_SIZE
    value, gradient, hessian = _estimate_derivatives(objective, point)
    for _ in range(max_passes):
        if not np.isfinite(hessian).all():
            break
        # Using absolute eigenvalues gives descent along every eigenvector, which also escapes saddle points.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        eigen_step = -(eigenvectors.T @ gradient) / np.maximum(
            np.abs(eigenvalues), 1e-9
        )
        if np.abs(eigen_step).max() < TOLERANCE and eigenvalues.min() > 0:
            return point + eigenvectors @ eigen_step, float(
                value + gradient @ eigenvectors @ eigen_step / 2
            )
        eigen_step = eigen_step.clip(-step_limit, step_limit)
        trial = _estimate_derivatives(objective, point + eigenvectors @ eigen_step)
        if (
            trial[0] <= value + ROUNDING_NOISE * abs(value)
            and np.isfinite(trial[2]).all()
        ):
            point, (value, gradient, hessian) = point + eigenvectors @ eigen_step, trial
            step_limit = min(2 * step_limit, MAX_STEP_SIZE)
        else:
            step_limit = np.abs(eigen_step).max() / 4
    raise FitError(
        f"The fit did not converge; it stopped at the parameters {np.exp(point).tolist()}."
    )


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective value, gradient and Hessian at a point, using central differences."""
    num_params = len(point)
    identity = np.eye(num_params)
    pairs = list(combinations(range(num_params), 2))
    offsets = FINITE_DIFFERENCE_STEP * np.vstack(
        [identity, *(identity[i] + identity[j] for i, j in pairs)]
    )
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    centre, (forward, backward) = values[0], np.split(values[1:], 2)
    second_derivs = (forward + backward - 2 * centre) / FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(second_derivs[:num_params])
    for (i, j), pair_deriv in zip(pairs, second_derivs[num_params:]):
        hessian[i, j] = hessian[j, i] = (
            pair_deriv - second_derivs[i] - second_derivs[j]
        ) / 2
    return (
        centre,
        (forward - backward)[:num_params] / (2 * FINITE_DIFFERENCE_STEP),
        hessian,
    )
