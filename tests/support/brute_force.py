"""Naive single-machine reference implementations of the numerical methods."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def fit_weighted_least_squares(
    pdf: pd.DataFrame, features: Sequence[str], target: str
) -> np.ndarray:
    """Return the intercept and coefficients of a least-squares fit weighted by the ``weight`` column."""
    sqrt_weights = np.sqrt(pdf["weight"].to_numpy())
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[list(features)]])
    return np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None], pdf[target] * sqrt_weights, rcond=None
    )[0]


def smooth(
    values: Sequence[float],
    alpha: float,
    beta: float,
    phi: float,
    level: float,
    trend: float,
):
    """Apply damped-trend exponential smoothing and return the one-step errors, final level and final trend."""
    errors = []
    for value in values:
        errors.append(value - level - phi * trend)
        previous_level = level
        level = alpha * value + (1 - alpha) * (level + phi * trend)
        trend = beta * (level - previous_level) + (1 - beta) * phi * trend
    return np.array(errors), level, trend


def compute_min_sse(
    values: Sequence[float], alpha: float, beta: float, phi: float
) -> float:
    """Return the minimum sum of squared errors over all initial levels and trends."""
    errors = smooth(values, alpha, beta, phi, 0, 0)[0]
    effects = np.column_stack(
        [
            smooth([0] * len(values), alpha, beta, phi, *initial_state)[0]
            for initial_state in ((1, 0), (0, 1))
        ]
    )
    residuals = errors + effects @ np.linalg.lstsq(effects, -errors, rcond=None)[0]
    return float(residuals @ residuals)


def evaluate_moving_average_model(
    differences: np.ndarray, theta: float
) -> tuple[float, float, float]:
    """Return the MA(1) profile log-likelihood, innovation variance and next-difference forecast.

    Computed directly from the full covariance matrix.
    """
    n_obs = len(differences)
    covariance = (1 + theta**2) * np.eye(n_obs) + theta * (
        np.eye(n_obs, k=1) + np.eye(n_obs, k=-1)
    )
    solution = np.linalg.solve(covariance, differences)
    variance = differences @ solution / n_obs
    log_likelihood = (
        -(n_obs * (np.log(2 * np.pi * variance) + 1) + np.linalg.slogdet(covariance)[1])
        / 2
    )
    return log_likelihood, variance, theta * solution[-1]
