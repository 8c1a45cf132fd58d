"""Exponential smoothing and moving-average models for large numbers of short time series.

Spark distributes the series, one per row as an array. Fitting is vectorised across each batch:
the arrays below have one row per series and one column per candidate parameter set. A grid search
finds approximate parameters and a pattern search with a shrinking step refines them. Fits are
deterministic and independent of the other series in the batch.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from areastat.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DAMPING_RANGE = (0.8, 0.995)

_SERIES_PER_BLOCK = 512

Fits = dict[str, np.ndarray]


def simple_smoothing(values: str) -> Column:
    """Fit simple exponential smoothing with factor ``alpha`` by least squares. ``level`` is the final state."""
    return _apply_fit_udf(
        _fit_simple, ("alpha", "initial_level", "sse", "level"), values
    )


def damped_trend(values: str) -> Column:
    """Fit Holt's trend model with damping ``phi`` by least squares. ``level`` and ``trend`` are the final state."""
    fields = (
        "alpha",
        "beta",
        "phi",
        "initial_level",
        "initial_trend",
        "sse",
        "level",
        "trend",
    )
    return _apply_fit_udf(_fit_damped, fields, values)


def integrated_moving_average(values: str) -> Column:
    """Fit ARIMA(0,1,1) without a constant by exact maximum likelihood."""
    return _apply_fit_udf(_fit_moving_average, ("theta", "sigma2", "forecast"), values)


def _apply_fit_udf(
    fit_fn: Callable[[np.ndarray], Fits], fields: Sequence[str], values: str
) -> Column:
    def fit_batch(series: pd.Series) -> pd.DataFrame:
        results = np.empty((len(series), len(fields)))
        lengths = series.map(len).to_numpy()
        for length in np.unique(lengths):
            same_length_idx = np.flatnonzero(lengths == length)
            for block in np.split(
                same_length_idx,
                range(_SERIES_PER_BLOCK, len(same_length_idx), _SERIES_PER_BLOCK),
            ):
                fits = fit_fn(np.stack(series.iloc[block].to_list()))
                results[block] = np.hstack([fits[field] for field in fields])
        return pd.DataFrame(results, columns=list(fields))

    return F.pandas_udf(fit_batch, ", ".join(f"{field} double" for field in fields))(
        values
    )


def _grid_search(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    grid: Sequence[Sequence[float]],
    step_sizes: Sequence[float],
    clip_to_bounds: Callable[[np.ndarray], np.ndarray],
    halvings: int,
) -> np.ndarray:
    """Return the lowest-loss parameters with shape (parameters, series, 1). Ties go to the earlier candidate."""

    def select_best(candidates: np.ndarray) -> np.ndarray:
        return np.take_along_axis(
            candidates, loss_fn(candidates).argmin(axis=1)[None, :, None], axis=2
        )

    offsets = np.array(
        list(
            itertools.product(
                *[(0, -step, step) if step else (0,) for step in step_sizes]
            )
        )
    ).T[:, None, :]
    best = select_best(np.array(grid, dtype=float).T[:, None, :])
    for halving in range(1, halvings + 1):
        best = select_best(clip_to_bounds(best + offsets / 2**halving))
    return best


def _smooth(
    values: np.ndarray, parameters: np.ndarray, level, trend
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the one-step-ahead errors by period, and the final level and trend."""
    alpha, beta, phi = parameters
    errors = []
    for observed in values.T[:, :, None]:
        predicted = level + phi * trend
        error = observed - predicted
        level = predicted + alpha * error
        trend = phi * trend + alpha * beta * error
        errors.append(error)
    return np.stack(errors), level, trend


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product over periods, always summing in period order."""
    return sum(a * b for a, b in zip(left, right, strict=True))


def _fit_initial_state(
    values: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the least-squares initial level and trend, and the resulting sum of squared errors.

    The errors are linear in both, so they are solved by regression and need no search.
    """
    first_value = values[:, :1]
    zero_series = np.zeros_like(values[:1])
    errors = _smooth(values - first_value, parameters, 0.0, 0.0)[0]
    level_response = _smooth(zero_series, parameters, 1.0, 0.0)[0]
    trend_response = _smooth(zero_series, parameters, 0.0, 1.0)[0]
    projection_coef = _dot(level_response, trend_response) / _dot(
        level_response, level_response
    )
    orthogonal_trend = trend_response - projection_coef * level_response
    squared_norm = _dot(orthogonal_trend, orthogonal_trend)
    trend = -_dot(orthogonal_trend, errors) / np.where(
        squared_norm > 1e-12, squared_norm, np.inf
    )
    level = (
        -_dot(level_response, errors) / _dot(level_response, level_response)
        - projection_coef * trend
    )
    residuals = errors + level * level_response + trend * trend_response
    return first_value + level, trend + 0.0, _dot(residuals, residuals)


def _smoothing_fit(values: np.ndarray, parameters: np.ndarray) -> Fits:
    initial_level, initial_trend, _ = _fit_initial_state(values, parameters)
    errors, level, trend = _smooth(values, parameters, initial_level, initial_trend)
    states = {
        "initial_level": initial_level,
        "initial_trend": initial_trend,
        "level": level,
        "trend": trend,
    }
    return {
        **dict(zip(("alpha", "beta", "phi"), parameters, strict=True)),
        **states,
        "sse": _dot(errors, errors),
    }


def _fit_simple(values: np.ndarray) -> Fits:
    grid = [(step / 20, 0, 0) for step in range(21)]
    best = _grid_search(
        lambda p: _fit_initial_state(values, p)[2],
        grid,
        (0.05, 0, 0),
        lambda p: p.clip(0, 1),
        halvings=14,
    )
    return _smoothing_fit(values, best)


def _fit_damped(values: np.ndarray) -> Fits:
    def clip_to_bounds(parameters: np.ndarray) -> np.ndarray:
        alpha = parameters[0].clip(0, 1)
        return np.stack(
            [alpha, parameters[1].clip(0, alpha), parameters[2].clip(*DAMPING_RANGE)]
        )

    damping_factors = (DAMPING_RANGE[0], 0.9, DAMPING_RANGE[1])
    grid = [
        (alpha / 4, beta / 4, phi)
        for alpha in range(5)
        for beta in range(alpha + 1)
        for phi in damping_factors
    ]
    best = _grid_search(
        lambda p: _fit_initial_state(values, p)[2],
        grid,
        (0.25, 0.25, 0.1),
        clip_to_bounds,
        halvings=8,
    )
    return _smoothing_fit(values, best)


def _innovations(
    diffs: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the MA(1) loss (decreasing in the exact likelihood), variance estimate and next predicted difference."""
    predicted = sum_squares = np.zeros((len(diffs), theta.shape[1]))
    relative_variance, determinant = 1 + theta**2, 1.0
    for diff in diffs.T[:, :, None]:
        innovation = diff - predicted
        sum_squares = sum_squares + innovation**2 / relative_variance
        determinant = determinant * relative_variance
        predicted = theta * innovation / relative_variance
        relative_variance = 1 + theta**2 - theta**2 / relative_variance
    num_periods = max(diffs.shape[1], 1)
    return (
        sum_squares * determinant ** (1 / num_periods),
        sum_squares / num_periods,
        predicted,
    )


def _fit_moving_average(values: np.ndarray) -> Fits:
    diffs = np.diff(values, axis=1)
    grid = [(step / 20,) for step in sorted(range(-20, 21), key=abs)]
    (theta,) = _grid_search(
        lambda p: _innovations(diffs, p[0])[0],
        grid,
        (0.05,),
        lambda p: p.clip(-1, 1),
        halvings=14,
    )
    _, variance, next_diff = _innovations(diffs, theta)
    return {"theta": theta, "sigma2": variance, "forecast": values[:, -1:] + next_diff}
