import numpy as np
import pandas as pd
import pytest

from areastat.operators.reshape import create_small_dataframe
from areastat.supply import forecasts
from tests.support.brute_force import (
    compute_min_sse,
    evaluate_moving_average_model,
    smooth,
)
from tests.support.tables import collect_by_key

# Support facility counts for a large city over 21 semesters, with published forecasts and errors to compare against.
CITY_SERIES = (
    1337,
    1339,
    1337,
    1346,
    1346,
    1346,
    1343,
    1150,
    990,
    992,
    987,
    987,
    986,
    986,
    986,
    996,
    994,
    822,
    813,
    813,
    838,
)

_RNG = np.random.default_rng(2)
SERIES = {
    "city": CITY_SERIES,
    "one_value": [4],
    "two_values": [4, 9],
    "constant": [7] * 16,
    "zeros": [0] * 16,
    "line": range(100, 116),
    "zigzag": [0, 9] * 8,
    "last_jump": [0] * 15 + [1],
    "huge": 10**9 + _RNG.integers(0, 1000, 16).cumsum(),
    **{f"walk_{i}": np.abs(_RNG.integers(-3, 4, 16).cumsum()) for i in range(20)},
}
VALUES = {name: np.array(values, dtype=float) for name, values in SERIES.items()}


def make_series_df(spark, values_by_name):
    rows = [
        (name, "total", values.tolist(), "2026-S1")
        for name, values in values_by_name.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "area_key string, series string, values array<double>, last_semester string",
    )


@pytest.fixture(scope="module")
def series(spark):
    return make_series_df(spark, VALUES)


@pytest.fixture(scope="module")
def errors(series):
    return forecasts.select_methods(forecasts.backtest(series)).toArrow().to_pandas()


def test_baselines_match_published_forecast(series):
    baselines = collect_by_key(
        forecasts.forecast_baselines(series), "area_key", "horizon"
    )
    assert baselines["city", 1][3:] == pytest.approx(
        ("2026-S2", 838, 813.05, 676.8, 847.1, 654.975, 855.875)
    )
    assert baselines["city", 3][3:] == pytest.approx(
        ("2027-S2", 838, 763.15, 595.5, 847.3, 484.125, 851.45)
    )
    assert baselines["one_value", 1][4:] == (4, None, None, None, None, None)
    assert baselines["two_values", 2][4:] == (9, 19, None, None, None, None)


def test_fitted_models_match_published_forecasts(series):
    city_df = series.where("area_key = 'city'")
    assert forecasts.smoothing_fits(city_df).first().forecast == pytest.approx(838)
    assert forecasts.damped_trend_fits(city_df).first()[-3:] == pytest.approx(
        (814.339, 790.797, 767.372), abs=0.001
    )
    assert round(forecasts.arima_fits(city_df).first().forecast, 1) == 851.8


def test_backtest_matches_published_errors(errors):
    city_errors = errors[errors.area_key == "city"].set_index(["method", "horizon"])
    assert city_errors.mape["naive"].to_dict() == pytest.approx(
        {1: 2.9246135579, 3: 9.7919083880}
    )
    assert city_errors.mape["drift"].to_dict() == pytest.approx(
        {1: 5.0253743296, 3: 11.4823477539}
    )
    assert city_errors.mape["smoothing"].to_dict() == pytest.approx(
        city_errors.mape["naive"].to_dict()
    )
    assert city_errors.evaluations["naive"].to_dict() == {1: 9, 3: 7}
    assert sorted(city_errors.index[city_errors.chosen]) == [("naive", 1), ("naive", 3)]


def test_smoothing_matches_reference_and_is_no_worse_than_grid_search(series):
    for name, fit in collect_by_key(
        forecasts.smoothing_fits(series), "area_key"
    ).items():
        residuals, level, _ = smooth(
            VALUES[name], fit.alpha, 0, 0, fit.initial_level, 0
        )
        assert 0 <= fit.alpha <= 1
        assert (fit.sse, fit.forecast) == pytest.approx(
            (residuals @ residuals, level), abs=1e-9, rel=1e-6
        )
        assert (
            fit.sse
            <= min(compute_min_sse(VALUES[name], step / 50, 0, 0) for step in range(51))
            * (1 + 1e-6)
            + 1e-9
        )


def test_damped_trend_matches_reference_and_is_no_worse_than_grid_search(series):
    grid = [
        (a / 4, b / 4, phi)
        for a in range(5)
        for b in range(a + 1)
        for phi in (0.8, 0.9, 0.995)
    ]
    for name, fit in collect_by_key(
        forecasts.damped_trend_fits(series), "area_key"
    ).items():
        residuals, level, trend = smooth(
            VALUES[name],
            fit.alpha,
            fit.beta,
            fit.phi,
            fit.initial_level,
            fit.initial_trend,
        )
        expected_forecasts = level + np.cumsum(fit.phi ** np.arange(1, 4)) * trend
        assert 0 <= fit.beta <= fit.alpha <= 1 and 0.8 <= fit.phi <= 0.995
        assert fit[-4:] == pytest.approx(
            (residuals @ residuals, *expected_forecasts), abs=1e-9, rel=1e-6
        )
        assert (
            fit.sse
            <= min(compute_min_sse(VALUES[name], *parameters) for parameters in grid)
            * (1 + 1e-6)
            + 1e-9
        )


def test_arima_maximises_exact_likelihood(series):
    for name, fit in collect_by_key(forecasts.arima_fits(series), "area_key").items():
        diffs = np.diff(VALUES[name])
        if not diffs.any():
            assert fit[2:] == (0, 0, VALUES[name][-1])
            continue
        likelihood, variance, next_diff = evaluate_moving_average_model(
            diffs, fit.theta
        )
        assert -1 <= fit.theta <= 1
        assert (fit.sigma2, fit.forecast) == pytest.approx(
            (variance, VALUES[name][-1] + next_diff)
        )
        assert (
            likelihood
            >= max(
                evaluate_moving_average_model(diffs, step / 50)[0]
                for step in range(-50, 51)
            )
            - 1e-6
        )


def test_forecast_table_includes_all_methods_with_intervals_for_naive_only(series):
    actual = collect_by_key(
        forecasts.build_forecast_table(series), "area_key", "method", "horizon"
    )
    baselines = collect_by_key(
        forecasts.forecast_baselines(series), "area_key", "horizon"
    )
    fit_functions = (
        forecasts.smoothing_fits,
        forecasts.damped_trend_fits,
        forecasts.arima_fits,
    )
    smoothing, damped, arima = (
        collect_by_key(fit(series), "area_key") for fit in fit_functions
    )
    assert len(actual) == 15 * len(VALUES)
    for (name, horizon), baseline in baselines.items():
        expected_forecasts = (
            baseline.naive,
            baseline.drift,
            smoothing[name].forecast,
            damped[name][f"forecast_{horizon}"],
            arima[name].forecast,
        )
        for method, forecast in zip(forecasts.METHODS, expected_forecasts, strict=True):
            bounds = baseline[-4:] if method == "naive" else (None,) * 4
            assert actual[name, method, horizon][4:] == pytest.approx(
                (baseline.semester, forecast, *bounds, method == "naive")
            )


def test_backtest_does_not_leak_future_data(spark, errors):
    values = VALUES["city"]
    training_df = make_series_df(
        spark, {str(origin): values[:origin] for origin in range(12, len(values))}
    )
    predictions = collect_by_key(
        forecasts.build_forecast_table(training_df), "area_key", "method", "horizon"
    )
    for row in errors[errors.area_key == "city"].itertuples():
        origins = range(12, len(values) - row.horizon + 1)
        forecast_errors = np.array(
            [
                predictions[str(o), row.method, row.horizon].forecast
                - values[o + row.horizon - 1]
                for o in origins
            ]
        )
        assert (row.rmse, row.mae) == pytest.approx(
            (np.sqrt(np.mean(forecast_errors**2)), np.abs(forecast_errors).mean())
        )


def test_selects_simplest_method_with_lowest_mape(errors):
    assert not {"one_value", "two_values"} & set(errors.area_key)
    assert (errors.rmse >= errors.mae).all()
    for _, candidates in errors.groupby(["area_key", "horizon"]):
        mape = candidates.set_index("method").mape[list(forecasts.METHODS)]
        best_method = (
            "naive"
            if pd.isna(mape.min())
            else mape.index[mape <= mape.min() * (1 + 1e-6) + 1e-9][0]
        )
        assert candidates.method[candidates.chosen].tolist() == [best_method]


def test_forecast_queries_cover_all_supply_series(results, data_dir):
    fit_queries = (
        "supply_forecast_smoothing",
        "supply_forecast_damped_trend",
        "supply_forecast_arima",
    )
    query_names = (
        "supply_change",
        "forecast_backtest",
        "forecast_method_selection",
        "supply_forecast_table",
        *fit_queries,
    )
    supply_change, baseline_errors, all_errors, forecast_table, *fits = results.frames(
        data_dir, *query_names
    )
    assert len(forecast_table) == 15 * len(supply_change) and len(
        all_errors
    ) == 10 * len(supply_change)
    assert all(
        len(fit) == len(supply_change) and fit.notna().all(axis=None) for fit in fits
    )
    joined = baseline_errors.merge(
        all_errors, on=["area_key", "series", "method", "horizon"], how="left"
    )
    assert joined.rmse_x.tolist() == pytest.approx(joined.rmse_y.tolist())
