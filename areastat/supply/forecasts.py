"""Forecast every supply series with five methods and backtest each method's accuracy.

A series has one value per semester, so it is short enough to store as an array in a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.expressions import literals
from areastat.functions.periods import add_semesters
from areastat.operators import series_fit
from areastat.operators.quantiles import quantile_of_sorted
from areastat.operators.regression import error_metrics
from areastat.operators.reshape import repartition_by_hash, to_long
from areastat.supply.history import SERIES_KEY

HORIZONS = (1, 2, 3)
BACKTEST_HORIZONS = (1, 3)
# Minimum training window for a backtest, in semesters.
FIRST_ORIGIN = 12

# Publish the naive (last value) forecast: the directory has rare, large level shifts that trend models cannot predict.
PUBLISHED_METHOD = "naive"
INTERVAL_QUANTILES = {"low_80": 0.1, "high_80": 0.9, "low_95": 0.025, "high_95": 0.975}

_LAST = "element_at(values, -1)"
_FIT_FUNCTIONS = {
    "smoothing": series_fit.simple_smoothing,
    "damped_trend": series_fit.damped_trend,
    "arima": series_fit.integrated_moving_average,
}


def _build_damped_forecast_expr(horizon: str | int) -> str:
    trend_multiplier = f"damped_trend.phi * (1 - pow(damped_trend.phi, {horizon})) / (1 - damped_trend.phi)"
    return f"damped_trend.level + {trend_multiplier} * damped_trend.trend"


# SQL forecast expression per method, using ``values``, the fitted model and ``horizon``. Ordered simplest first.
_FORECAST_EXPRS = {
    "naive": _LAST,
    "drift": f"{_LAST} + try_divide(horizon * ({_LAST} - values[0]), size(values) - 1)",
    "smoothing": "smoothing.level",
    "damped_trend": _build_damped_forecast_expr("horizon"),
    "arima": "arima.forecast",
}
METHODS = tuple(_FORECAST_EXPRS)
BASELINE_METHODS = ("naive", "drift")


def aggregate_series_to_arrays(semester_series: DataFrame) -> DataFrame:
    """Aggregate to one row per series, with its ``values`` sorted by period and its ``last_semester``."""
    return semester_series.groupBy(*SERIES_KEY).agg(
        F.expr(
            "sort_array(collect_list(struct(period, double(facilities) AS value))).value AS values"
        ),
        F.expr("max(semester) AS last_semester"),
    )


def _with_fits(series: DataFrame, methods: Sequence[str]) -> DataFrame:
    fit_columns = {
        method: _FIT_FUNCTIONS[method]("values")
        for method in methods
        if method in _FIT_FUNCTIONS
    }
    return (
        repartition_by_hash(series).withColumns(fit_columns) if fit_columns else series
    )


def smoothing_fits(series: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing to each series. The forecast is constant across horizons."""
    fits = _with_fits(series, ["smoothing"]).select(*SERIES_KEY, "smoothing.*")
    return fits.withColumnRenamed("level", "forecast")


def damped_trend_fits(series: DataFrame) -> DataFrame:
    """Fit additive damped-trend smoothing to each series, with one forecast column per horizon."""
    forecast_exprs = (
        f"{_build_damped_forecast_expr(horizon)} AS forecast_{horizon}"
        for horizon in HORIZONS
    )
    fits = _with_fits(series, ["damped_trend"]).selectExpr(
        *SERIES_KEY, "damped_trend.*", *forecast_exprs
    )
    return fits.drop("level", "trend")


def arima_fits(series: DataFrame) -> DataFrame:
    """Fit an ARIMA(0,1,1) model to each series. The forecast is constant across horizons."""
    return _with_fits(series, ["arima"]).select(*SERIES_KEY, "arima.*")


def _explode_horizons(horizons: Sequence[int]) -> Column:
    return F.expr(f"explode(array({literals(horizons)}))")


def _with_intervals(series: DataFrame) -> DataFrame:
    """Explode each series to one row per horizon, with prediction intervals from its differences at that lag.

    Closures are recorded in bursts, so the bounds use empirical quantiles and may be asymmetric.
    """
    num_pairs = "greatest(size(values) - horizon, 0)"
    diffs = f"zip_with(slice(values, horizon + 1, {num_pairs}), slice(values, 1, {num_pairs}), (late, early) -> late - early)"
    bounds = {
        name: F.expr(f"{_LAST} + {quantile_of_sorted('changes', q)}")
        for name, q in INTERVAL_QUANTILES.items()
    }
    return (
        series.withColumn("horizon", _explode_horizons(HORIZONS))
        .withColumn("semester", add_semesters("last_semester", "horizon"))
        .withColumn("changes", F.sort_array(F.expr(diffs)))
        .withColumns(bounds)
    )


def forecast_baselines(series: DataFrame) -> DataFrame:
    """Return naive and drift forecasts for each series, with prediction intervals for the naive forecast."""
    forecast_exprs = (
        f"{_FORECAST_EXPRS[method]} AS {method}" for method in BASELINE_METHODS
    )
    return _with_intervals(series).selectExpr(
        *SERIES_KEY, "horizon", "semester", *forecast_exprs, *INTERVAL_QUANTILES
    )


def _unpivot_forecasts(
    df: DataFrame, id_cols: Sequence[str], methods: Sequence[str]
) -> DataFrame:
    return to_long(
        df,
        [*SERIES_KEY, *id_cols],
        ("method", "forecast"),
        {name: [_FORECAST_EXPRS[name]] for name in methods},
    )


def build_forecast_table(series: DataFrame) -> DataFrame:
    """Return one forecast per series, method and horizon, with prediction intervals for the published method only."""
    horizon_fits = _with_intervals(_with_fits(series, METHODS))
    is_published = f"method = '{PUBLISHED_METHOD}'"
    return _unpivot_forecasts(
        horizon_fits, ["horizon", "semester", *INTERVAL_QUANTILES], METHODS
    ).selectExpr(
        *SERIES_KEY,
        "method",
        "horizon",
        "semester",
        "forecast",
        *(
            f"IF({is_published}, {bound}, NULL) AS {bound}"
            for bound in INTERVAL_QUANTILES
        ),
        f"{is_published} AS chosen",
    )


def backtest(series: DataFrame, methods: Sequence[str] = METHODS) -> DataFrame:
    """Compute rolling-origin errors per series, method and horizon. Each fit uses only values up to its origin."""
    splits = (
        series.where(f"size(values) > {FIRST_ORIGIN}")
        .withColumn(
            "origin", F.expr(f"explode(sequence({FIRST_ORIGIN}, size(values) - 1))")
        )
        .selectExpr(
            *SERIES_KEY,
            "slice(values, 1, origin) AS values",
            "slice(values, origin + 1, size(values)) AS later",
        )
    )
    horizon_fits = (
        _with_fits(splits, methods)
        .withColumn("horizon", _explode_horizons(BACKTEST_HORIZONS))
        .where("horizon <= size(later)")
    )
    metrics = error_metrics("actual", "forecast")
    return (
        _unpivot_forecasts(
            horizon_fits, ["horizon", "get(later, horizon - 1) AS actual"], methods
        )
        .groupBy(*SERIES_KEY, "method", "horizon")
        .agg(
            F.expr("int(count(*)) AS evaluations"),
            metrics["mape"],
            metrics["rmse"],
            metrics["mae"],
        )
    )


def select_methods(errors: DataFrame) -> DataFrame:
    """Flag the simplest method within numerical tolerance of the lowest MAPE, per series and horizon."""
    window = Window.partitionBy(*SERIES_KEY, "horizon")
    complexity = f"array_position(array({literals(METHODS)}), method)"
    is_candidate = "lowest IS NULL OR mape <= lowest * (1 + 1e-6) + 1e-9"
    return (
        errors.withColumn("lowest", F.min("mape").over(window))
        .withColumn(
            "simplest",
            F.expr(f"min(IF({is_candidate}, {complexity}, NULL))").over(window),
        )
        .selectExpr(
            *SERIES_KEY,
            "horizon",
            "method",
            "evaluations",
            "mape",
            "rmse",
            "mae",
            f"{complexity} = simplest AS chosen",
        )
    )
