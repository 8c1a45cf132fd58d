"""Supply queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.plans.study import Study
from areastat.supply import forecasts, history


def supply_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support facility counts for every combination of area, edition, type and sector."""
    return Study.open(spark, data_dir).supply_history


def supply_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in support facility counts between the first and latest editions."""
    return history.compute_overall_change(Study.open(spark, data_dir).supply_history)


def facility_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility entries and exits between editions, which reveal when closures are recorded in bulk."""
    study = Study.open(spark, data_dir)
    return history.compute_turnover(study.listings, study.editions)


def supply_semester_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular editions to half-yearly supply series, forward-filling gaps."""
    return history.resample_to_semesters(Study.open(spark, data_dir).supply_history)


def supply_forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive and drift forecasts for each supply series, with empirical prediction intervals."""
    return forecasts.forecast_baselines(Study.open(spark, data_dir).supply_series)


def supply_forecast_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple exponential smoothing fit and forecast for each supply series."""
    return forecasts.smoothing_fits(Study.open(spark, data_dir).supply_series)


def supply_forecast_damped_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damped-trend smoothing fit for each supply series, with forecasts for the next three semesters."""
    return forecasts.damped_trend_fits(Study.open(spark, data_dir).supply_series)


def supply_forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum likelihood ARIMA(0,1,1) fit and forecast for each supply series."""
    return forecasts.arima_fits(Study.open(spark, data_dir).supply_series)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling-origin errors of the naive and drift forecasts for each supply series."""
    return forecasts.backtest(
        Study.open(spark, data_dir).supply_series, forecasts.BASELINE_METHODS
    )


def forecast_method_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all five methods on each supply series and flag the best, breaking ties by simplicity."""
    return forecasts.select_methods(
        forecasts.backtest(Study.open(spark, data_dir).supply_series)
    )


def supply_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published forecasts: five methods and three horizons per series, with intervals for the chosen method."""
    return Study.open(spark, data_dir).supply_forecast_table
