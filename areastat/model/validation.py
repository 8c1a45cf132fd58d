"""Validation metrics for all models and tasks, combined into one long-format table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.expressions import literals
from areastat.functions.territory import KEY_LENGTHS
from areastat.operators.regression import error_metrics
from areastat.operators.reshape import union_all, to_long
from areastat.supply import forecasts
from areastat.supply.history import TOTAL

PUBLISHED_MODELS = (forecasts.PUBLISHED_METHOD, "linear")


def build_validation_table(
    supply_series: DataFrame,
    household_scores: DataFrame,
    linear_by_state: DataFrame,
    forest_by_state: DataFrame,
) -> DataFrame:
    """Return one row per task, evaluation, model and metric, with the model's rank on that metric."""
    scores = union_all(
        [
            _supply_scores(supply_series),
            _individual_scores(household_scores),
            _state_scores(linear_by_state, forest_by_state),
        ]
    )
    rank_window = Window.partitionBy("task", "evaluation", "metric").orderBy(
        F.expr("IF(metric = 'r2', -value, value)").asc_nulls_last()
    )
    return scores.withColumns(
        {
            "chosen": F.expr(f"model IN ({literals(PUBLISHED_MODELS)})"),
            "place": F.when(F.isnotnull("value"), F.rank().over(rank_window)),
        }
    )


def _unpivot_metrics(
    scores: DataFrame, task: str, evaluation: str, model: str, metrics: Sequence[str]
) -> DataFrame:
    id_exprs = [f"{task} AS task", f"{evaluation} AS evaluation", f"{model} AS model"]
    return to_long(
        scores, id_exprs, ("metric", "value"), {metric: [metric] for metric in metrics}
    )


def _supply_scores(series: DataFrame) -> DataFrame:
    errors = forecasts.backtest(
        series.where(
            f"length(area_key) = {KEY_LENGTHS['state']} AND series = '{TOTAL}'"
        )
    )
    return _unpivot_metrics(
        errors,
        "'supply_' || area_key",
        "'h' || string(horizon)",
        "method",
        ("mape", "rmse", "mae"),
    )


def _individual_scores(household_scores: DataFrame) -> DataFrame:
    scores = _unpivot_metrics(
        household_scores, "'woman_hours'", "evaluation", "model", ("rmse", "mae", "r2")
    )
    return scores.where(
        "evaluation IN ('test', 'cv_mean') OR (evaluation = 'cv_std' AND metric = 'rmse')"
    )


def _state_scores(linear_by_state: DataFrame, forest_by_state: DataFrame) -> DataFrame:
    prediction_cols = {
        "linear": "predicted_hours",
        "forest_averages": "from_averages",
        "forest_women": "from_women",
    }
    predictions = linear_by_state.select("state_key", "predicted_hours").join(
        forest_by_state, "state_key"
    )
    errors = [
        F.struct(*error_metrics("observed_hours", column).values())
        for column in prediction_cols.values()
    ]
    scores = (
        predictions.agg(*errors)
        .toDF(*prediction_cols)
        .unpivot([], list(prediction_cols), "model", "errors")
    )
    metrics = ("mape", "rmse", "mae", "r2")
    return _unpivot_metrics(
        scores.select("model", "errors.*"),
        "'state_hours'",
        "'leave_state_out'",
        "model",
        metrics,
    )
