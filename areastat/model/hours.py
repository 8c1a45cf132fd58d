"""Fit the care hours model and evaluate it on held-out households and states.

The linear model is the published one. A random forest is fitted as a benchmark, to show how much
accuracy the linear model loses on individuals and how much it gains on area averages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.concurrency import run_concurrently
from areastat.functions.expressions import recode
from areastat.functions.weighted import weighted_mean
from areastat.model.covariates import COVARIATES
from areastat.operators.forest import RandomForests, ForestSettings
from areastat.operators.ordered import with_row_number
from areastat.operators.regression import (
    TriangularFactors,
    LinearFit,
    error_metrics,
    prediction_expr,
)
from areastat.operators.reshape import create_small_dataframe, to_long
from areastat.workspace import materialize

FOLDS = 5
# Every nth household is held out for the test set.
TEST_EVERY = 5
MODELS = ("linear", "forest")

_TEST_SPLIT = 0
_METRICS = ("rmse", "mae", "r2")


def condensed_states(women: DataFrame) -> TriangularFactors:
    """Compute per-state triangular factors, used to fit the linear model on all states or with one left out."""
    return TriangularFactors.of(women, "state_key", COVARIATES, "hours")


def build_coefficient_table(spark: SparkSession, fit: LinearFit | None) -> DataFrame:
    """Return the coefficients ranked by effect. ``urban`` is not ranked because it is constant across tracts."""
    coefficients = (
        {"constant": fit.constant, **fit.coefficients}
        if fit
        else dict.fromkeys(("constant", *COVARIATES))
    )
    ranked_names = sorted(
        (name for name in COVARIATES if name != "urban"),
        key=lambda name: (-(coefficients[name] or 0), name),
    )
    ranks = {name: rank for rank, name in enumerate(ranked_names, start=1)}
    rows = [(name, value, ranks.get(name)) for name, value in coefficients.items()]
    return create_small_dataframe(
        spark, rows, "variable string, coefficient double, effect_order int"
    )


def assign_household_folds(women: DataFrame) -> DataFrame:
    """Add the split column ``part``: 0 for the test set and 1 to 5 for the cross-validation folds.

    Women in the same household share most covariates, so splits are grouped by household. Households
    are ordered by a hash of their key and assigned round-robin, which keeps the splits as balanced as
    possible and independent of hours and row order.
    """
    numbered_households = with_row_number(
        women.select("household_key").distinct(),
        [],
        [F.xxhash64("household_key"), "household_key"],
        "turn",
    )
    fold_expr = f"(turn - 1 - turn div {TEST_EVERY}) % {FOLDS} + 1"
    splits = numbered_households.selectExpr(
        "household_key",
        f"int(IF(turn % {TEST_EVERY} = 0, {_TEST_SPLIT}, {fold_expr})) AS part",
    )
    return women.join(splits, "household_key")


def _with_predictions(
    split_df: DataFrame,
    scoring_df: DataFrame,
    splits: Sequence[int],
    settings: ForestSettings,
) -> DataFrame:
    """Add both models' predictions, excluding the test set and the row's ``forest`` split from training."""
    held_out_by_split = {split: {_TEST_SPLIT, split} for split in splits}
    forests = RandomForests(split_df, COVARIATES, "hours", "person_key", settings)
    factors, predictions = run_concurrently(
        split_df.sparkSession,
        lambda: TriangularFactors.of(split_df, "part", COVARIATES, "hours"),
        lambda: forests.predict(scoring_df, "part", held_out_by_split, "forest_hours"),
    )
    when_clauses = (
        f"WHEN {split} THEN {prediction_expr(factors.without(held_out).fit())}"
        for split, held_out in held_out_by_split.items()
    )
    return predictions.selectExpr(
        "*", f"CASE forest {' '.join(when_clauses)} END AS linear_hours"
    )


def predict_holdout(
    women: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict every woman's hours with both models, fitted on the training households only."""
    split_df = materialize(assign_household_folds(women))
    return _with_predictions(
        split_df,
        split_df.withColumn("forest", F.lit(_TEST_SPLIT)),
        [_TEST_SPLIT],
        settings,
    ).selectExpr(
        "person_key",
        "household_key",
        "weight",
        "hours",
        f"part = {_TEST_SPLIT} AS is_test",
        "linear_hours",
        "forest_hours",
    )


def cross_validate(
    women: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute both models' weighted errors on the test set and each fold, plus the mean and stddev across folds."""
    split_df = materialize(assign_household_folds(women))
    splits = range(FOLDS + 1)
    predictions = _with_predictions(
        split_df, split_df.selectExpr("*", "part AS forest"), splits, settings
    )
    metrics = error_metrics("hours", "predicted", "weight")
    cols_by_model = {model: [f"{model}_hours"] for model in MODELS}
    split_scores = (
        to_long(
            predictions,
            ["part", "hours", "weight"],
            ("model", "predicted"),
            cols_by_model,
        )
        .groupBy("model", "part")
        .agg(F.expr("count(*) AS women"), *(metrics[name] for name in _METRICS))
    )
    labels = [
        (model, split, "test" if split == _TEST_SPLIT else f"fold_{split}")
        for model in MODELS
        for split in splits
    ]
    evaluations = create_small_dataframe(
        women.sparkSession, labels, "model string, part int, evaluation string"
    )
    scores = materialize(
        evaluations.join(split_scores, ["model", "part"], "left")
        .fillna(0, ["women"])
        .drop("part")
    )
    summary_funcs = {"cv_mean": "avg", "cv_std": "stddev_samp"}
    cv_summary = (
        scores.where("evaluation != 'test'")
        .groupBy("model")
        .agg(
            *(
                F.expr(f"{func}({metric}) AS {func}_{metric}")
                for func in summary_funcs.values()
                for metric in _METRICS
            )
        )
    )
    summary_cols = {
        name: [f"{func}_{metric}" for metric in _METRICS]
        for name, func in summary_funcs.items()
    }
    return scores.unionByName(
        to_long(cv_summary, ["model"], ("evaluation", *_METRICS), summary_cols),
        allowMissingColumns=True,
    )


def predict_linear_leave_state_out(
    factors: TriangularFactors, state_averages: DataFrame
) -> DataFrame:
    """Predict each state's mean hours from its averages, using a linear model fitted on all other states."""
    rows = []
    for state in factors.groups:
        training_factors = factors.without({state})
        fit = training_factors.fit()
        rows.append(
            (
                state,
                training_factors.rows,
                [fit.constant, *fit.coefficients.values()] if fit else None,
            )
        )
    fits = create_small_dataframe(
        state_averages.sparkSession,
        rows,
        "state_key string, training_women bigint, fit array<double>",
    )
    terms = " + ".join(
        f"fit[{index}] * {name}" for index, name in enumerate(("1", *COVARIATES))
    )
    return (
        state_averages.join(fits, "state_key")
        .selectExpr(
            "state_key",
            "training_women",
            "hours AS observed_hours",
            f"{terms} AS predicted_hours",
        )
        .selectExpr(
            "*",
            "try_divide(100D * (predicted_hours - observed_hours), observed_hours) AS error_pct",
        )
    )


def predict_forest_leave_state_out(
    women: DataFrame,
    state_averages: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each state's mean hours from its averages and its individuals, with a forest fitted on other states."""
    # Safe to collect: one row per state, and state keys have only two digits.
    state_counts = dict(women.groupBy("state_key").count().collect())
    # Aggregate women with identical covariates into one weighted row. A null weight marks the state averages row.
    grouped_women = women.groupBy("state_key", *COVARIATES).agg(
        F.expr("sum(weight) AS weight")
    )
    scoring_df = grouped_women.unionByName(
        state_averages, allowMissingColumns=True
    ).withColumnRenamed("state_key", "forest")
    forests = RandomForests(women, COVARIATES, "hours", "person_key", settings)
    training_counts = {
        state: sum(state_counts.values()) - count
        for state, count in state_counts.items()
    }
    return (
        forests.predict(
            materialize(scoring_df),
            "state_key",
            {state: {state} for state in state_counts},
            "predicted",
        )
        .groupBy(F.expr("forest AS state_key"))
        .agg(
            F.max(recode("forest", training_counts))
            .cast("bigint")
            .alias("training_women"),
            F.expr("max(hours) AS observed_hours"),
            F.expr("max(IF(weight IS NULL, predicted, NULL)) AS from_averages"),
            weighted_mean("predicted").alias("from_women"),
        )
    )
