"""Test the care hours model and its derived estimates against NumPy reference calculations on the same inputs."""

import logging

import numpy as np
import pandas as pd
import pytest

from areastat.model.covariates import CENSUS_FORMULAS, COVARIATES, build_women_features
from areastat.plans.statements import load_statements
from areastat.surveys import microdata
from tests.support.brute_force import fit_weighted_least_squares
from tests.support.compare import run_statement
from tests.support.tables import source

FEATURES = list(COVARIATES)


def fit_and_predict(train_df, predict_df):
    coefficients = fit_weighted_least_squares(train_df, FEATURES, "hours")
    return coefficients[0] + predict_df[FEATURES].to_numpy() @ coefficients[1:]


def compute_metrics(actual, predicted, weight=None):
    mse = np.average((predicted - actual) ** 2, weights=weight)
    variance = np.average(
        (actual - np.average(actual, weights=weight)) ** 2, weights=weight
    )
    return dict(
        rmse=mse**0.5,
        mae=np.average(abs(predicted - actual), weights=weight),
        r2=1 - mse / variance,
    )


def close(values):
    return pytest.approx(list(values), rel=1e-7, abs=1e-9, nan_ok=True)


def test_women_features_drop_incomplete_records_and_log_counts(spark, caplog):
    valid_row = dict(niv="09", gra="9", trab_no_rem_cuid_hog="3")
    overrides = [
        {},
        dict(niv="99"),
        dict(fac_per="0"),
        dict(llavehog="absent"),
        dict(trab_no_rem_cuid_hog="NA"),
        dict(sexo="1"),
    ]
    respondents = microdata.parse_respondents(
        source(spark, "time_use", *(valid_row | override for override in overrides))
    )
    with caplog.at_level(logging.INFO, "areastat"):
        women = build_women_features(
            respondents, microdata.households(source(spark, "household_members", {}))
        )
    assert "5 before and 1 after" in caplog.text
    assert women.select("person_key", "school_years").collect() == [("1", 22)]


def test_coefficients_match_weighted_least_squares(results, data_dir):
    women, table = results.frames(data_dir, "care_model_frame", "care_hours_regression")
    table = table.set_index("variable")
    assert table.coefficient[["constant", *FEATURES]].tolist() == close(
        fit_weighted_least_squares(women, FEATURES, "hours")
    )
    ranked = table.dropna().sort_values("effect_order")
    assert (
        ranked.effect_order.tolist() == list(range(1, 11))
        and ranked.coefficient.is_monotonic_decreasing
    )
    assert set(table.index) - set(ranked.index) == {"constant", "urban"}


def test_holdout_splits_by_household_and_fits_on_training_set(results, data_dir):
    women, holdout = results.frames(data_dir, "care_model_frame", "care_hours_holdout")
    joined = women.merge(holdout, validate="one_to_one")
    household_splits = joined.groupby("household_key").is_test
    train_df = joined[~joined.is_test]
    assert len(joined) == len(women) and (household_splits.nunique() == 1).all()
    assert household_splits.first().sum() == household_splits.ngroups // 5
    assert joined.linear_hours.tolist() == close(fit_and_predict(train_df, joined))
    assert joined.forest_hours.between(train_df.hours.min(), train_df.hours.max()).all()


def test_random_forest_outperforms_linear_model_on_holdout(results, large_dir):
    (holdout,) = results.frames(large_dir, "care_hours_holdout")
    test_df = holdout[holdout.is_test]
    linear_rmse, forest_rmse = (
        compute_metrics(test_df.hours, test_df[name], test_df.weight)["rmse"]
        for name in ("linear_hours", "forest_hours")
    )
    assert forest_rmse < linear_rmse


def test_cross_validation_scores_each_row_once_and_matches_holdout(results, data_dir):
    holdout, scores = results.frames(
        data_dir, "care_hours_holdout", "care_hours_cross_validation"
    )
    test_df = holdout[holdout.is_test]
    metrics = ["rmse", "mae", "r2"]
    assert len(scores) == 16
    for model, model_scores in scores.groupby("model"):
        model_scores = model_scores.set_index("evaluation")
        folds = model_scores.filter(like="fold_", axis=0)
        assert model_scores.loc["test", metrics].to_dict() == pytest.approx(
            compute_metrics(test_df.hours, test_df[f"{model}_hours"], test_df.weight)
        )
        assert model_scores.women.sum() == len(holdout) and len(folds) == 5
        assert model_scores.loc["cv_mean", metrics].tolist() == close(
            folds[metrics].mean()
        )
        assert model_scores.loc["cv_std", metrics].tolist() == close(
            folds[metrics].std()
        )


def test_leave_one_state_out_trains_on_remaining_states(results, data_dir):
    names = (
        "care_model_frame",
        "state_survey_covariates",
        "leave_state_out_linear",
        "leave_state_out_forest",
    )
    women, averages, linear, forest = (
        df.set_index("state_key") for df in results.frames(data_dir, *names)
    )
    assert set(linear.index) == set(forest.index) == set(averages.index)
    for state, observed in averages.hours.items():
        train_df = women.drop(state)
        (predicted,) = fit_and_predict(train_df, averages.loc[[state]])
        assert linear.loc[state].tolist() == close(
            [len(train_df), observed, predicted, 100 * (predicted / observed - 1)]
        )
        assert forest.loc[state].tolist()[:2] == close([len(train_df), observed])
        assert (
            forest.loc[state, ["from_averages", "from_women"]]
            .between(train_df.hours.min(), train_df.hours.max())
            .all()
        )


def test_leave_one_state_out_forest_is_close_to_linear_model(results, large_dir):
    names = ("care_model_frame", "leave_state_out_forest")
    women, forest = (
        df.set_index("state_key") for df in results.frames(large_dir, *names)
    )
    large_states = [
        state
        for state, size in women.index.value_counts().items()
        if 1000 <= size <= len(women) - 1000
    ]
    linear_means = [
        np.average(
            fit_and_predict(women.drop(state), women.loc[state]),
            weights=women.weight[state],
        )
        for state in large_states
    ]
    assert large_states and forest.from_women[large_states].tolist() == pytest.approx(
        linear_means, rel=0.25
    )


def test_linear_cross_validation_rmse_is_close_to_in_sample_rmse(results, large_dir):
    women, scores = results.frames(
        large_dir, "care_model_frame", "care_hours_cross_validation"
    )
    cv_rmse = scores.set_index(["model", "evaluation"]).rmse["linear", "cv_mean"]
    assert cv_rmse == pytest.approx(
        compute_metrics(women.hours, fit_and_predict(women, women), women.weight)[
            "rmse"
        ],
        rel=0.1,
    )


def test_validation_table_matches_individual_evaluations(results, sample_dir):
    names = (
        "care_hours_cross_validation",
        "leave_state_out_linear",
        "leave_state_out_forest",
        "forecast_method_selection",
    )
    table, cv_scores, linear, forest, supply = results.frames(
        sample_dir, "model_validation_table", *names
    )
    expected = {}
    for row in supply[
        (supply.series == "total") & (supply.area_key.str.len() == 2)
    ].itertuples():
        key_prefix = (f"supply_{row.area_key}", f"h{row.horizon}", row.method)
        expected |= {
            (*key_prefix, name): getattr(row, name) for name in ("mape", "rmse", "mae")
        }
    for row in cv_scores[~cv_scores.evaluation.str.startswith("fold")].itertuples():
        metrics = ("rmse",) if row.evaluation == "cv_std" else ("rmse", "mae", "r2")
        expected |= {
            ("woman_hours", row.evaluation, row.model, name): getattr(row, name)
            for name in metrics
        }
    states = linear[["state_key", "predicted_hours"]].merge(forest)
    prediction_columns = dict(
        linear="predicted_hours",
        forest_averages="from_averages",
        forest_women="from_women",
    )
    for model, column in prediction_columns.items():
        scores = compute_metrics(states.observed_hours, states[column])
        scores["mape"] = 100 * abs(states[column] / states.observed_hours - 1).mean()
        expected |= {
            ("state_hours", "leave_state_out", model, name): value
            for name, value in scores.items()
        }
    assert table.set_index(
        ["task", "evaluation", "model", "metric"]
    ).value.to_dict() == pytest.approx(expected)
    loss = table.value.where(table.metric != "r2", -table.value)
    assert (
        table.place.tolist()
        == loss.groupby([table.task, table.evaluation, table.metric])
        .rank("min")
        .tolist()
    )
    assert set(table.model[table.chosen]) == {"naive", "linear"}


def test_calibration_scales_predictions_to_survey_mean(results, data_dir):
    women, calibration = results.frames(
        data_dir, "care_model_frame", "state_calibration"
    )
    census = run_statement(load_statements()["census_totals"], data_dir).to_pandas()
    s = census[census.geo_level == "state"].set_index("area_key").sort_index()
    working_age = s.p_15ymas_f - s.p_60ymas_f
    member_counts = [s.p_0a2 + s.p_3a5, s.p_6a11 + s.p_12a14, s.p_60ymas, s.pcdisc_mot2]
    columns = [
        *(count / s.tothog for count in member_counts),
        s.prom_ocup,
        (s.p_15a17_f + s.p_18a24_f) / working_age,
    ]
    columns += [
        1 - s.p_15a49_f / working_age,
        s.pocupada_f / s.p_12ymas_f,
        s.graproes_f,
        s.phogjef_f / s.pobhog,
        1,
    ]
    model_hours = fit_and_predict(
        women, pd.DataFrame(dict(zip(CENSUS_FORMULAS, columns, strict=True)))
    )
    by_state = women.assign(total=women.hours * women.weight).groupby("state_key")
    survey_hours = (by_state.total.sum() / by_state.weight.sum()).reindex(s.index)
    actual = calibration.set_index("state_key").sort_index()
    assert actual.model_hours.tolist() == close(model_hours)
    assert actual.survey_hours.tolist() == close(survey_hours)
    assert actual.factor.tolist() == close(survey_hours / model_hours)


def test_tract_hours_are_calibrated_predictions_clipped_at_zero(results, data_dir):
    names = (
        "care_model_frame",
        "tract_model_covariates",
        "state_calibration",
        "tract_care_hours",
    )
    women, covariates, calibration, hours = results.frames(data_dir, *names)
    tracts = hours.merge(covariates, validate="one_to_one").merge(
        calibration, how="left"
    )
    expected = (fit_and_predict(women, tracts) * tracts.factor).clip(lower=0)
    assert len(tracts) == len(covariates) and expected.notna().any()
    assert tracts.hours_per_woman.tolist() == close(expected)
    assert tracts.total_hours.tolist() == close(
        np.floor(expected * tracts.women_15_59 + 0.5)
    )


def test_valuation_aggregates_three_overlapping_tract_subsets(results, data_dir):
    hours, valuation = results.frames(
        data_dir, "tract_care_hours", "care_hours_valuation"
    )
    hours = hours.dropna().assign(all=True)
    assert len(valuation) == 3 * (
        hours.state_key.nunique() + hours.municipality_key.nunique()
    )
    for area, subset, *actual in valuation.itertuples(index=False):
        tracts = hours[hours.tract_key.str.startswith(area) & hours[subset]]
        num_women = tracts.women_15_59.sum()
        total_hours = tracts.total_hours.sum()
        mean_hours = (
            np.average(tracts.hours_per_woman, weights=tracts.women_15_59)
            if num_women
            else np.nan
        )
        assert actual == close(
            [
                len(tracts),
                num_women,
                total_hours,
                mean_hours,
                total_hours / 40,
                total_hours * 342.47 / 8,
            ]
        )


def test_diagnostics_match_summary_statistics_of_estimates(results, data_dir):
    hours, access, diagnostics = results.frames(
        data_dir, "tract_care_hours", "tract_support_access", "care_hours_diagnostics"
    )
    hours = hours.dropna().merge(access)
    assert set(diagnostics.scope) == {*hours.state_key, "national"}
    for scope, *actual in diagnostics.itertuples(index=False):
        tracts = hours if scope == "national" else hours[hours.state_key == scope]
        stats = tracts.hours_per_woman.agg(["min", "median", "max"])
        assert actual == close(
            [
                len(tracts),
                tracts.imputed.sum(),
                *stats,
                tracts.hours_per_woman.corr(tracts.care_load),
            ]
        )
