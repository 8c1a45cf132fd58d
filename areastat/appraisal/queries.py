"""Appraisal queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.appraisal import what_if, zones
from areastat.appraisal.cash_flow import build_assumptions, compute_cash_flow
from areastat.appraisal.outcomes import (
    APPRAISAL_COLUMNS,
    RETURN_COLUMNS,
    REVIEW_COLUMNS,
    compute_expected_values,
    compute_outcomes,
)
from areastat.appraisal.scorecard import build_scorecard
from areastat.model.small_area import compute_valuation
from areastat.plans.study import Study
from areastat.sources.tables import read_source
from areastat.supply.history import compute_overall_change
from areastat.workspace import materialize


def _load_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_assumptions(read_source(spark, data_dir, "scenarios"))


def scenario_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's monthly demand, staffing and cash flow over five years."""
    return compute_cash_flow(_load_scenarios(spark, data_dir))


def scenario_appraisal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's net present value (NPV), payback period, break-even point and capital requirement."""
    return compute_outcomes(_load_scenarios(spark, data_dir)).select(
        "scenario_id", *APPRAISAL_COLUMNS
    )


def scenario_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's monthly and annual internal rate of return (IRR)."""
    return compute_outcomes(_load_scenarios(spark, data_dir)).select(
        "scenario_id", *RETURN_COLUMNS
    )


def scenario_staged_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's value assuming it is reviewed in month 12 and closed if demand is insufficient."""
    return compute_outcomes(_load_scenarios(spark, data_dir)).select(
        "scenario_id", *REVIEW_COLUMNS
    )


def plan_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's probability-weighted NPV, with and without the review."""
    return compute_expected_values(compute_outcomes(_load_scenarios(spark, data_dir)))


def scenario_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's NPV sensitivity to the discount rate and the subsidy, varied one at a time."""
    return what_if.compute_sensitivity(_load_scenarios(spark, data_dir))


def break_even_subsidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hourly subsidy at which each scenario's NPV is non-negative."""
    return what_if.find_break_even_subsidy(_load_scenarios(spark, data_dir))


def scenario_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's key metrics for the baseline and six stress variants, with the review applied."""
    return what_if.evaluate_variants(
        _load_scenarios(spark, data_dir), what_if.STRESS_VARIANTS
    )


def scenario_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics for each stored what-if trial, using its assumption overrides and review setting."""
    return what_if.evaluate_stored_trials(
        _load_scenarios(spark, data_dir),
        read_source(spark, data_dir, "scenario_overrides"),
    )


def zone_households_in_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of households that need care in each municipality's unsupported tracts."""
    study = Study.open(spark, data_dir)
    return zones.households_in_need(
        *study.together("tract_support_access", "households")
    )


def zone_programme_appraisal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appraise a home-care programme in each unsupported zone under the three standard scenarios, in long format."""
    return Study.open(spark, data_dir).zone_programme_appraisal


def investment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unsupported zone's investment metrics, such as supply, subsidy and financing, with their targets."""
    zone_demand, supply_history, care_hours = Study.open(spark, data_dir).together(
        "zones", "supply_history", "tract_care_hours"
    )
    return build_scorecard(
        zone_demand,
        compute_overall_change(supply_history),
        materialize(compute_valuation(care_hours)),
    )
