"""Home-care programme appraisal by zone. A zone is the set of unsupported tracts in one municipality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.appraisal.cash_flow import (
    SCENARIO_COLUMNS,
    ProgrammeDefaults,
    apply_programme_defaults,
)
from areastat.appraisal.outcomes import APPRAISAL_COLUMNS, compute_outcomes
from areastat.functions.expressions import literal
from areastat.functions.weighted import weighted_mean
from areastat.operators.reshape import to_long, expand_rows

# Each standard scenario lists its values in STANDARD_ASSUMPTIONS order.
STANDARD_ASSUMPTIONS = (
    "adoption",
    "family_hours",
    "subsidy",
    "steady_month",
    "probability",
)
STANDARD_SCENARIOS = {
    "pessimistic": (0.01, 6, 20, 24, 0.3),
    "realistic": (0.02, 8, 40, 18, 0.5),
    "optimistic": (0.032, 10, 40, 12, 0.2),
}


def households_in_need(tract_access: DataFrame, households: DataFrame) -> DataFrame:
    """Sum the dependants in each zone and estimate the number of households they live in.

    The census counts dependants but not their households, so the total is divided by the roster's
    national weighted mean of people in need per household, among households with at least one.
    """
    persons_per_household = (
        households.where("in_need > 0").agg(weighted_mean("in_need")).scalar()
    )
    return (
        tract_access.where("unsupported")
        .groupBy("municipality_key")
        .agg(
            F.expr("count(*) AS tracts"),
            F.expr("sum(women_15_59) AS women"),
            F.expr("sum(dependants) AS dependants"),
        )
        .withColumn("persons_per_household", persons_per_household)
        .selectExpr(
            "*",
            "bigint(bround(dependants / persons_per_household)) AS households_in_need",
        )
    )


def build_standard_scenarios(
    zones: DataFrame, defaults: ProgrammeDefaults = ProgrammeDefaults()
) -> DataFrame:
    """Build the assumptions for the three standard scenarios in each zone.

    Each zone is one plan, and ``scenario_id`` is a composite key of the municipality key and scenario name.
    """
    scenario_exprs = {
        scenario: [f"{value}D" for value in values]
        for scenario, values in STANDARD_SCENARIOS.items()
    }
    valid_zones = zones.where("households_in_need IS NOT NULL")
    scenarios = to_long(
        valid_zones, ["*"], ("scenario", *STANDARD_ASSUMPTIONS), scenario_exprs
    ).selectExpr(
        "struct(municipality_key, scenario) AS scenario_id",
        "municipality_key AS plan_id",
        "households_in_need AS households",
        *STANDARD_ASSUMPTIONS,
    )
    return apply_programme_defaults(scenarios, defaults)


def appraise_programme(
    zones: DataFrame, defaults: ProgrammeDefaults = ProgrammeDefaults()
) -> DataFrame:
    """Return each zone's scenario assumptions, results and expected NPV in long format."""
    zone_window = Window.partitionBy("plan_id")
    expected_values = {
        name: F.expr(f"sum(probability * {name})").over(zone_window)
        for name in ("npv", "npv_with_review")
    }
    results = compute_outcomes(build_standard_scenarios(zones, defaults)).select(
        "*",
        "scenario_id.*",
        *(value.alias(f"expected_{name}") for name, value in expected_values.items()),
    )
    indicator_cols = {SCENARIO_COLUMNS[name]: name for name in STANDARD_ASSUMPTIONS}
    indicator_cols |= {
        name: name
        for name in (*APPRAISAL_COLUMNS, "annual_irr_pct", "npv_with_review", "closes")
    }
    row_exprs = [
        ("scenario", literal(indicator), f"double({column})", "true")
        for indicator, column in indicator_cols.items()
    ]
    # Expected values repeat across a zone's three scenarios, so emit them from only one to avoid duplicates.
    row_exprs += [
        ("'expected'", literal(name), f"expected_{name}", "scenario = 'realistic'")
        for name in expected_values
    ]
    columns = ("scenario", "indicator", "value", "listed")
    return (
        expand_rows(results, ["municipality_key"], columns, row_exprs)
        .where("listed")
        .drop("listed")
    )
