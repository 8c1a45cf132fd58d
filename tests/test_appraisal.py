import pytest
from pyspark.sql import functions as F

from areastat.appraisal import what_if, zones
from areastat.appraisal.cash_flow import (
    ProgrammeDefaults,
    build_assumptions,
    compute_cash_flow,
)
from areastat.appraisal.outcomes import compute_outcomes
from areastat.appraisal.scorecard import build_scorecard
from areastat.operators.rate_of_return import internal_rate_of_return
from areastat.operators.reshape import create_small_dataframe
from tests.support.results import get_physical_plan
from tests.support.tables import collect_by_key, source

# Published results for a zone of 9,415 households: pessimistic, realistic and optimistic.
PUBLISHED_RESULTS = {
    "npv": (-4_031_953.38, 487_908.00, 5_955_041.76),
    "npv_with_review": (-1_170_673.45, 487_908.00, 5_955_041.76),
    "closes": (1, 0, 0),
    "annual_irr_pct": (None, 31.525, 259.929),
    "payback_month": (None, 37, 15),
    "discounted_payback_month": (None, 42, 15),
    "break_even_families": (680.42, 137.557, 132.036),
    "net_profit": (-5_078_090.525, 912_104.20, 8_054_029.10),
    "capital_total": (585_381.5, 617_342, 649_302.5),
    "max_deficit": (5_078_090.525, 823_934.867, 661_900.30),
    "steady_carers": (19, 51, 101),
}


@pytest.fixture
def realistic(spark):
    return build_assumptions(source(spark, "scenarios", {}))


def test_standard_scenarios_match_published_appraisal(spark):
    zones_df = create_small_dataframe(
        spark,
        [("09007", 9415), ("09008", None)],
        "municipality_key string, households_in_need bigint",
    )
    appraisal = collect_by_key(
        zones.appraise_programme(zones_df), "scenario", "indicator"
    )
    assert len(appraisal) == 71
    for indicator, expected in PUBLISHED_RESULTS.items():
        assert [
            appraisal[name, indicator].value for name in zones.STANDARD_SCENARIOS
        ] == pytest.approx(expected, abs=0.005)
    assert appraisal["expected", "npv"].value == pytest.approx(225_376.34, abs=0.005)
    assert appraisal["expected", "npv_with_review"].value == pytest.approx(
        1_083_760.32, abs=0.005
    )
    assert appraisal["optimistic", "adopcion"].value == 0.032


def test_appraisal_uses_household_count_per_zone(spark, results, data_dir):
    households, appraisal = results.frames(
        data_dir, "zone_households_in_need", "zone_programme_appraisal"
    )
    scenarios_df = source(
        spark,
        "scenarios",
        *(dict(hogares_zona=count) for count in households.households_in_need),
    )
    expected = [
        row.npv
        for row in sorted(
            compute_outcomes(build_assumptions(scenarios_df))
            .select("scenario_id", "npv")
            .collect()
        )
    ]
    actual = (
        appraisal.query("scenario == 'realistic' and indicator == 'npv'")
        .set_index("municipality_key")
        .value
    )
    assert len(appraisal) == 71 * len(households) > 0
    assert actual[households.municipality_key].tolist() == pytest.approx(expected)


def test_npv_is_zero_at_break_even_subsidy(realistic):
    break_even = what_if.find_break_even_subsidy(realistic).first()
    assert (break_even.subsidy, break_even.outcome) == (
        pytest.approx(38.0070047398),
        "found",
    )
    assert compute_outcomes(
        realistic.withColumn("subsidy", F.lit(break_even.subsidy))
    ).first().npv == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("staged_review", [True, False])
def test_overrides_match_equivalent_scenarios(spark, realistic, staged_review):
    variants = {
        "same": {},
        "weak": {
            "adoption": "adoption / 2",
            "family_hours": 6,
            "subsidy": 20,
            "steady_month": 24,
        },
    }
    actual = collect_by_key(
        what_if.evaluate_variants(realistic, variants, staged_review=staged_review),
        "variant",
    )
    assert (actual["same"].npv, actual["same"].payback_month) == (
        pytest.approx(PUBLISHED_RESULTS["npv"][1]),
        37,
    )
    assert actual["weak"].closes == staged_review
    assert actual["weak"].npv == pytest.approx(
        PUBLISHED_RESULTS["npv_with_review" if staged_review else "npv"][0]
    )


def test_rejects_unknown_overrides(realistic):
    with pytest.raises(ValueError, match="subsidi"):
        what_if.evaluate_variants(realistic, {"typo": {"subsidi": 0}})


def test_stress_variants_include_baseline_for_each_scenario(results, data_dir):
    stressed, reviewed = results.frames(
        data_dir, "scenario_setbacks", "scenario_staged_review"
    )
    baseline = reviewed.merge(
        stressed[stressed.variant == "as_planned"], on=["scenario_id", "closes"]
    )
    assert (
        len(stressed)
        == len(what_if.STRESS_VARIANTS) * len(reviewed)
        == len(what_if.STRESS_VARIANTS) * len(baseline)
    )
    assert baseline.npv.tolist() == pytest.approx(baseline.npv_with_review.tolist())


def test_stress_variants_match_equivalent_scenarios(spark, realistic):
    scenarios = {
        "as_planned": {},
        "half_adoption": dict(adopcion=0.01),
        "fewer_hours": dict(horas_semana_familia=6.0),
        "late_ramp": dict(meses_estado_estable=24),
        "no_subsidy": dict(subsidio_hora=0.0),
        "higher_wage": dict(pago_cuidadora_hora=60.5),
        "dearer_money": dict(tasa_descuento_anual=0.15),
    }
    expected = (
        compute_outcomes(
            build_assumptions(source(spark, "scenarios", *scenarios.values()))
        )
        .orderBy("scenario_id")
        .collect()
    )
    actual = collect_by_key(
        what_if.evaluate_variants(realistic, what_if.STRESS_VARIANTS), "variant"
    )
    assert {name: (row.npv, row.closes) for name, row in actual.items()} == {
        name: (pytest.approx(row.npv_with_review), row.closes)
        for name, row in zip(scenarios, expected, strict=True)
    }
    assert (
        actual["no_subsidy"].closes and actual["no_subsidy"].break_even_families is None
    )


def test_scorecard_evaluates_targets_for_published_zone(spark):
    zones_df = create_small_dataframe(
        spark, [("09007", 9415)], "municipality_key string, households_in_need bigint"
    )
    supply_schema = (
        "area_key string, series string, first_supply long, latest_supply long"
    )
    supply_df = create_small_dataframe(
        spark, [("09", "total", 1337, 838)], supply_schema
    )
    hours_rows = [
        ("09", "all", 700, 100),
        ("09007", "unsupported", 90, 10),
        ("09007", "all", 1, 1),
    ]
    hours_df = create_small_dataframe(
        spark,
        hours_rows,
        "area_key string, subset string, total_hours long, women long",
    )
    scorecard = collect_by_key(build_scorecard(zones_df, supply_df, hours_df), "figure")
    assert {metric: (row.headroom, row.met) for metric, row in scorecard.items()} == {
        "supply": (-499, False),
        "care_hours": (-2, False),
        "expected_value": (pytest.approx(1_083_760.32), True),
        "families": (pytest.approx(188.3 - 137.557, abs=0.001), True),
        "subsidy": (pytest.approx(40 - 38.0070047398), True),
        "review": (pytest.approx((15 + 188.3 - 137.557) / 2, abs=0.001), True),
        "financing": (pytest.approx(617_342 - 1.1 * 823_934.867), False),
    }


def test_scorecard_matches_upstream_tables(results, sample_dir):
    query_names = (
        "investment_scorecard",
        "zone_programme_appraisal",
        "supply_change",
        "care_hours_valuation",
    )
    scorecard, appraisal, supply, valuation = results.frames(sample_dir, *query_names)
    supply = supply[supply.series == "total"].set_index("area_key")
    mean_hours = valuation.set_index(["area_key", "subset"]).eval("total_hours / women")
    assert len(scorecard) == 7 * appraisal.municipality_key.nunique() > 0
    for zone, rows in appraisal.groupby("municipality_key"):
        indicators = rows.set_index(["scenario", "indicator"]).value
        base_case = indicators["realistic"]
        state = zone[:2]
        actual = {
            row.figure: [row.value, row.target]
            for row in scorecard[scorecard.municipality_key == zone].itertuples()
        }
        assert actual["supply"] == [
            supply.latest_supply[state],
            supply.first_supply[state],
        ]
        assert actual["care_hours"] == pytest.approx(
            [mean_hours[zone, "unsupported"], mean_hours[state, "all"]]
        )
        assert actual["expected_value"] == pytest.approx(
            [indicators["expected", "npv_with_review"], 0]
        )
        assert actual["families"] == pytest.approx(
            [base_case.steady_families, base_case.break_even_families]
        )
        assert actual["financing"] == pytest.approx(
            [base_case.capital_total, 1.1 * base_case.max_deficit]
        )


def test_programme_defaults_are_configurable(spark):
    assumptions_df = build_assumptions(
        source(spark, "scenarios", {}),
        ProgrammeDefaults(horizon_months=24, investment=1000, pilot_months=3),
    )
    months = collect_by_key(compute_cash_flow(assumptions_df), "month_number")
    assert (len(months), months[0].flow, months[3].families) == (25, -1000, 15)
    assert months[4].families == pytest.approx(15 + (188.3 - 15) / 15)
    with pytest.raises(ValueError, match="review"):
        ProgrammeDefaults(horizon_months=6)


def test_internal_rate_of_return(spark):
    # The last cash flow series has zero NPV at 10%, 20% and 60%; bisection converges to 60%.
    expected = {
        (-100, 110, 0, 0): 0.1,
        (-100, 50, 0, 0): -0.5,
        (-1, -1, -1, -1): None,
        (-1, 9, 9, 9): None,
    }
    expected[-1000, 3900, -5000, 2112] = 0.6
    cash_flows_df = create_small_dataframe(
        spark,
        [([float(flow) for flow in row],) for row in expected],
        "flows array<double>",
    )
    actual = [
        row[0]
        for row in cash_flows_df.select(internal_rate_of_return("flows")).collect()
    ]
    assert actual == pytest.approx(list(expected.values()))


def test_plan_avoids_shuffling_monthly_rows_and_prunes_unused_columns(realistic):
    plan = get_physical_plan(
        compute_outcomes(realistic).select("scenario_id", "npv_with_review")
    )
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )
    assert "Window" not in plan and "Python" not in plan
