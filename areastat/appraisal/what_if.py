"""Sensitivity and what-if analysis of scenario assumptions.

NPV is linear in the subsidy, with a slope equal to the discounted hours, and the discount rate does not affect
cash flows. All values of both can therefore be evaluated in one pass over the monthly rows, with no iterative search.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.appraisal.cash_flow import SCENARIO_COLUMNS, present_value_expr
from areastat.appraisal.outcomes import compute_outcomes, totals, with_break_even
from areastat.functions.expressions import literal
from areastat.operators.reshape import to_long, expand_rows

DISCOUNT_RATES = (0.08, 0.10, 0.12, 0.15)
SUBSIDIES = (20, 30, 35, 40, 45, 50)
MAX_SUBSIDY = 80

# Stress tests that funders commonly request, as SQL expressions over a scenario's baseline assumptions.
STRESS_VARIANTS = {
    "as_planned": {},
    "half_adoption": {"adoption": "adoption / 2"},
    "fewer_hours": {"family_hours": "family_hours * 0.75D"},
    "late_ramp": {"steady_month": "steady_month + 6L"},
    "no_subsidy": {"subsidy": "0D"},
    "higher_wage": {"wage": "wage * 1.1D"},
    "dearer_money": {"discount_rate": "discount_rate + 0.05D"},
}

# Assumptions that a stored trial can override.
TRIAL_ASSUMPTIONS = (
    "adoption",
    "family_hours",
    "subsidy",
    "wage",
    "discount_rate",
    "steady_month",
)


def compute_sensitivity(
    scenarios: DataFrame,
    rates: Sequence[float] = DISCOUNT_RATES,
    subsidies: Sequence[float] = SUBSIDIES,
) -> DataFrame:
    """Compute each scenario's NPV and review outcome at each discount rate and subsidy, varied one at a time."""
    npv_aggs, cases = [], []
    for index, rate in enumerate(map(literal, rates)):
        npv_aggs.append(f"sum({present_value_expr('flow', rate=rate)}) AS npv_{index}")
        cases.append(
            (
                literal(SCENARIO_COLUMNS["discount_rate"]),
                rate,
                f"npv_{index}",
                "subsidy",
            )
        )
    for subsidy in map(literal, subsidies):
        npv = f"npv + ({subsidy} - subsidy) * discounted_hours"
        cases.append((literal(SCENARIO_COLUMNS["subsidy"]), subsidy, npv, subsidy))
    columns = ("assumption", "setting", "npv", "subsidy")
    results = with_break_even(
        expand_rows(
            totals(scenarios, *npv_aggs), ["* EXCEPT (npv, subsidy)"], columns, cases
        )
    )
    return results.selectExpr(
        "scenario_id",
        "assumption",
        "CAST(setting AS DECIMAL(4, 2)) AS setting",
        "npv",
        "closes",
    )


def find_break_even_subsidy(
    scenarios: DataFrame, max_subsidy: float = MAX_SUBSIDY
) -> DataFrame:
    """Find the minimum hourly subsidy that gives each scenario a non-negative NPV, clamped to [0, ``max_subsidy``]."""
    unsubsidised = totals(scenarios.withColumn("subsidy", F.lit(0.0)))
    return unsubsidised.selectExpr(
        "scenario_id", "try_divide(-npv, discounted_hours) AS needed"
    ).selectExpr(
        "scenario_id",
        f"IF(needed <= 0, 0D, least(needed, {literal(max_subsidy)})) AS subsidy",
        f"IF(needed <= 0, 'not_needed', IF(needed <= {literal(max_subsidy)}, 'found', 'out_of_range')) AS outcome",
    )


def evaluate_variants(
    scenarios: DataFrame,
    variants: Mapping[str, Mapping[str, str | float]],
    staged_review: bool = True,
) -> DataFrame:
    """Compute the key metrics for each scenario under each variant's assumption overrides.

    With ``staged_review``, a variant that fails the review is valued as closed and has a null IRR and payback month.
    """
    override_cols = sorted(
        {name for overrides in variants.values() for name in overrides}
    )
    if unknown_cols := [
        name for name in override_cols if name not in scenarios.columns
    ]:
        raise ValueError(f"Unknown assumptions: {', '.join(unknown_cols)}.")
    passthrough_cols = [name for name in scenarios.columns if name not in override_cols]
    variant_exprs = {
        variant: [f"double({overrides.get(name, name)})" for name in override_cols]
        for variant, overrides in variants.items()
    }
    variant_scenarios = to_long(
        scenarios, passthrough_cols, ("variant", *override_cols), variant_exprs
    )
    keyed_scenarios = variant_scenarios.withColumn(
        "scenario_id", F.struct("scenario_id", "variant")
    )
    return _compute_key_metrics(
        keyed_scenarios.withColumn("reviewed", F.lit(staged_review))
    ).drop("reviewed")


def evaluate_stored_trials(scenarios: DataFrame, overrides: DataFrame) -> DataFrame:
    """Compute the key metrics for each stored trial, which can override assumptions or disable the review.

    Null overrides fall back to the scenario's value, and a null review flag leaves the review enabled. Trials are
    deduplicated, and those with no matching scenario are dropped. The partition key includes the trial ID to
    avoid skew from scenarios with many trials.
    """
    override_exprs = (
        f"{SCENARIO_COLUMNS[name]} AS new_{name}" for name in TRIAL_ASSUMPTIONS
    )
    trials = overrides.distinct().selectExpr(
        "id AS trial_id",
        "escenario_id AS scenario_id",
        "con_revision IS NOT FALSE AS reviewed",
        *override_exprs,
    )
    trial_scenarios = trials.join(scenarios, "scenario_id").withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in TRIAL_ASSUMPTIONS}
    )
    keyed_scenarios = trial_scenarios.withColumn(
        "scenario_id", F.struct("trial_id", "scenario_id")
    )
    return _compute_key_metrics(keyed_scenarios.select(*scenarios.columns, "reviewed"))


def _compute_key_metrics(scenarios: DataFrame) -> DataFrame:
    """Compute each scenario's key metrics.

    NPV, IRR and payback reflect the review outcome. Break-even, steady-state and deficit metrics assume no closure.
    """
    closes = "(reviewed AND closes)"
    return compute_outcomes(scenarios).selectExpr(
        "scenario_id.*",
        "reviewed",
        f"IF({closes}, npv_with_review, npv) AS npv",
        f"{closes} AS closes",
        f"IF({closes}, NULL, annual_irr_pct) AS annual_irr_pct",
        f"IF({closes}, NULL, payback_month) AS payback_month",
        "break_even_families",
        "steady_families",
        "max_deficit",
    )
