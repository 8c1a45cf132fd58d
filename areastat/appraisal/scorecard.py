"""Investment scorecard comparing each zone's metrics with their targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.appraisal.outcomes import compute_outcomes
from areastat.appraisal.what_if import find_break_even_subsidy
from areastat.appraisal.zones import build_standard_scenarios
from areastat.functions.expressions import literal
from areastat.functions.territory import extract_state_key
from areastat.operators.reshape import to_long
from areastat.supply.history import TOTAL

# Capital should cover the maximum cumulative deficit plus a 10% buffer.
DEFICIT_COVERAGE_RATIO = 1.1

# Metric name -> (value expression, target expression, whether it is modelled rather than observed).
SCORECARD_METRICS = {
    "supply": ("latest_supply", "first_supply", False),
    "care_hours": ("zone_hours", "state_hours", False),
    "expected_value": ("expected_value", "0", True),
    "families": ("steady_families", "break_even_families", True),
    "subsidy": ("subsidy", "needed_subsidy", True),
    "review": ("review_families", "required_families", True),
    "financing": (
        "capital_total",
        f"{literal(DEFICIT_COVERAGE_RATIO)} * max_deficit",
        True,
    ),
}


def build_scorecard(
    zones: DataFrame, supply_change: DataFrame, valuation: DataFrame
) -> DataFrame:
    """Return seven metrics per zone, with the ``headroom`` against each target and whether it is ``met``.

    Lower is better for care hours, and expected value must strictly exceed its target. Metrics with a null value
    or target are retained, with a null ``met``. Programme metrics use the realistic scenario.
    """
    scenarios = build_standard_scenarios(zones)
    is_realistic = "scenario_id.scenario = 'realistic'"
    expected_value = F.expr("sum(probability * npv_with_review)").over(
        Window.partitionBy("plan_id")
    )
    required_subsidies = find_break_even_subsidy(
        scenarios.where(is_realistic)
    ).selectExpr("scenario_id", "subsidy AS needed_subsidy")
    state_supply = supply_change.where(f"series = '{TOTAL}'").withColumnRenamed(
        "area_key", "state_key"
    )

    def compute_hours_per_woman(
        subset: str, join_key: str, output_col: str
    ) -> DataFrame:
        subset_valuation = valuation.where(f"subset = '{subset}'")
        return subset_valuation.selectExpr(
            f"area_key AS {join_key}", f"try_divide(total_hours, women) AS {output_col}"
        )

    wide_metrics = (
        compute_outcomes(scenarios)
        .withColumns(
            {
                "expected_value": expected_value,
                "state_key": extract_state_key("plan_id"),
            }
        )
        .where(is_realistic)
        .withColumnRenamed("plan_id", "municipality_key")
        .join(required_subsidies, "scenario_id")
        .join(
            compute_hours_per_woman("unsupported", "municipality_key", "zone_hours"),
            "municipality_key",
            "left",
        )
        .join(
            compute_hours_per_woman("all", "state_key", "state_hours"),
            "state_key",
            "left",
        )
        .join(state_supply, "state_key", "left")
    )
    metric_exprs = {
        name: (f"double({value})", f"double({target})", literal(simulated))
        for name, (value, target, simulated) in SCORECARD_METRICS.items()
    }
    return to_long(
        wide_metrics,
        ["municipality_key"],
        ("figure", "value", "target", "simulated"),
        metric_exprs,
    ).selectExpr(
        "* EXCEPT (simulated)",
        "IF(figure = 'care_hours', target - value, value - target) AS headroom",
        "IF(figure = 'expected_value', headroom > 0, headroom >= 0) AS met",
        "simulated",
    )
